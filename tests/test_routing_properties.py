"""Property checks on generated inputs: routing strategies agree and items are conserved."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scoreroute.functions.cases import label_with_cases, rules_from_cases
from scoreroute.functions.maps import explode_scores
from scoreroute.operators.regroup import collect_items
from scoreroute.operators.rules import effective_rules, route_by_rules, route_in_place

# Small key alphabet with case, padding and look-alike variants, so matches and near misses mix.
KEYS = ["a", "A", "a ", "b", "b.c", "а", "null", "N/A", ""]
scores = st.floats(allow_nan=True, allow_infinity=True) | st.none()
score_map = st.lists(st.tuples(st.sampled_from(KEYS), scores), max_size=5, unique_by=lambda kv: kv[0])
rule_row = st.tuples(st.integers(1, 4), st.sampled_from(KEYS) | st.none(), st.sampled_from(["X", "Y", "Z"]) | st.none())


def build(spark, maps):
    rows = [(i, [k for k, _ in m], [v for _, v in m]) for i, m in enumerate(maps)]
    df = spark.createDataFrame(rows, "epk_id bigint, keys array<string>, vals array<double>")
    return df.select("epk_id", F.map_from_arrays("keys", "vals").alias("calibrated_score_array"))


def labels(df):
    return sorted(((r["epk_id"], r["pos"], r["intent"], r["system_name"]) for r in df.collect()), key=repr)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(maps=st.lists(score_map, min_size=1, max_size=6), rules=st.lists(rule_row, min_size=1, max_size=8))
def test_strategies_agree(spark, maps, rules):
    scores = build(spark, maps)
    rule_df = spark.createDataFrame(rules, "priority int, intent string, system_name string")
    joined = route_by_rules(explode_scores(scores), rule_df)
    eff = sorted(((r["priority"], r["intent"], r["system_name"]) for r in effective_rules(rule_df).collect()), key=repr)
    cases = [(k, t) for _, k, t in eff]
    chained = explode_scores(scores).withColumn("system_name", label_with_cases(F.col("intent"), cases))
    assert labels(joined) == labels(chained)
    as_table = route_by_rules(explode_scores(scores), rules_from_cases(spark, cases))
    assert labels(joined) == labels(as_table)
    in_place = {r["epk_id"]: repr(r["product_intents"]) for r in route_in_place(scores, rule_df).collect() if r["product_intents"]}
    grouped = {r["epk_id"]: repr(r["product_intents"]) for r in collect_items(joined).collect()}
    assert in_place == grouped
    n_entries = sum(len(m) for m in maps)
    assert joined.count() == n_entries
