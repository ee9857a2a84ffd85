"""Routing and message semantics on small hand-built tables, odd rows included."""

import json
import math

from pyspark.sql import functions as F

from scoreroute.functions.maps import explode_scores
from scoreroute.operators.regroup import collect_items, message_envelope
from scoreroute.operators.rules import effective_rules, route_by_rules, route_in_place
from scoreroute.plans.messages import build_messages
from scoreroute.sources.sinks import read_json_lines, write_json_lines
from scoreroute.storage import new_folder

SCORES_DDL = "epk_id bigint, keys array<string>, vals array<double>"


def scores_df(spark, rows):
    """Build score maps with a fixed entry order (a Python dict would not keep it)."""
    df = spark.createDataFrame(rows, SCORES_DDL)
    m = F.when(F.col("keys").isNull(), F.lit(None)).otherwise(F.map_from_arrays("keys", "vals"))
    return df.select("epk_id", m.alias("calibrated_score_array"))


def rules_df(spark, rows):
    return spark.createDataFrame(rows, "priority int, intent string, system_name string")


# Made up for this test: three entities with five entries. Every score differs, so a score that ends
# up at the wrong intent shows.
SAMPLE_RULES = [(1, "lost_card", "cards"), (2, "card_limit", "cards"), (3, "change_address", "profile"), (4, "mortgage_offer", "lending")]
SAMPLE_SCORES = [
    (71, ["change_address", "lost_card", "small_talk"], [0.125, 0.75, 0.5]),
    (72, ["mortgage_offer"], [0.875]),
    (73, ["card_limit"], [0.25]),
]


def items_by_key(messages):
    return {
        r["key"]: [(i["intent"], i["score"], i["system_name"]) for i in r["data"]["product_intents"]]
        for r in messages.collect()
    }


def test_sample_messages(spark):
    messages = build_messages(scores_df(spark, SAMPLE_SCORES), rules_df(spark, SAMPLE_RULES))
    assert all(r["message_id"] == 12000 and r["key"] == r["data"]["epk_id"] for r in messages.collect())
    assert items_by_key(messages) == {
        71: [("change_address", 0.125, "profile"), ("lost_card", 0.75, "cards"), ("small_talk", 0.5, "")],
        72: [("mortgage_offer", 0.875, "lending")],
        73: [("card_limit", 0.25, "cards")],
    }
    assert messages.schema.fieldNames() == ["message_id", "key", "data"]
    assert messages.schema["data"].dataType.fieldNames() == ["product_intents", "epk_id"]


EDGE_RULES = [(1, "a.x", "X"), (2, "b", "G"), (2, "c", "G"), (3, "b", "LATE"), (4, "n", None), (5, None, "ORPHAN"), (6, "t", "Z"), (6, "t", "A")]
EDGE_SCORES = [
    (1, ["c", "a.x"], [1.5, -2.0]),
    (2, [], []),
    (3, None, None),
    (4, ["zzz"], [3.0]),
    (5, ["b"], [None]),
    (6, ["c"], [4.0]),
    (6, ["c"], [4.0]),
    (None, ["c"], [5.0]),
    (7, ["A.X", "c ", "с"], [6.0, 7.0, 8.0]),
    (8, ["b", "c"], [float("nan"), float("inf")]),
    (9, ["n"], [9.0]),
    (9007199254740993, ["c"], [1e7]),
    (10, ["t"], [1.0]),
]


def test_edge_cases(spark):
    messages = build_messages(scores_df(spark, EDGE_SCORES), rules_df(spark, EDGE_RULES))
    got = items_by_key(messages)
    assert got[1] == [("c", 1.5, "G"), ("a.x", -2.0, "X")]
    assert 2 not in got and 3 not in got
    assert got[4] == [("zzz", 3.0, "")]
    assert got[5] == [("b", None, "G")]
    assert got[6] == [("c", 4.0, "G"), ("c", 4.0, "G")]
    assert got[None] == [("c", 5.0, "G")]
    assert got[7] == [("A.X", 6.0, ""), ("c ", 7.0, ""), ("с", 8.0, "")]
    assert got[8][0][0] == "b" and math.isnan(got[8][0][1]) and got[8][1] == ("c", float("inf"), "G")
    assert got[9] == [("n", 9.0, None)]
    assert got[9007199254740993] == [("c", 1e7, "G")]
    assert got[10] == [("t", 1.0, "A")]
    assert len(got) == 10


def test_effective_rules_pick_lowest_priority_then_target(spark):
    rules = rules_df(spark, EDGE_RULES + [(7, "m", None), (7, "m", "M"), (1, "b", "G")])
    eff = {r["intent"]: (r["priority"], r["system_name"]) for r in effective_rules(rules).collect()}
    assert eff["b"] == (1, "G") and eff["t"] == (6, "A") and eff["m"] == (7, "M") and eff["n"] == (4, None)
    assert None not in eff


def test_null_default_keeps_null_for_unmatched(spark):
    entries = explode_scores(scores_df(spark, EDGE_SCORES))
    routed = route_by_rules(entries, rules_df(spark, EDGE_RULES), default=None)
    labels = {(r["epk_id"], r["intent"]): r["system_name"] for r in routed.collect()}
    assert labels[(4, "zzz")] is None and labels[(9, "n")] is None and labels[(1, "c")] == "G"


def test_items_out_equal_entries_in(spark):
    scores = scores_df(spark, EDGE_SCORES)
    messages = build_messages(scores, rules_df(spark, EDGE_RULES))
    n_items = messages.select(F.sum(F.size("data.product_intents"))).first()[0]
    n_entries = scores.where(F.col("calibrated_score_array").isNotNull()).select(F.sum(F.size("calibrated_score_array"))).first()[0]
    assert n_items == n_entries == explode_scores(scores).count()


def test_repartitioning_changes_nothing(spark):
    scores = scores_df(spark, EDGE_SCORES)
    rules = rules_df(spark, EDGE_RULES)
    a = items_by_key(build_messages(scores, rules))
    b = items_by_key(build_messages(scores.repartition(7), rules))
    assert repr(sorted(a.items(), key=repr)) == repr(sorted(b.items(), key=repr))


def test_route_in_place_agrees_with_regroup_on_unique_ids(spark):
    scores = scores_df(spark, [r for r in EDGE_SCORES if r[0] not in (6, None) and r[1]])
    rules = rules_df(spark, EDGE_RULES)
    in_place = {r["epk_id"]: repr(r["product_intents"]) for r in route_in_place(scores, rules).collect()}
    grouped = {r["epk_id"]: repr(r["product_intents"]) for r in collect_items(route_by_rules(explode_scores(scores), rules)).collect()}
    assert in_place == grouped


def test_route_in_place_keeps_null_and_empty_maps(spark):
    scores = scores_df(spark, [(2, [], []), (3, None, None)])
    out = {r["epk_id"]: r["product_intents"] for r in route_in_place(scores, rules_df(spark, EDGE_RULES)).collect()}
    assert out == {2: [], 3: None}


def test_json_round_trip_is_lossless_and_refuses_existing_folder(spark):
    messages = build_messages(scores_df(spark, EDGE_SCORES), rules_df(spark, EDGE_RULES))
    path = new_folder(spark, "roundtrip-test")
    write_json_lines(messages, path)
    back = read_json_lines(spark, path)
    assert repr(sorted(map(repr, back.collect()))) == repr(sorted(map(repr, messages.collect())))
    lines = [json.loads(x) for x in spark.read.text(path).toPandas()["value"]]
    by_key = {d.get("key"): d for d in lines}
    assert list(by_key[1].keys()) == ["message_id", "key", "data"]
    assert list(by_key[1]["data"].keys()) == ["product_intents", "epk_id"]
    assert "key" not in by_key[None] and "epk_id" not in by_key[None]["data"]
    assert "score" not in by_key[5]["data"]["product_intents"][0]
    assert by_key[8]["data"]["product_intents"][0]["score"] == "NaN"
    assert by_key[8]["data"]["product_intents"][1]["score"] == "Infinity"
    assert 9007199254740993 in by_key
    raised = False
    try:
        write_json_lines(messages, path)
    except Exception as exc:
        raised = "already exists" in str(exc).lower() or "PATH_ALREADY_EXISTS" in str(exc)
    assert raised


def test_envelope_uses_given_message_id(spark):
    grouped = collect_items(route_by_rules(explode_scores(scores_df(spark, SAMPLE_SCORES)), rules_df(spark, SAMPLE_RULES)))
    assert {r["message_id"] for r in message_envelope(grouped, message_id=7).collect()} == {7}
