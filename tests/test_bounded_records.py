"""Rules in large tables, feeds in parts, and payload documents as written."""

import json

import pytest
from pyspark.sql import functions as F

from scoreroute.functions.maps import explode_scores
from scoreroute.operators.feeds import feed_parts, numbered_items, split_large_entities
from scoreroute.operators.joins import bounded_broadcast
from scoreroute.operators.rules import route_by_rules, route_in_place
from scoreroute.plans import messages
from scoreroute.storage import new_folder
from tests.compare import diff, spark_rows


def test_many_rules_label_in_place_as_by_join(spark):
    rules = spark.range(150_000).select(
        F.col("id").cast("int").alias("priority"),
        F.concat(F.lit("k"), "id").alias("intent"),
        F.when(F.col("id") % 7 > 0, F.concat(F.lit("s"), F.col("id") % 100)).alias("system_name"),
    )
    keys = F.transform(F.sequence(F.lit(0), F.lit(9)), lambda i: F.concat(F.lit("k"), F.col("id") * 10 + i))
    scores = spark.range(20_000).select(
        F.col("id").alias("epk_id"), F.map_from_arrays(keys, F.array_repeat(F.lit(0.5), 10)).alias("calibrated_score_array")
    )
    flat = route_in_place(scores, rules).select("epk_id", F.posexplode("product_intents").alias("pos", "i")).select("epk_id", "pos", "i.*")
    joined = route_by_rules(explode_scores(scores), rules)
    assert flat.count() == 200_000
    assert flat.exceptAll(joined.select(*flat.columns)).isEmpty()


def test_no_rules_label_nothing(spark):
    scores = spark.sql("SELECT 1L AS epk_id, map('a', 0.5D) AS calibrated_score_array")
    rules = spark.createDataFrame([], "priority int, intent string, system_name string")
    assert route_in_place(scores, rules).first()["product_intents"][0]["system_name"] == ""


def test_wide_rows_are_not_broadcast(spark):
    wide = spark.range(10).select(F.repeat(F.lit("x"), 1000).alias("text"))
    assert "broadcast" in bounded_broadcast(wide)._jdf.queryExecution().logical().toString()
    assert "broadcast" not in bounded_broadcast(wide, max_bytes=5000)._jdf.queryExecution().logical().toString()


def test_feed_parts_are_full_and_ordered(spark):
    routed = spark.range(25).select(
        F.lit(None).cast("long").alias("epk_id"), (F.col("id") % 5).cast("int").alias("pos"), F.lit("a").alias("intent"),
        F.col("id").cast("double").alias("score"), F.lit("cards").alias("system_name"),
    )
    parts = sorted(feed_parts(routed, part_size=10).collect(), key=lambda r: r["part"])
    assert [(r["part"], r["n_parts"], len(r["items"])) for r in parts] == [(1, 3, 10), (2, 3, 10), (3, 3, 5)]
    assert [i["score"] for r in parts for i in r["items"]] == [float(p + 5 * k) for p in range(5) for k in range(5)]


@pytest.fixture
def odd_items(spark):
    """Two entities and the one without an id, with repeated items, missing intents and scores of every kind."""
    scores = F.array(*[F.lit(s).cast("double") for s in (None, "NaN", "-Infinity", "0.5", "0.5", "2")])
    return spark.range(300).select(
        F.when(F.col("id") % 7 > 0, F.col("id") % 2).alias("epk_id"),
        (F.col("id") % 3).cast("int").alias("pos"),
        F.when(F.col("id") % 5 > 0, F.concat(F.lit("i"), F.col("id") % 4)).alias("intent"),
        F.get(scores, (F.col("id") % 6).cast("int")).alias("score"),
        F.when(F.col("id") % 4 > 1, "cards").otherwise("loans").alias("system_name"),
    )


# With 100, only the two entities with ids are large; with 0, all are.
@pytest.mark.parametrize("max_together", [0, 100])
def test_large_entities_get_the_same_feeds(spark, odd_items, max_together):
    whole, spread = feed_parts(odd_items, part_size=10), feed_parts(odd_items, part_size=10, max_together=max_together)
    a, b = spark_rows(whole, whole.columns), spark_rows(spread, whole.columns)
    assert a == b and len(a) > 6, diff(a, b)


@pytest.mark.parametrize("max_together", [0, 100])
def test_large_entities_have_their_items_in_the_same_order(spark, odd_items, max_together):
    whole, spread = numbered_items(odd_items), numbered_items(odd_items, max_together)
    a, b = spark_rows(whole, whole.columns), spark_rows(spread, whole.columns)
    assert a == b and sum(a.values()) == 300, diff(a, b)
    first = whole.where("entity_id is null and pos = 0").first()
    assert first["intent"] is None and first["score"] is None


def test_a_large_entity_without_an_id_is_told_from_others(odd_items):
    few = odd_items.where("epk_id is null or score = 2 and system_name = 'cards'")
    ordinary, large = split_large_entities(few, max_together=40)
    assert ordinary.where("epk_id is null").isEmpty() and large.where("epk_id is not null").isEmpty()
    assert ordinary.count() + large.count() == few.count()


@pytest.mark.parametrize("numbered", [feed_parts, numbered_items])
def test_items_move_once(spark, odd_items, numbered):
    plan = numbered(odd_items)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_feeds_and_set_aside_hold_every_item(spark, sf001):
    out = new_folder(spark, "feeds")
    feeds = messages.system_feeds(spark, sf001, out_dir=out)
    fed = feeds.agg(F.sum(F.size("items"))).first()[0]
    assert fed + spark.read.parquet(f"{out}/set_aside").count() == messages.routed_rows(spark, sf001).count()


def test_payload_documents_are_one_object_each(spark, sf001):
    out = new_folder(spark, "payloads")
    stored = messages.payload_batches(spark, sf001, out_dir=out)
    documents = [json.loads(r["value"]) for r in spark.read.text(out).collect()]
    assert len(documents) == stored.count()
    assert all(list(d) == ["payload"] and 0 < len(d["payload"]) <= 100 for d in documents)
    assert sum(len(d["payload"]) for d in documents) == messages.intent_messages(spark, sf001).count()
    with pytest.raises(Exception, match="ALREADY_EXISTS"):
        messages.payload_batches(spark, sf001, out_dir=out)
