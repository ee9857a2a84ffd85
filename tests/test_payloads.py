"""Payload batches: every message once, no payload over the cap, only a bucket's last chunk short."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from scoreroute.operators.numbering import number_within_groups
from scoreroute.operators.payloads import payload_batches
from scoreroute.plans import messages as message_jobs


def test_numbering_matches_row_number(spark):
    # Skewed groups: group 0 holds most rows; keys are unique per group, one NULL key in group 1.
    df = spark.range(0, 5000).select(
        F.when(F.col("id") % 10 < 7, F.lit(0)).otherwise(F.col("id") % 3).alias("g"),
        (F.col("id") * 7919 % 100003).alias("k"),
    )
    df = df.unionByName(spark.createDataFrame([(1, None)], "g long, k long"))
    got = number_within_groups(df, "g", "k", out_col="n", ranges_per_group=8)
    exact = df.withColumn("n2", F.row_number().over(Window.partitionBy("g").orderBy(F.col("k").asc_nulls_first())))
    a = sorted((r["g"], r["k"] if r["k"] is not None else -1, r["n"]) for r in got.collect())
    b = sorted((r["g"], r["k"] if r["k"] is not None else -1, r["n2"]) for r in exact.collect())
    assert a == b


def test_payload_laws(spark, sf001):
    msgs = message_jobs.build_messages(
        message_jobs.read_scores(spark, sf001), message_jobs.rules_of(spark, sf001)
    )
    pay = payload_batches(msgs, buckets=16, max_messages=100).collect()
    keys = [m["key"] for p in pay for m in p["payload"]]
    all_keys = [r["key"] for r in msgs.select("key").collect()]
    assert sorted(keys, key=lambda k: (k is not None, k)) == sorted(all_keys, key=lambda k: (k is not None, k))
    by_bucket = {}
    for p in pay:
        assert 0 < len(p["payload"]) <= 100
        ks = [m["key"] for m in p["payload"]]
        assert ks == sorted(ks, key=lambda k: (k is not None, k))
        assert all(((k % 16) if k is not None else 0) == p["bucket"] for k in ks)
        by_bucket.setdefault(p["bucket"], []).append((p["chunk"], len(ks)))
    for chunks in by_bucket.values():
        chunks.sort()
        assert [c for c, _ in chunks] == list(range(len(chunks)))
        assert all(n == 100 for _, n in chunks[:-1])


def test_payload_job_writes_documents(spark, sf001):
    stored = message_jobs.payload_batches(spark, sf001)
    assert stored.columns == ["bucket", "chunk", "payload"]
    assert stored.count() > 0
