"""The corpus pipeline over real tables: what each stage keeps and changes."""

import os

from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from scoreroute.storage import new_folder


def test_stages_keep_columns_and_take_effect(spark, data_dir):
    tables, out = os.path.join(data_dir, "sf0.001"), new_folder(spark, "pipeline-test")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    mix = run(spark, tables, out)
    sizes = [docs.count()]
    for name, _ in STAGES[:-1]:
        kept = spark.read.parquet(f"{out}/{name}")
        assert kept.columns == docs.columns and [f.dataType for f in kept.schema] == [f.dataType for f in docs.schema]
        sizes.append(kept.count())
    assert sizes[0] > sizes[1] == sizes[2] > sizes[3] > sizes[4] > 0
    assert spark.read.parquet(f"{out}/lines").where(F.char_length("text") != F.col("n_chars")).count() == 0
    assert mix.count() > 0 and {"doc_id", "source", "shard", "slot", "text"} <= set(mix.columns)


def test_stages_take_empty_documents(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    assert [stage(spark, docs, tables).count() for _, stage in STAGES] == [0] * len(STAGES)
