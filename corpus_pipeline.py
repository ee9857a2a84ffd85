"""Turn raw documents into a training mix: filter, deduplicate, decontaminate, then mix the sources.

Each stage is a function of the session, the documents and the folder with the other tables. Its
result is written as Parquet and read again as the next stage's documents.

    spark-submit --py-files scoreroute.zip corpus_pipeline.py /data/tables /data/out/mix-1
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreroute.llm.decontaminate import drop_contaminated
from scoreroute.llm.line_dedup import drop_repeated_lines
from scoreroute.llm.near_duplicates import keep_one_of_each_group
from scoreroute.llm.perplexity import keep_good_documents
from scoreroute.llm.source_mix import mix_sources
from scoreroute.storage import new_folder


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose text is unlike trusted text of their language."""
    return keep_good_documents(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that other documents repeat; ``n_chars`` follows the text."""
    kept = drop_repeated_lines(docs).withColumn("n_chars", F.when(F.col("n_dropped") > 0, F.char_length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return kept.select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each_group(docs)


def benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold benchmark text."""
    return drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The training mix: pieces of documents in the slots of output shards, sources at their target weights."""
    return mix_sources(docs)[0]


STAGES = [("quality", quality), ("lines", lines), ("near_duplicates", near_duplicates), ("benchmarks", benchmarks), ("mix", mix)]


def run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply all stages to ``documents``; their results stay under ``out_dir``, by default a new folder."""
    root = out_dir or new_folder(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus-pipeline").getOrCreate(), *sys.argv[1:3])
