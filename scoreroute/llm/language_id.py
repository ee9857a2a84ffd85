"""Identify languages with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. An n-gram of three letters is the product of its letters' vectors, each shifted by its place, so
that different n-grams are nearly orthogonal. A text is the sum of its n-grams, reduced to signs, and a language is the sum of
its texts. A text gets the language with the highest cosine.

Texts are read once: what is stored of each is its vector of ``DIMS`` bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreroute.llm.texts import mix, slices
from scoreroute.storage import ensure_checkpoint_dir

DIMS = 1024
#: Texts and n-grams multiplied at once; they bound a task's memory.
TEXTS, GRAMS = 256, 2048
UNKNOWN = "und"


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """Whether each Unicode code point is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def letter_vectors(codes: np.ndarray) -> np.ndarray:
    """The fixed random vectors of +1 and -1 of some letters; 0 stands for the edge of a word."""
    words = mix(codes.astype(np.uint64)[:, None] * np.uint64(DIMS) + np.arange(DIMS // 64, dtype=np.uint64), seed=77)
    return np.unpackbits(words.astype("<u8").view(np.uint8), axis=1).astype(np.int8) * 2 - 1


def text_vectors(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Sums of each text's n-gram vectors, and which texts have letters."""
    lowered = [t.lower() for t in texts]
    codes = np.frombuffer(f" {' '.join(lowered)} ".encode("utf-32-le"), np.uint32).astype(np.int64)
    codes[~letters()[codes]] = 0
    middle = np.flatnonzero(codes[1:-1]) + 1
    ends = np.cumsum([len(t) + 1 for t in lowered])
    doc = np.searchsorted(ends, middle)
    grams, which = np.unique((codes[middle - 1] << 42) | (codes[middle] << 21) | codes[middle + 1], return_inverse=True)
    known = np.unique(codes)
    vectors = letter_vectors(known)
    places = [np.searchsorted(known, (grams >> shift) & 0x1FFFFF) for shift in (42, 21, 0)]
    counts = np.bincount(doc * len(grams) + which, minlength=len(texts) * len(grams)).reshape(len(texts), len(grams)).astype(np.float32)
    total = np.zeros((len(texts), DIMS), np.float32)
    for start in range(0, len(grams), GRAMS):
        one, two, three = (np.roll(vectors, shift, axis=1)[at[start : start + GRAMS]] for shift, at in enumerate(places))
        total += counts[:, start : start + GRAMS] @ (one * two * three).astype(np.float32)
    return total, np.bincount(doc, minlength=len(texts)) > 0


def signs(packed: np.ndarray) -> np.ndarray:
    return np.unpackbits(packed, axis=1).astype(np.int8) * 2 - 1


def bits_of(column: pa.Array) -> np.ndarray:
    """Rows of packed bits from a binary column without nulls."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, DIMS // 8)


def encode(docs: DataFrame) -> DataFrame:
    """``id, lang, bits`` for ``id, lang, text``; a text without letters has null bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, _, _ in slices(batch.column("text")):
                for start in range(a, b, TEXTS):
                    part = batch.slice(start, min(TEXTS, b - start))
                    total, spoken = text_vectors(part.column("text").fill_null("").to_pylist())
                    bits = [row.tobytes() if some else None for row, some in zip(np.packbits(total > 0, axis=1), spoken)]
                    yield pa.RecordBatch.from_arrays([part.column("id"), part.column("lang"), pa.array(bits, pa.binary())], ["id", "lang", "bits"])

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, lang string, bits binary")


def profiles(encoded: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages in order and their summed vectors, at length 1. A task sends one row for each of its languages."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            langs, vectors = np.array(batch.column("lang").to_pylist(), object), signs(bits_of(batch.column("bits")))
            for lang in set(langs):
                sums[lang] = sums.get(lang, 0) + vectors[langs == lang].sum(axis=0, dtype=np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()), pa.array([s.tolist() for s in sums.values()], pa.list_(pa.int64()))], ["lang", "sums"])

    parts = encoded.where("lang is not null and bits is not null").select("lang", "bits").mapInArrow(add, "lang string, sums array<long>")
    places = parts.select("lang", F.posexplode("sums").alias("place", "value")).groupBy("lang", "place").agg(F.sum("value").alias("value"))
    rows = places.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("place", "value"))).getField("value").alias("sums")).orderBy("lang").collect()
    sums = np.array([r.sums for r in rows], float).reshape(-1, DIMS)
    return [r.lang for r in rows], sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1)


def identify_languages(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``id_col, lang_pred, score`` for every row of ``docs``.

    Profiles are learned from the rows where ``learn`` holds and text and ``lang_col`` are given; predictions use the text alone. ``score`` is the
    cosine, 0 at least. A text that is null or has no letter is ``und`` with score 0, and so is every text when nothing could be learned. Ties go to
    the first language in order; repeated rows are judged alike. The profiles of all languages are sent to the tasks, 8 KB each.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    lang = F.when(learn, F.col(lang_col)).alias("lang")
    encoded = encode(docs.select(F.col(id_col).alias("id"), lang, F.col(text_col).alias("text"))).checkpoint()
    langs, known = profiles(encoded)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = np.full(batch.num_rows, UNKNOWN, object), np.zeros(batch.num_rows)
            spoken = np.flatnonzero(batch.column("bits").is_valid().to_numpy(zero_copy_only=False))
            if langs and len(spoken):
                cosines = signs(bits_of(batch.column("bits").drop_null())) @ known.T / np.sqrt(DIMS)
                names[spoken], scores[spoken] = np.array(langs, object)[cosines.argmax(axis=1)], np.clip(cosines.max(axis=1), 0, 1)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(names, pa.string()), pa.array(scores)], ["id", "lang_pred", "score"])

    id_type = encoded.schema["id"].dataType.simpleString()
    return encoded.select("id", "bits").mapInArrow(predict, f"id {id_type}, lang_pred string, score double").withColumnRenamed("id", id_col)


def held_out(id_col: str = "doc_id") -> Column:
    """The quarter of the documents that nothing is learned from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the predicted language and its score; ``held_out`` documents are not learned from."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    found = identify_languages(docs, ~held_out())
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
