"""Language profiles: vectors against a plain sum over n-grams, and accuracy on documents that were not learned from."""

import zlib

import numpy as np
from pyspark.sql import functions as F

from scoreroute.llm.language_id import DIMS, identify_languages, language_report, letter_vectors, text_vectors


def plain_vector(text):
    total = np.zeros(DIMS)
    for word in "".join(c if c.isalpha() else " " for c in text.lower()).split():
        codes = [0, *map(ord, word), 0]
        for i in range(len(word)):
            one, two, three = letter_vectors(np.array(codes[i : i + 3]))
            total += one * np.roll(two, 1) * np.roll(three, 2)
    return total


def test_vectors_equal_plain_sums():
    texts = ["Ein Wort, zwei WÖRTER.", "", "123 !", "a", "İstanbul ve 東京 — 𝔘𝔫", "word " * 3000]
    vectors, spoken = text_vectors(texts)
    assert np.array_equal(vectors, [plain_vector(t) for t in texts])
    assert spoken.tolist() == [True, False, False, True, True, True]


def test_held_out_accuracy(spark, data_dir):
    report = language_report(spark, f"{data_dir}/sf0.01")
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "lang")
    rows = report.join(docs, "doc_id").collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 and r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows)
    unseen = [r for r in rows if r.held_out and r.lang and r.lang_pred != "und"]
    assert len(unseen) > 100 and sum(r.lang == r.lang_pred for r in unseen) / len(unseen) > 0.97


def test_odd_rows(spark):
    # The words are made up for the test.
    rows = [(1, "bo ba bo ba", "xx", "p"), (2, "kri kru kri", "yy", None), (3, "ba bo", None, "p"), (3, "ba bo", None, "p"), (None, "krukri", None, "p"), (5, None, "xx", "p"), (6, "12 %", "yy", "p"), (7, "ba " * 500_000, None, "p")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    got = sorted((r.doc_id or 0, r.lang_pred, r.score > 0) for r in identify_languages(docs, F.lit(True)).collect())
    assert got == [(0, "yy", True), (1, "xx", True), (2, "yy", True), (3, "xx", True), (3, "xx", True), (5, "und", False), (6, "und", False), (7, "xx", True)]
    assert {r.lang_pred for r in identify_languages(docs, F.lit(False)).collect()} == {"und"}
    assert identify_languages(docs.limit(0), F.lit(True)).count() == 0
