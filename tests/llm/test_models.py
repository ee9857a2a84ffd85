"""The two language models: exact base figures, normalised probabilities, held-out accuracy."""

import math
import os
import random
import re
import zlib
from collections import Counter
from urllib.parse import urlparse

import numpy as np
from pyspark.sql import functions as F
from scoreroute.llm.language_model import MIN_COUNT, RARE, TRAITS, class_sizes, classed_words, score_texts, trained, word_counts, word_traits


def made_up_corpus(rng, n, lengths=(20, 60)):
    """Two made-up languages: common words of the same language keep together."""
    common = [["the", "of", "and", "to"], ["der", "und", "zu", "die"]]
    return [" ".join(rng.choice(common[i % 2]) if rng.random() < 0.6 else f"r{rng.randrange(500)}" for _ in range(rng.randint(*lengths))) for i in range(n)]


def test_language_model(spark):
    texts = [*made_up_corpus(random.Random(1), 700), None, "", "THE The the", *made_up_corpus(random.Random(4), 2, (200_000, 200_000))]
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in range(len(texts))}
    words = {i: [re.sub("[A-Z]+", lambda m: m.group().lower(), w) for w in (t or "").split()] + [None] for i, t in enumerate(texts)}
    count = Counter(w for i, ws in words.items() if not held[i] for w in ws)
    n, v = sum(count.values()), len(count)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = score_texts(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, docs_per_chunk=100).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ws = words[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[r.doc_id], len(ws), sum(count[w] > 0 for w in ws), n)
        assert math.isclose(r.base_score, sum(math.log10((count[w] + 1) / (n + v + 1)) for w in ws), rel_tol=1e-9, abs_tol=1e-6)
    unseen = [r for r in rows if r.held_out and 20 < r.n_tokens < 100]
    assert sum(r.score for r in unseen) > 0.97 * sum(r.base_score for r in unseen)
    assert score_texts(docs.limit(0), F.lit(False)).count() == 0 and score_texts(docs, F.lit(True)).count() == len(texts)


def test_word_model_is_normalised(spark):
    texts = spark.createDataFrame([(t,) for t in [*made_up_corpus(random.Random(7), 900), None, "", "é"]], "text string")
    words = classed_words(texts)
    sizes, rows = class_sizes(words), words.collect()
    share = Counter()
    for r in rows:
        share[r["class"]] += (r.total + (r["class"] == RARE)) / sizes[r["class"]]
    share[RARE] += 1 / sizes[RARE]  # the share of all unknown words
    assert all(math.isclose(x, 1) for x in share.values())
    assert all((r["class"] == RARE) == (r.total < MIN_COUNT) for r in rows if r["class"] >= 510) and len(share) > 500
    counts = np.random.default_rng(1).integers(0, 9, (5, 4)).astype(float)
    for p in (trained(counts), trained(0 * counts)):
        assert p.shape == (5, 4) and np.allclose(p.sum(axis=1), 1) and (p > 0).all()
    assert np.allclose(trained(counts * 100), counts / counts.sum(axis=1, keepdims=True), atol=0.1)


def test_traits_are_gathered_for_frequent_words_only(spark):
    texts = spark.createDataFrame([(" ".join(["often"] * 12 + [f"r{i}_{k}" for k in range(50)]),) for i in range(40)], "text string")
    counts = word_counts(texts)
    frequent = counts.where(F.col("total") >= MIN_COUNT)
    found = word_traits(texts, np.zeros(0, np.uint64), np.zeros((1, TRAITS), np.int64), frequent).collect()
    assert sorted((r.word, r.total) for r in found) == sorted(map(tuple, frequent.collect()))
    assert len(found) == 2 and counts.count() == 2002


def test_language_model_takes_short_and_repeated_texts(spark):
    docs = spark.createDataFrame([(1, None), (1, None), (2, "a"), (2, "a"), (3, "")], "doc_id long, text string").repartition(5)
    rows = sorted(score_texts(docs, F.lit(None).cast("boolean"), docs_per_chunk=1).collect())
    assert [r.n_tokens for r in rows] == [1, 1, 2, 2, 1] and rows[0] == rows[1] and rows[2] == rows[3] and rows[0].score == rows[4].score


def stored_bytes(spark):
    root = urlparse(spark.sparkContext.getCheckpointDir()).path
    return sum(os.path.getsize(os.path.join(folder, f)) for folder, _, files in os.walk(root) for f in files)
