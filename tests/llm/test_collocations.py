"""Collocations against counting every phrase in plain Python."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from scoreroute.llm.collocations import mine_collocations, summary


def plain(rows, min_count, top, longest=5):
    """Every language's phrases as (rank, phrase, a, l, r, n, score)."""
    counts = defaultdict(Counter)
    for lang, text in rows:
        lowered = re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            for k in range(1, longest + 1):
                counts[lang or "und"].update(" ".join(words[i : i + k]) for i in range(len(words) - k + 1))
    found = {}
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if " " not in p)
        kept = {p: a for p, a in f.items() if " " in p and a >= min_count}
        ranked = []
        for p, a in kept.items():
            if any(f" {p} " in f" {q} " and q != p and b >= a for q, b in kept.items()):
                continue
            w = p.split(" ")
            cuts = [(f[" ".join(w[:k])], f[" ".join(w[k:])]) for k in range(1, len(w))]
            score, _, (l, r) = min((1000 * a * n // (l * r), k, (l, r)) for k, (l, r) in enumerate(cuts))
            ranked.append((-score, -a, p.encode(), (p, a, l, r, n, score)))
        found[lang] = [(i + 1, *row[-1]) for i, row in enumerate(sorted(ranked)[:top])]
    return {lang: rows for lang, rows in found.items() if rows}


@pytest.mark.parametrize("min_count,top", [(5, 40), (20, 2000)])
def test_equal_to_plain_counting(spark, min_count, top):
    rng = random.Random(min_count)
    vocabulary = [f"w{i}" for i in range(40)] + ["É", "é", "zu m", "Über", "$%"]
    fixed = ["New York City", "in spite of all that", "a a a a a a", "É é É"]
    rows = []
    for _ in range(400):
        words = [rng.choice(fixed) if rng.random() < 0.1 else vocabulary[int(rng.random() ** 2 * len(vocabulary))] for _ in range(rng.randint(0, 60))]
        rows.append((rng.choice(["en", "en", "de", None]), "".join(w + rng.choice([" ", " ", " ", "\t", "  ", ", ", "\n", "."]) for w in words)))
    rows += [("en", None), ("de", ""), (None, None), ("fr", "  "), ("fr", "too few")] + [("en", "W1 w2, w3 " * 30_000)] + [rows[0]] * 10
    docs = spark.createDataFrame([(lang, text, "x") for lang, text in rows], "lang string, text string, phrase string")
    got = defaultdict(list)
    for r in mine_collocations(docs.repartition(5), min_count, top=top).orderBy("lang", "rank").collect():
        got[r.lang].append(tuple(r)[1:])
    assert dict(got) == plain(rows, min_count, top)


def test_empty_table(spark):
    assert mine_collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_summaries_keep_all_frequent_keys():
    rng = np.random.default_rng(3)
    keys = np.concatenate([np.repeat(np.arange(40), 100), rng.integers(1000, 60_000, 80_000)])
    rng.shuffle(keys)
    batches = [pa.RecordBatch.from_arrays([pa.array(part), pa.array(np.ones(len(part), np.int64))], ["hash", "n"]) for part in np.array_split(keys, 50)]
    # More counters than mass / threshold: few others survive. Far fewer: the summary has to grow, but loses nothing.
    for capacity, most in ((2 * len(keys) // 100, 200), (20, 60_000)):
        kept = set(next(summary(capacity, 100)(iter(batches))).column(0).to_pylist())
        assert set(range(40)) <= kept and len(kept) <= most
