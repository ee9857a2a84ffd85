"""Line deduplication and benchmark decontamination against plain Python versions."""

import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from scoreroute.llm import decontaminate
from scoreroute.llm.decontaminate import BenchmarkWindows, drop_contaminated, mark_contamination
from scoreroute.llm.line_dedup import drop_repeated_lines
from scoreroute.llm.texts import span_hash, text_buffer


def lower(text):
    return re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")


def made_up_texts(seed=1, n=60):
    rng = random.Random(seed)
    lines = ["  A line that many documents SHARE\t", "é" * 19, "ü" * 20, "short", "", "Terms apply, see the notice below", "x y\x0b\x0c"]
    texts = ["\n".join(rng.choice([*lines, f"own line of its own {rng.random()}"]) for _ in range(rng.randint(0, 9))) for _ in range(n)]
    return [*texts, None, "", "\n", "word " * 300_000, "only one line that is fairly long"]


def test_line_dedup_equals_plain_version(spark):
    texts = made_up_texts()
    rows = [(i * 7 % 101, t, "own") for i, t in enumerate(texts)]
    key = lambda line: lower(line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for i, t, _ in rows:
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    gone = lambda i, line: len(key(line)) >= 20 and len(holders[key(line)]) >= 3 and i != max(holders[key(line)])
    want = {i: None if t is None else "\n".join(x for x in t.split("\n") if not gone(i, x)) for i, t, _ in rows}
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_lines string")
    got = drop_repeated_lines(docs, docs_per_chunk=9).collect()
    assert {r.doc_id: r.text for r in got} == want
    assert {r.doc_id: r.n_lines for r in got} == {i: (t or "").count("\n") + 1 for i, t, _ in rows}
    assert drop_repeated_lines(docs.limit(0)).count() == 0


@pytest.mark.parametrize("block_bytes", [1, 1 << 20])
def test_contamination_equals_plain_version(spark, block_bytes):
    rng = random.Random(3)
    vocabulary = ["alpha", "Beta", "étude", "x1", "delta"]
    say = lambda n: " ".join(rng.choice(vocabulary) + rng.choice(["", ",", "."]) for _ in range(n))
    items = [(1, say(4)), (2, say(6)), (10, "delta"), (3, None), (4, "..."), (5, say(5)), (6, say(2))]
    docs = [(i, say(rng.randint(0, 30))) for i in range(80)] + [(80, None), (81, ""), (82, items[1][1] + "-" + items[1][1])]
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    want = {}
    for i, t in docs:
        w, hit, found = words(t), set(), set()
        for item, text in items:
            v = words(text)
            n = min(len(v), 5)
            for p in range(len(v) - n + 1) if n else ():
                for q in range(len(w) - n + 1):
                    if w[q : q + n] == v[p : p + n]:
                        hit |= set(range(q, q + n))
                        found.add(str(item))
        want[i] = (len(w), sorted(hit), sorted(found))
    frame = spark.createDataFrame([(*d, "kept") for d in docs], "doc_id long, text string, n_words string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = mark_contamination(frame, benchmark, window=5, block_bytes=block_bytes if block_bytes > 1 else 200).collect()
    assert {r.doc_id: (r.n_words, r.hit_words, r.item_ids) for r in got} == want
    clean = drop_contaminated(frame, benchmark, window=5)
    assert clean.columns == frame.columns
    assert {r.doc_id: r.n_words for r in clean.collect()} == {i: "kept" for i, w in want.items() if not w[1]}
    assert mark_contamination(frame, benchmark.limit(0)).where(F.size("hit_words") > 0).count() == 0
    assert mark_contamination(frame.limit(0), benchmark).count() == 0


def test_colliding_hashes_are_no_contamination(monkeypatch):
    rng = random.Random(9)
    say = lambda n: " ".join(rng.choice(["ab", "ba", "é", "Abba"]) for _ in range(n))
    items, texts = [say(rng.randint(1, 7)) for _ in range(12)], [say(rng.randint(0, 40)) for _ in range(50)]
    data, bounds = text_buffer(pa.array(texts))
    want = BenchmarkWindows(list(range(12)), items, 4).scan(data, bounds)
    monkeypatch.setattr(decontaminate, "span_hash", lambda *span: span_hash(*span) % np.uint64(3))
    got = BenchmarkWindows(list(range(12)), items, 4).scan(data, bounds)
    assert want[1].any() and not want[1].all() and all((a == b).all() for a, b in zip(got, want))


def test_columns_with_names_of_the_operators_own(spark):
    names = ["_", "__", "_words", "_hit", "_items", "_others", "a.b"]
    rows = [(i, "one line that is fairly long", *range(7)) for i in range(4)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", *names])
    benchmark = spark.createDataFrame([(1, "other words")], "item_id long, text string")
    clean = drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and sorted(map(tuple, clean.collect())) == rows
    assert mark_contamination(docs, benchmark).columns == [*docs.columns, "n_words", "hit_words", "item_ids"]
    assert sorted(map(tuple, mark_contamination(docs, benchmark).collect()))[3][:9] == rows[3]
    kept = drop_repeated_lines(docs).collect()
    assert sorted(r.doc_id for r in kept if r.text) == [3] and {tuple(r[2:9]) for r in kept} == {tuple(range(7))}
