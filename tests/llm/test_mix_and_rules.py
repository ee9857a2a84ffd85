"""Source mixing and quality rules against plain Python versions."""

import math
import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from scoreroute.llm.quality_rules import allowed_losses, judge_quality, text_measures
from scoreroute.llm.source_mix import mix_sources, permuted


def test_permutation_maps_a_range_onto_itself(spark):
    for n in (1, 2, 7, 100):
        seen = [r[0] for r in spark.range(n).select(permuted(F.col("id"), F.lit(n), F.lit(5))).collect()]
        assert sorted(seen) == list(range(n))
    assert seen != sorted(seen)


def plain_targets(sizes):
    names = sorted((s for s in sizes if s is not None)) + ([None] if None in sizes else [])
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    left, target, free = 1.5 * sum(sizes.values()), {}, set(names)
    while free:
        level = left / sum(weight[s] for s in free)
        over = {s for s in free if level * weight[s] > 2 * sizes[s]}
        if not over:
            return target | {s: level * weight[s] for s in free}
        target |= {s: 2.0 * sizes[s] for s in over}
        left -= sum(2.0 * sizes[s] for s in over)
        free -= over
    return target


def test_mix_meets_targets(spark):
    rng = random.Random(2)
    rows = [(i, "".join(f"w{i}.{k}{rng.choice([' ', ' ', chr(10), '  - '])}" for k in range(rng.choice([0, 1, 5, 40, 300]))), rng.choice(["a", "b", "Ü", "d", None])) for i in range(120)]
    rows += [(500, None, "a"), (501, " \n ", "empty"), (502, "big " * 5000, "d"), (503, "x", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix, listed = mix_sources(docs, block_words=16, blocks_per_shard=50, docs_per_bucket=20)
    texts, words = {i: t or "" for i, t, _ in rows}, {i: (t or "").split() for i, t, _ in rows}
    sizes = defaultdict(int)
    for i, _, s in rows:
        sizes[s] += len(words[i])
    want = plain_targets(dict(sizes))
    assert {r.source: round(r.target, 6) for r in listed.collect()} == {s: round(t, 6) for s, t in want.items()}
    parts = mix.collect()
    taken, by_source, filled = Counter(), Counter(), Counter()
    for r in parts:
        assert r.text.split() == words[r.doc_id][r.first_word : r.first_word + r.n_words] and r.text in texts[r.doc_id]
        taken[r.doc_id] += r.n_words
        by_source[r.source] += r.n_words
        filled[r.shard, r.slot] += r.n_words
    assert all(abs(by_source[s] - t) <= 1 for s, t in want.items())
    assert all(taken[i] <= 2 * len(w) for i, w in words.items())
    assert max(filled.values()) == 16 and len({s for s, _ in filled}) > 3
    again, _ = mix_sources(docs.repartition(7), block_words=16, blocks_per_shard=50, docs_per_bucket=20)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, parts), key=str)
    assert mix_sources(docs.limit(0))[0].count() == 0


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    places = defaultdict(list)
    for i in range(len(words) - 2):
        places[tuple(words[i : i + 3])].append(i)
    inside = {i + k for p in places.values() if len(p) > 1 for i in p for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def test_measures_equal_plain_version(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choice(["a", "b", "é#", "X", " ", " ", "\n", "\x0b", "|"]) for _ in range(rng.randint(0, 80))) for _ in range(200)]
    texts += [None, "", " ", "a b c a b c", "a a a a", "one two " * 100_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = text_measures(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert {r[0]: tuple(r[1:]) for r in got} == {i: plain_measures(t) for i, t in enumerate(texts)}


def test_binomial_limit_is_exact(spark):
    for n, risk, level in ((10, 0.1, 0.05), (300, 0.01, 0.05), (600, 0.05, 0.01), (40, 0.5, 0.2), (0, 0.1, 0.1)):
        total, k = 0.0, -1
        while k < n and (total := total + math.comb(n, k + 1) * risk ** (k + 1) * (1 - risk) ** (n - k - 1)) <= level:
            k += 1
        assert spark.range(1).select(allowed_losses(F.lit(n).cast("long"), risk, F.lit(level))).first()[0] == k


def test_certified_rules_keep_good_documents(spark):
    rng = random.Random(8)
    good = lambda: " ".join(f"{rng.choice('abcdefgh')}{rng.randrange(10**6)}" for _ in range(80))
    rows = [(i, good() if i % 4 else re.sub(r"(\d) ", r"\1*** ", good()), "en" if i < 3900 else None, 0 if i % 4 == 0 else 1) for i in range(4000)]
    docs = spark.createDataFrame([r[:3] for r in rows] + [(9000, None, "en"), (9001, "few words", "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(r[0], r[3]) for r in rows if r[0] % 3] + [(77777, None)], "doc_id long, quality int")
    got = {r.doc_id: r for r in judge_quality(docs, labels).collect()}
    assert len(got) == 4002 and got[9000].base_failed and got[9001].base_failed
    assert all(got[i].kept == (q == 1) for i, _, lang, q in rows if lang)
    assert all(got[i].kept for i, _, lang, _ in rows if not lang)
    assert judge_quality(docs.limit(0), labels).count() == 0 and judge_quality(docs, labels.limit(0)).count() == 4002
