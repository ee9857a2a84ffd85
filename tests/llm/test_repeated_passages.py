"""Repeated passages against a plain search over all strings."""

import random

from scoreroute.llm.repeated_passages import cut_repeated_passages


def plain_cuts(rows):
    first = {}
    for i, t in rows:
        b = (t or "").encode()
        for k in range(len(b) - 49):
            first[b[k : k + 50]] = min(i, first.get(b[k : k + 50], i))
    out = {}
    for i, t in rows:
        b, gone = (t or "").encode(), set()
        for k in range(len(b) - 49):
            if first[b[k : k + 50]] < i:
                gone |= set(range(k, k + 50))
        runs = [k for k in sorted(gone) if k - 1 not in gone]
        out[i] = (len(b), len(gone), len(runs), bytes(c for k, c in enumerate(b) if k not in gone))
    return out


def test_cuts_equal_plain_search(spark):
    rng = random.Random(1)
    say = lambda n: "".join(rng.choice(["ab", "cde", " ", "é", "f", "\n", "gh"]) for _ in range(n))
    passages = [say(n) for n in (20, 30, 40, 80, 200)] + ["a" * 70, "ab" * 60, "x" * 49, "y" * 50]
    texts = ["".join(rng.choice([*passages, say(rng.randint(0, 60))]) for _ in range(rng.randint(0, 6))) for _ in range(150)]
    texts += [texts[3]] * 12 + [None, "", "short", passages[4], "z" * 300_000, "z" * 50, "q" + "z" * 49 + "q"]
    rows = [(i * 37 % 1009, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = plain_cuts([(i, t) for i, t in rows])
    for size in (7, 1000):
        got = cut_repeated_passages(docs, docs_per_chunk=size).collect()
        assert {r.doc_id: (r.n_bytes, sum(s.end - s.start for s in r.removed), len(r.removed), bytes(r.kept)) for r in got} == want
    assert cut_repeated_passages(docs.limit(0)).count() == 0
