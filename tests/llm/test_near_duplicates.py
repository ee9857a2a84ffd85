"""Near-duplicate groups against comparing all pairs."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from scoreroute.llm.near_duplicates import components, group_near_duplicates, keep_one_of_each_group, likely_members, shingle_sets, signatures, still_open
from scoreroute.llm.texts import text_buffer


def lower(text):
    return re.sub("[A-Z]+", lambda m: m.group().lower(), text)


def plain_groups(rows, words, percent=80):
    sets = {}
    for i, t in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", lower(t or ""))
        sets[i] = {tuple(w[k : k + words]) for k in range(len(w) - words + 1)} if len(w) >= words else ({tuple(w)} if w else set())
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for x, i in enumerate(ids):
        for j in ids[x + 1 :]:
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i)) for i in ids}


def edited(rng, words, n):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("words", [2, 5])
def test_groups_equal_all_pairs(spark, words):
    rng = random.Random(words)
    texts = []
    for group, size in enumerate((1, 2, 3, 8, 40, 400)):
        base = [f"w{group}.{rng.randrange(400)}" for _ in range(120)]
        texts += [edited(rng, base, rng.randint(0, 12)) for _ in range(size)]
    texts += [texts[-1]] * 30 + [texts[-1].upper(), None, None, "", " ", "one", "ONE\n", "one two", "one two", "long " * 200_000]
    rng.shuffle(texts)
    rows = [(i * 3, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in group_near_duplicates(docs, words).collect()}
    assert got == plain_groups(rows, words)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (5, 139)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 10 for i in range(10, 61)}, **{i: 5 for i in range(100, 140)}, 5: 5}


def test_finished_components_are_not_searched_again(spark):
    """Every round costs the driver a job for each of its shuffles."""
    context = spark.sparkContext
    context.setJobGroup("stars", "components of stars")
    got = {r.node: r.root for r in components(spark.createDataFrame([(i, i % 3) for i in range(3, 40)], "a long, b long")).collect()}
    context.setLocalProperty("spark.jobGroup.id", None)
    assert got == {i: i % 3 for i in range(40)}
    assert 0 < len(context.statusTracker().getJobIdsForGroup("stars")) <= 12


def test_one_document_of_each_group_stays(spark):
    text = " ".join(map(str, range(50)))
    docs = spark.createDataFrame([(4, text, "b"), (2, text + " x", "a"), (9, None, "c"), (8, "", None)], "doc_id long, text string, n string")
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 8, 9]
    assert keep_one_of_each_group(docs.limit(0)).count() == 0


def test_few_documents_of_a_template_send_their_sets():
    """Letters from one template that are alike, but not enough to be linked, are told apart by their slots."""
    rng = random.Random(9)
    base = [f"w{rng.randrange(3000)}" for _ in range(1500)]
    data, bounds = text_buffer(pa.array([edited(rng, base, 160) for _ in range(512)]))
    slots = signatures(*shingle_sets(data, bounds, 2)).astype(np.uint8)
    rows = {"root": np.arange(512), "n": np.full(512, 1500), "query": np.arange(512) < 256, "slots": [s.tobytes() for s in slots]}
    assert len(likely_members(80)(pa.table(rows))) < 10
    rows["slots"][300] = rows["slots"][7]
    kept = likely_members(80)(pa.table(rows))["root"].to_pylist()
    assert 300 in kept and 7 in kept


def test_only_blocks_in_several_components_are_asked_again(spark):
    near = spark.createDataFrame([(1, 0, 0, True, 5), (1, 0, 0, False, 6), (2, 0, 0, True, 5), (2, 0, 0, False, 7), (2, 0, 1, False, 6)], "bucket long, asking int, asked int, query boolean, node long")
    roots = spark.createDataFrame([(5, 5), (6, 5)], "node long, root long")
    rows = still_open(near, roots, ["bucket", "asking", "asked"]).select("bucket", "asked", "node", "root").collect()
    assert sorted(map(tuple, rows)) == [(2, 0, 5, 5), (2, 0, 7, 7)]
