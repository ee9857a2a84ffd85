"""Group near-duplicate documents: SuperMinHash signatures, banding, exact checks, union-find.

A document's set holds its distinct shingles of consecutive words. SuperMinHash deals every
shingle's ranks over the signature's slots by a permutation, so a slot's minimum comes from
different ranks of different shingles, estimates vary less than with independent hashes, and the
work on a document stops as soon as all its slots are filled.

Documents with equal sets become one class first. Classes meet in the buckets of signature bands,
and no bucket is ever spelled out in pairs:

1. every class is compared with its bucket's hub, the member that shares the most buckets overall;
2. in buckets that this leaves in several components, one byte of every slot is compared between the members outside the
   hub's component and the whole bucket, one block with one block at a time. Each such member is compared with the one that is
   nearest by these bytes, which joins most of them;
3. where members that the bytes put near each other still lie in several components, their sets are compared.

All steps compare full sets, so each link is exact. A pair that is similar enough fails to meet in a bucket, or to
look near by its bytes, only with the small probabilities given below.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreroute.llm.bit_table import probably_in
from scoreroute.llm.texts import mix, owners, packed, prefix_hash, signed, slices, span_hash, unpacked, word_hashes
from scoreroute.storage import ensure_checkpoint_dir, free_shuffles

#: 36 bands of 6 slots: a pair of similarity 0.8 misses all of them once in 55,000 times.
BANDS, BAND_SLOTS = 36, 6
#: A prime, so that every step length runs through all slots.
SLOTS = 223
#: Standard deviations by which the bytes' estimate may fall short: at 4.5 it misses a linked pair once in 290,000 times.
SLACK = 4.5
#: Shingles of a bucket's members in one block, about 1,000 documents; a task compares two blocks.
BLOCK = 1 << 19


def shingle_sets(data: np.ndarray, bounds: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Each document's distinct shingle hashes in ascending order, and its bounds in them."""
    hashes, at = word_hashes(data, bounds)
    size = np.diff(at)
    count = np.where(size >= words, size - words + 1, np.minimum(size, 1))
    cuts = np.concatenate([[0], np.cumsum(count)])
    doc = owners(cuts)
    start = np.arange(cuts[-1]) - cuts[doc] + at[doc]
    shingles = span_hash(prefix_hash(hashes), start, np.minimum(start + words, at[doc + 1]))
    for a, b in zip(cuts[:-1], cuts[1:]):
        shingles[a:b].sort()
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (doc[1:] != doc[:-1])
    return shingles[new], np.concatenate([[0], np.cumsum(new)])[cuts]


def signatures(shingles: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """SuperMinHash: one row of ``SLOTS`` values for each document; rows of empty sets mean nothing."""
    docs = len(cuts) - 1
    slots = np.full(docs * SLOTS, np.iinfo(np.uint64).max, np.uint64)
    doc = owners(cuts)
    draw = mix(shingles, seed=1)
    first, step = (draw % np.uint64(SLOTS)).astype(np.int64), ((draw >> np.uint64(32)) % np.uint64(SLOTS - 1)).astype(np.int64) + 1
    for rank in range(SLOTS):
        value = (mix(shingles, seed=rank + 2) >> np.uint64(8)) | np.uint64(rank << 56)
        np.minimum.at(slots, doc * SLOTS + (first + rank * step) % SLOTS, value)
        open_docs = (slots.reshape(docs, SLOTS) == np.iinfo(np.uint64).max).any(axis=1)
        left = open_docs[doc]
        if not left.any():
            break
        if not left.all():
            doc, shingles, first, step = doc[left], shingles[left], first[left], step[left]
    return slots.reshape(docs, SLOTS)


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """``id, n, mark, bands, slots`` for ``id, text``: set size, a 128-bit fingerprint of the set, band keys, and a byte of each slot."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, bounds in slices(batch.column("text")):
                shingles, cuts = shingle_sets(data, bounds, words)
                slots = signatures(shingles, cuts)
                rows = slots[:, : BANDS * BAND_SLOTS].reshape(-1, BAND_SLOTS)
                key = np.zeros(len(rows), np.uint64)
                for slot in rows.T:
                    key = mix(key ^ slot)
                key = mix(key + np.tile(np.arange(BANDS, dtype=np.uint64), b - a))
                sums = [np.concatenate([[0], np.cumsum(mix(shingles, seed=s), dtype=np.uint64)])[cuts] for s in (500, 501)]
                mark = np.stack([np.diff(s.astype(np.uint64)) for s in sums], axis=1).ravel()
                lists = [pa.ListArray.from_arrays(np.arange(0, (b - a + 1) * k, k, dtype=np.int32), signed(v)) for k, v in ((2, mark), (BANDS, key))]
                low = pa.array([row.tobytes() for row in slots.astype(np.uint8)], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(a, b - a), pa.array(np.diff(cuts)), *lists, low], ["id", "n", "mark", "bands", "slots"])

    return docs.mapInArrow(sketch, f"{docs.select('id').schema.toDDL()}, n long, mark array<long>, bands array<long>, slots binary")


def full_sets(docs: DataFrame, words: int) -> DataFrame:
    """``node, n, shingles`` for ``id, text``: the sets themselves."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, bounds in slices(batch.column("text")):
                shingles, cuts = shingle_sets(data, bounds, words)
                lists = pa.ListArray.from_arrays(cuts.astype(np.int32), signed(shingles))
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(a, b - a), pa.array(np.diff(cuts)), lists], ["node", "n", "shingles"])

    return docs.mapInArrow(collect, "node long, n long, shingles array<long>")


def hang_neighbours(edges: DataFrame) -> DataFrame:
    """One round of :func:`components` over distinct edges ``a, b`` with ``a > b``."""
    both = edges.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e")).select("e.*")
    lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    wide = edges.join(lowest.withColumnRenamed("a", "b"), "b").select("a", F.col("low").alias("b"))
    low = wide.groupBy("a").agg(F.min("b").alias("low"))
    hung = wide.join(low, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
    return hung.select("e.*").where("a <> b").distinct().checkpoint()


def only_stars(edges: DataFrame) -> bool:
    """Whether in distinct edges ``a, b`` every ``a`` has one edge and is no other edge's ``b``."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up")), F.struct(F.col("b").alias("node"), F.lit(0).alias("up")))).alias("e")).select("e.*")
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.count(F.lit(1)).alias("edges")).agg(F.count_if((F.col("up") > 0) & (F.col("edges") > 1))).first()[0] == 0


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for ``a, b``: the smallest node that each linked node can reach.

    Union-find over joins: every round hangs each node's neighbours under the smallest of them, first those above
    the node and then those below it, until only stars are left. Rounds grow with the logarithm of a
    component's size, and no node's neighbours are gathered.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    free_shuffles(edges.sparkSession)
    while not only_stars(edges):
        edges = hang_neighbours(edges)
        free_shuffles(edges.sparkSession)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def similar(common, n, m, percent: int):
    """Whether sets of sizes ``n`` and ``m`` with ``common`` elements are linked; for columns and arrays alike."""
    return 100 * common >= percent * (n + m - common)


def near_by_slots(rows: pa.Table, percent: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each ``query`` row of two blocks with the other rows, of other components, that its slots' bytes put near it, and their equal slots."""
    share = percent / 100
    least = SLOTS * share - SLACK * (SLOTS * share * (1 - share)) ** 0.5
    root, n, query = (rows[c].to_numpy() for c in ("root", "n", "query"))
    slots = np.frombuffer(b"".join(rows["slots"].to_pylist()), np.uint8).reshape(-1, SLOTS)
    others = np.flatnonzero(~query)
    for q in np.flatnonzero(query):
        near_size = 100 * np.minimum(n[q], n[others]) >= percent * np.maximum(n[q], n[others])
        open_ones = others[near_size & (root[others] != root[q])]
        equal = (slots[open_ones] == slots[q]).sum(axis=1)
        if (near := equal >= least).any():
            yield q, open_ones[near], equal[near]


def near_members(percent: int):
    """The rows of two blocks of a bucket that may be linked across components; ``nearest`` is each ``query`` row's most likely link."""

    def near(rows: pa.Table) -> pa.Table:
        keep, nearest = np.zeros(len(rows), bool), np.full(len(rows), -1)
        for q, others, equal in near_by_slots(rows, percent):
            keep[q] = keep[others] = True
            nearest[q] = others[equal.argmax()]
        link = pa.array(rows["node"].to_numpy()[nearest], mask=nearest < 0)
        return rows.select(["bucket", "asking", "asked", "query", "node"]).append_column("nearest", link).filter(pa.array(keep))

    return near


def likely_members(percent: int):
    """The rows of two blocks of a bucket that may be linked across components."""

    def likely(rows: pa.Table) -> pa.Table:
        keep = np.zeros(len(rows), bool)
        for q, near, _ in near_by_slots(rows, percent):
            keep[q] = keep[near] = True
        return rows.drop_columns(["slots", "n"]).filter(pa.array(keep))

    return likely


def compare_blocks(percent: int):
    """For two blocks of a bucket: links of the ``query`` rows to the other rows, one for each component met."""

    def compare(rows: pa.Table) -> pa.Table:
        node, root, n = (rows[c].to_numpy() for c in ("node", "root", "n"))
        query, sets = rows["query"].to_numpy(), rows["shingles"].combine_chunks()
        values, cuts = sets.flatten().to_numpy(), np.concatenate([[0], np.cumsum(n)])
        owner = owners(cuts)
        order = np.argsort(values, kind="stable")
        ordered, owner = values[order], owner[order]
        found = []
        for q in np.flatnonzero(query):
            mine = values[cuts[q] : cuts[q + 1]]
            low, high = np.searchsorted(ordered, mine), np.searchsorted(ordered, mine, "right")
            span = high - low
            places = np.repeat(low - np.concatenate([[0], np.cumsum(span)[:-1]]), span) + np.arange(span.sum())
            common = np.bincount(owner[places], minlength=len(node))
            near = np.flatnonzero(similar(common, n[q], n, percent) & (root != root[q]))
            near = near[np.unique(root[near], return_index=True)[1]]
            found += [(node[q], node[i]) for i in near]
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    return compare


def linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full sets are similar enough."""
    one, other = (sets.select(F.col("node").alias(c), F.col("n").alias(f"n_{c}"), F.col("shingles").alias(f"shingles_{c}")) for c in ("a", "b"))
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return pairs.join(one, "a").join(other, "b").where(similar(common, F.col("n_a"), F.col("n_b"), percent)).select("a", "b").checkpoint()


def asked_blocks(placed: DataFrame, hubs: DataFrame, roots: DataFrame, classes: DataFrame) -> DataFrame:
    """The members of buckets that still lie in several components by their ``roots``, dealt to pairs of blocks.

    Each member is asked by every block of its bucket, and each member outside the hub's component asks every block (``query``).
    """
    rooted = placed.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    main = hubs.join(roots, F.col("hub") == F.col("node"), "left").select("bucket", F.coalesce("root", "hub").alias("main"))
    members = F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("same")
    open_buckets = rooted.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.max("members").alias("size"), members).where("low <> high and size > 2")
    # Buckets with the same members ask the same questions.
    open_buckets = open_buckets.groupBy("same", "size").agg(F.min("bucket").alias("bucket")).select("bucket")
    left = rooted.join(open_buckets, "bucket", "left_semi").join(main, "bucket")
    left = left.select("bucket", "node", "root", F.ceil(F.col("shingles") / BLOCK).cast("int").alias("blocks"), (F.col("root") != F.col("main")).alias("stray"))
    left = left.withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int")).withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    asked = F.struct(F.col("other").alias("asking"), F.col("own").alias("asked"), F.lit(False).alias("query"))
    asking = F.struct(F.col("own").alias("asking"), F.col("other").alias("asked"), F.lit(True).alias("query"))
    dealt = left.withColumn("role", F.explode(F.when(F.col("stray"), F.array(asked, asking)).otherwise(F.array(asked))))
    return dealt.select("bucket", "role.*", "node", "root").join(classes.select("node", "n", "slots"), "node")


def still_open(near: DataFrame, roots: DataFrame, parts: list[str]) -> DataFrame:
    """The rows of ``near``, with their ``root``, of those pairs of blocks that still hold several components.

    Components only grow, so members that nothing of another component was near to before need not be asked again.
    """
    rooted = near.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    several = rooted.groupBy(*parts).agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high").select(*parts)
    return rooted.join(several, parts, "left_semi")


def link_classes(classes: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``node, root`` of the classes ``node, n, bands, slots`` that are linked to others."""
    placed = classes.select("node", "n", F.explode("bands").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("members"), F.sum("n").alias("shingles")).where("members > 1")
    placed = placed.join(shared, "bucket").checkpoint()
    weight = placed.groupBy("node").agg(F.sum("members").alias("weight"))
    hubs = placed.join(weight, "node").groupBy("bucket").agg(F.max(F.struct("weight", (-F.col("node")).alias("node"), "n")).alias("hub"))
    hubs = hubs.select("bucket", (-F.col("hub.node")).alias("hub"), F.col("hub.n").alias("hub_n"))
    near_size = 100 * F.least("n", "hub_n") >= percent * F.greatest("n", "hub_n")
    pairs = placed.join(hubs, "bucket").where((F.col("node") != F.col("hub")) & near_size).select("node", "hub").distinct().checkpoint()

    # Sets are the bulk of the data: only the documents of some bucket send theirs.
    wanted = placed.select(F.col("node").alias("id")).distinct().checkpoint()
    sets = full_sets(probably_in(docs, wanted, "id").join(wanted, "id").dropDuplicates(["id", "text"]), words).checkpoint()
    free_shuffles(docs.sparkSession)
    roots = components(linked(pairs.select(F.col("node").alias("a"), F.col("hub").alias("b")), sets, percent))

    # Later links join components, so each search starts from the roots found before.
    parts = ["bucket", "asking", "asked"]
    near = asked_blocks(placed, hubs, roots, classes).groupBy(*parts).applyInArrow(near_members(percent), "bucket long, asking int, asked int, query boolean, node long, nearest long").checkpoint()
    free_shuffles(docs.sparkSession)
    nearest = near.where("nearest is not null").select(F.col("node").alias("a"), F.col("nearest").alias("b")).distinct()
    ends = nearest.select(F.explode(F.array("a", "b")).alias("node"))
    roots = components(roots.toDF("a", "b").unionByName(linked(nearest, probably_in(sets, ends, "node"), percent)))

    likely = still_open(near.drop("nearest"), roots, parts).join(classes.select("node", "n", "slots"), "node").groupBy(*parts)
    likely = likely.applyInArrow(likely_members(percent), "bucket long, asking int, asked int, query boolean, node long, root long").checkpoint()
    free_shuffles(docs.sparkSession)
    tasks = likely.join(probably_in(sets, likely, "node"), "node").select(*parts, "query", "node", "root", "n", "shingles")
    more = tasks.groupBy(*parts).applyInArrow(compare_blocks(percent), "a long, b long")
    return components(roots.toDF("a", "b").unionByName(more))


def group_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_shingles, component_id, kept`` for every row of ``docs``.

    Documents are linked when their shingle sets' intersection is at least ``percent`` of the union.
    ``component_id`` is the smallest id a document reaches over links, and ``kept`` marks the document with that id.
    A text of fewer than ``words`` words is one shingle; a null or blank text has none and is
    linked with nothing. Ids are 64-bit integers; rows that share an id are one document.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketched = sketches(texts, words).checkpoint()
    classes = sketched.where("n > 0").groupBy("n", "mark").agg(F.min("id").alias("node"), F.any_value("bands").alias("bands"), F.any_value("slots").alias("slots")).checkpoint()
    roots = link_classes(classes, texts, words, percent)
    lowest = classes.drop("bands", "slots").join(roots, "node", "left").select("n", "mark", F.coalesce("root", "node").alias("component"))
    grouped = sketched.drop("bands", "slots").join(lowest, ["n", "mark"], "left").withColumn("component", F.coalesce("component", "id"))
    return grouped.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the size of its set of word pairs, its group, and whether it stands for the group."""
    return group_near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"), words=2)


def keep_one_of_each_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without the near duplicates of a document with a smaller id; columns unchanged."""
    copies = group_near_duplicates(docs, words, percent).where(~F.col("kept")).select("doc_id").distinct()
    return unpacked(packed(docs, "doc_id").join(copies, "doc_id", "left_anti"), docs.columns, ("doc_id",))
