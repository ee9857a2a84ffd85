"""Remove passages that already stand in an earlier document, byte for byte.

Matches of ``MATCH`` bytes are found with sparse suffix arrays. Only anchors are indexed: of all
``GRAM``-byte strings in a match, the one with the smallest hash, so that equal matches have equal
anchors. Three steps share one distribution of the texts over chunks:

1. chunks send their anchors' hashes to the index's shards and learn which ones other chunks hold too;
2. they send the text around those anchors. A shard keeps it in a logarithmic family of suffix arrays:
   every few chunks' suffixes are a new level, equal-sized levels merge, so n batches leave about
   log n levels. Every chunk's suffixes are then scanned against all levels for the earliest holder;
3. chunks cut out every byte under a match that an earlier document holds.

A passage that many documents of a chunk share is sent once, for the earliest of them.
"""

from __future__ import annotations

from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreroute.llm.texts import CHUNK, in_chunks, mix, owners, prefix_hash, shard_count, span_hash, text_buffer

MATCH, GRAM = 50, 20
REACH = MATCH - GRAM
WIDTH = REACH + MATCH
#: Chunks whose suffixes are sorted as one new level.
CHUNKS_PER_LEVEL = 64
#: Bytes hashed at once; small enough for the processor's cache.
STEP = 1 << 17
LOW = np.uint64((1 << 24) - 1)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    padded = np.concatenate([values, np.full(-len(values) % width, np.iinfo(np.uint64).max, np.uint64)]).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: len(values) - width + 1], ahead[width - 1 : len(values)])


def anchors(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """Anchors in text order: ``place``, ``gram`` (its hash), ``doc``, and the ``first`` and ``last`` match start they stand for."""
    parts = []
    for begin in range(0, len(data) - MATCH + 1, STEP):
        piece = data[begin : begin + STEP + MATCH - 1]
        start = np.arange(len(piece) - GRAM + 1)
        gram = span_hash(prefix_hash(piece), start, start + GRAM)
        # Ties go to the left: the low bits hold the place.
        best = sliding_minimum((gram & ~LOW) | start.astype(np.uint64), REACH + 1)
        place = (best & LOW).astype(np.int64)
        start = start[: len(place)]
        inside = np.ones(len(start), bool)
        for edge in bounds[np.searchsorted(bounds, begin, "right") : np.searchsorted(bounds, begin + len(piece))] - begin:
            inside[max(0, edge - MATCH + 1) : edge] = False
        new = np.ones(len(start) + 1, bool)
        new[1:-1] = (place[1:] != place[:-1]) | (inside[1:] != inside[:-1])
        new = np.flatnonzero(new)
        first, last = new[:-1], new[1:] - 1
        good = inside[first]
        first, last = first[good], last[good]
        parts.append(np.stack([place[first] + begin, first + begin, last + begin, gram[place[first]].view(np.int64)]))
    place, first, last, gram = np.concatenate([np.zeros((4, 0), np.int64), *parts], axis=1)
    # An anchor's match starts may have been cut in two where a piece ended.
    new = np.ones(len(place) + 1, bool)
    new[1:-1] = (place[1:] != place[:-1]) | (first[1:] != last[:-1] + 1)
    new = np.flatnonzero(new)
    place, first, last, gram = place[new[:-1]], first[new[:-1]], last[new[1:] - 1], gram[new[:-1]]
    return {"place": place, "first": first, "last": last, "gram": gram.view(np.uint64), "doc": np.searchsorted(bounds, first, "right") - 1}


def surroundings(data: np.ndarray, bounds: np.ndarray, found: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The ``WIDTH`` bytes around each anchor, zero outside its document, and a hash of them and of their limits."""
    padded = np.concatenate([np.zeros(REACH, np.uint8), data, np.zeros(MATCH, np.uint8)])
    text = np.lib.stride_tricks.sliding_window_view(padded, WIDTH)[found["place"]]
    left, right = found["place"] - bounds[found["doc"]], bounds[found["doc"] + 1] - found["place"]
    edge, at = np.flatnonzero((left < REACH) | (right < MATCH)), np.arange(-REACH, MATCH)
    text[edge] *= (at >= -left[edge, None]) & (at < right[edge, None])
    inside = np.minimum(left, REACH) * WIDTH + np.minimum(right, MATCH)
    row = np.arange(len(text)) * WIDTH
    key = np.concatenate([span_hash(prefix_hash(text[a : a + 4096].ravel()), row[: len(text[a : a + 4096])], row[: len(text[a : a + 4096])] + WIDTH) for a in range(0, len(text), 4096)] or [np.zeros(0, np.uint64)])
    return text, mix(key + inside.astype(np.uint64) + mix(found["gram"]))


class SuffixLevels:
    """Sorted arrays of match hashes with their earliest holders, in geometrically growing levels."""

    def __init__(self):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, match: np.ndarray, holder: np.ndarray) -> None:
        while len(match):
            order = np.argsort(match)
            match, holder = match[order], holder[order]
            new = np.flatnonzero(np.append(True, match[1:] != match[:-1]))
            match, holder = match[new], np.minimum.reduceat(holder, new)
            if not self.levels or len(self.levels[-1][0]) > 2 * len(match):
                break
            old = self.levels.pop()
            match, holder = np.concatenate([old[0], match]), np.concatenate([old[1], holder])
        self.levels.append((match, holder))

    def earliest(self, match: np.ndarray) -> np.ndarray:
        out = np.full(len(match), np.iinfo(np.int64).max)
        for known, holder in self.levels:
            if len(known):
                place = np.minimum(np.searchsorted(known, match), len(known) - 1)
                out = np.where(known[place] == match, np.minimum(out, holder[place]), out)
        return out


def chunk_of(texts: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, bytes and bounds of a chunk's documents, by id."""
    texts = texts.sort_by("id")
    data, bounds = text_buffer(texts["text"])
    return texts["id"].to_numpy(), data[bounds[0] : bounds[-1]], bounds - bounds[0]


def shared_anchors(ids: np.ndarray, data: np.ndarray, bounds: np.ndarray, elsewhere: np.ndarray) -> tuple[dict, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors that stand in other documents too, their surroundings and keys, and whether an earlier document of the chunk has the same."""
    found = anchors(data, bounds)
    holder = ids[found["doc"]]
    short = (found["gram"] >> np.uint64(32)).astype(np.uint32)
    order = np.argsort(short, kind="stable")
    gram, ordered = short[order], holder[order]
    cuts = np.flatnonzero(np.append(True, gram[1:] != gram[:-1])) if len(gram) else np.zeros(0, np.int64)
    several = np.maximum.reduceat(ordered, cuts) != np.minimum.reduceat(ordered, cuts) if len(gram) else np.zeros(0, bool)
    known = np.union1d(gram[cuts[several]], elsewhere)
    place = np.minimum(np.searchsorted(known, short), max(len(known) - 1, 0))
    mine = np.flatnonzero(known[place] == short) if len(known) else np.zeros(0, np.int64)
    found = {k: v[mine] for k, v in found.items()}
    text, key = surroundings(data, bounds, found)
    _, first, inverse = np.unique(key, return_index=True, return_inverse=True)
    return found, text, key, ids[found["doc"]] > ids[found["doc"][first]][inverse]


def cut_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", docs_per_chunk: int = 1024) -> DataFrame:
    """``id_col, n_bytes, removed, kept`` for every row of ``docs``.

    A byte is removed if a string of ``MATCH`` bytes over it also starts in a document with a smaller id.
    ``removed`` lists the maximal runs (``start``, ``end`` in UTF-8 bytes) and ``kept`` the bytes left, which may
    begin or end inside a character. Strings are judged on the texts as given and never cross documents. A null
    text is empty; ids are 64-bit integers, and rows that share an id are never matched with each other.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    chunks, shards = in_chunks(texts, "id", docs_per_chunk), np.uint64(shard_count(docs, 2048))

    def by_shard(chunk: int, key: np.ndarray, columns: dict[str, np.ndarray]) -> pa.Table:
        """One row for each shard, with the columns' values as bytes."""
        shard = key % shards
        order = np.argsort(shard, kind="stable")
        cuts = np.flatnonzero(np.append(True, np.diff(shard[order]) > 0)) if len(order) else np.zeros(0, np.int64)
        ends = np.append(cuts[1:], len(order))
        packed = {name: [values[order[a:b]].tobytes() for a, b in zip(cuts, ends)] for name, values in columns.items()}
        named = {"chunk": pa.array([chunk] * len(cuts), pa.int32()), "shard": pa.array(shard[order[cuts]].astype(np.int64))}
        return pa.table(named | {k: pa.array(v, pa.binary()) for k, v in packed.items()})

    def unpack(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
        return [np.frombuffer(x, kind) for x in column.to_pylist()]

    def list_anchors(asked: pa.Table) -> pa.Table:
        _, data, bounds = chunk_of(asked)
        gram = np.sort(anchors(data, bounds)["gram"])
        gram = gram[np.append(True, gram[1:] != gram[:-1])[: len(gram)]]
        return by_shard(asked[CHUNK][0].as_py(), gram, {"grams": (gram >> np.uint64(32)).astype(np.uint32)})

    def find_shared(listed: pa.Table) -> pa.Table:
        grams = unpack(listed["grams"], np.uint32)
        known, count = np.unique(np.concatenate(grams), return_counts=True)
        shared = [g[count[np.searchsorted(known, g)] > 1].tobytes() for g in grams]
        return pa.table({"chunk": listed["chunk"], "grams": pa.array(shared, pa.binary())})

    def send_surroundings(asked: pa.Table, shared: pa.Table) -> pa.Table:
        if not len(asked):
            return by_shard(0, np.zeros(0, np.uint64), {c: np.zeros(0) for c in ("key", "holder", "limits", "around")})
        ids, data, bounds = chunk_of(asked)
        elsewhere = np.concatenate([np.zeros(0, np.uint32), *unpack(shared["grams"], np.uint32)])
        found, text, key, later = shared_anchors(ids, data, bounds, elsewhere)
        one = np.flatnonzero(~later)
        one = one[np.unique(key[one], return_index=True)[1]]
        limits = np.stack([found["place"] - found["last"], found["place"] - found["first"]], axis=1)[one].astype(np.int16)
        text, at = text[one], np.arange(WIDTH)
        text[(at < REACH - limits[:, 1:]) | (at >= WIDTH - limits[:, :1])] = 0
        rows = {"key": key[one], "holder": ids[found["doc"][one]], "limits": limits, "around": text}
        return by_shard(asked[CHUNK][0].as_py(), found["gram"][one], rows)

    def scan(sent: pa.Table) -> pa.Table:
        keys, holders = unpack(sent["key"], np.uint64), unpack(sent["holder"], np.int64)
        key, holder = np.concatenate(keys), np.concatenate(holders)
        order = np.lexsort((holder, key))
        # Whoever isn't the first with the same surroundings has an earlier holder for every match there.
        mask = np.full(len(key), 0xFFFFFFFF, np.uint32)
        mask[order[np.append(True, key[order][1:] != key[order][:-1])]] = 0
        levels, matches, cuts = SuffixLevels(), [], np.cumsum([0, *map(len, keys)])
        for begin, around, limits in zip(cuts, unpack(sent["around"], np.uint8), unpack(sent["limits"], np.int16)):
            low, high = limits.reshape(-1, 2).T.astype(np.int64)
            count = np.where(mask[begin : begin + len(low)] == 0, high - low + 1, 0)
            row = np.repeat(np.arange(len(low)), count)
            offset = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + low[row]
            start = row * WIDTH + REACH - offset
            match = span_hash(prefix_hash(around), start, start + MATCH)
            matches.append((match, begin + row, offset.astype(np.uint32)))
        suffixes = []
        for batch in batched(matches, CHUNKS_PER_LEVEL):
            match, row, offset = map(np.concatenate, zip(*batch))
            order = np.argsort(match)
            suffixes.append((match[order], row[order], offset[order]))
            levels.add(match[order], holder[row[order]])
        for match, row, offset in suffixes:
            hit = levels.earliest(match) < holder[row]
            np.bitwise_or.at(mask, row[hit], np.uint32(1) << offset[hit])
        earlier = [mask[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
        return pa.table({"chunk": sent["chunk"], "key": sent["key"], "earlier": pa.array(earlier, pa.binary()), "grams": pa.array([b""] * len(earlier), pa.binary())})

    def cut(asked: pa.Table, answers: pa.Table) -> pa.Table:
        ids, data, bounds = chunk_of(asked)
        elsewhere = np.concatenate([np.zeros(0, np.uint32), *unpack(answers["grams"], np.uint32)])
        found, _, key, later = shared_anchors(ids, data, bounds, elsewhere)
        known = np.concatenate([np.zeros(0, np.uint64), *unpack(answers["key"], np.uint64)])
        masks = np.concatenate([np.zeros(0, np.uint32), *unpack(answers["earlier"], np.uint32)])
        order = np.argsort(known)
        mask = np.full(len(key), 0, np.uint32)
        if len(known):
            place = order[np.minimum(np.searchsorted(known, key, sorter=order), len(known) - 1)]
            mask = np.where(known[place] == key, masks[place], 0)
        mask = np.where(later, np.uint32(0xFFFFFFFF), mask)
        count = found["last"] - found["first"] + 1
        row = np.repeat(np.arange(len(count)), count)
        start = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + found["first"][row]
        hit = (mask[row] >> (found["place"][row] - start).astype(np.uint32)) & 1 == 1
        cover = np.zeros(len(data) + 1, np.int32)
        cover[start[hit]] += 1
        cover[start[hit] + MATCH] -= 1
        gone = np.cumsum(cover[:-1]) > 0
        kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
        edges = np.zeros(len(data) + 1, bool)
        edges[bounds] = True
        padded = np.concatenate([[False], gone, [False]])
        begin = np.flatnonzero(gone & (~padded[:-2] | edges[:-1]))
        end = np.flatnonzero(gone & (~padded[2:] | edges[1:])) + 1
        cuts = np.searchsorted(begin, bounds)
        shift = bounds[owners(cuts)]
        spans = pa.StructArray.from_arrays([pa.array(begin - shift), pa.array(end - shift)], ["start", "end"])
        lists = pa.ListArray.from_arrays(cuts.astype(np.int32), spans)
        return pa.table({"id": ids, "n_bytes": np.diff(bounds), "removed": lists, "kept": pa.array(kept, pa.binary())})

    listed = chunks.groupBy(CHUNK).applyInArrow(list_anchors, "chunk int, shard long, grams binary")
    shared = listed.groupBy("shard").applyInArrow(find_shared, "chunk int, grams binary")
    around = "chunk int, shard long, key binary, holder binary, limits binary, around binary"
    sent = chunks.groupBy(CHUNK).cogroup(shared.groupBy("chunk")).applyInArrow(send_surroundings, around)
    earlier = sent.groupBy("shard").applyInArrow(scan, "chunk int, key binary, earlier binary, grams binary")
    empty = F.lit(b"")
    answers = earlier.unionByName(shared.select("chunk", empty.alias("key"), empty.alias("earlier"), "grams"))
    result = chunks.groupBy(CHUNK).cogroup(answers.groupBy("chunk")).applyInArrow(cut, "id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")
    return result.withColumnRenamed("id", id_col)


def repeated_passage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its bytes, the bytes and runs cut as repeated, and a digest of what is left."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    cut = cut_repeated_passages(docs)
    return cut.select("doc_id", "n_bytes", length.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
