"""Remove lines that many documents repeat, keeping one copy of each.

A line's key is the line without surrounding white space, A-Z lower-cased. Keys are counted in a
sharded index: each shard builds a minimal perfect hash over its distinct key hashes, and the
hash addresses plain arrays of fingerprints, document counts and last holders. Documents never
meet each other's lines. Each chunk of documents sends every distinct key once, the shard's arrays
answer, and the chunk drops the lines they name, so a line that a third of all documents share
costs one row per chunk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreroute.llm.texts import CHUNK, LOWER, SPACE, free_of, in_chunks, mix, owners, packed, prefix_hash, shard_count, signed, slices, span_hash, unpacked


class PerfectHash:
    """A minimal perfect hash over distinct 64-bit keys: ``n`` keys get the numbers ``0 ... n-1``.

    Each level gives every remaining key a slot; keys alone in their slot stay there, the others
    go to the next level. A key's number is the rank of its slot among the used slots. Keys that
    were not in the set get the number of some other key, or -1; fingerprints tell them apart.
    """

    def __init__(self, keys: np.ndarray, load: float = 1.6):
        self.levels, placed = [], 0
        while len(keys):
            slot = (mix(keys, len(self.levels)) % np.uint64(int(len(keys) * load) + 1)).astype(np.int64)
            used = np.bincount(slot, minlength=int(len(keys) * load) + 1) == 1
            self.levels.append((used, placed + np.cumsum(used) - 1))
            placed += int(used.sum())
            keys = keys[~used[slot]]

    def find(self, keys: np.ndarray) -> np.ndarray:
        number = np.full(len(keys), -1)
        left = np.arange(len(keys))
        for level, (used, rank) in enumerate(self.levels):
            slot = (mix(keys[left], level) % np.uint64(len(used))).astype(np.int64)
            here = used[slot]
            number[left[here]] = rank[slot[here]]
            left = left[~here]
        return number


def line_keys(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Key hash and key length (code points) of every line, and each document's bounds in them."""
    breaks = np.flatnonzero(data == 10)
    start = np.sort(np.concatenate([bounds[:-1], breaks + 1]))
    end = np.sort(np.concatenate([breaks, bounds[1:]]))
    lowered = LOWER[data]
    solid = np.flatnonzero(~SPACE[data])
    first, last = np.searchsorted(solid, start), np.searchsorted(solid, end)
    solid = np.append(solid, 0)
    blank = last <= first
    start, end = np.where(blank, 0, solid[first]), np.where(blank, 0, solid[last - 1] + 1)
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    at = np.searchsorted(breaks, bounds) + np.arange(len(bounds))
    return span_hash(prefix_hash(lowered), start, end), points[end] - points[start], at


def drop_repeated_lines(
    docs: DataFrame, min_docs: int = 3, min_chars: int = 20, id_col: str = "doc_id", text_col: str = "text", docs_per_chunk: int = 1024
) -> DataFrame:
    """``docs`` without the lines whose key stands in ``min_docs`` documents or more.

    The document with the largest id keeps its copies; ids must be 64-bit integers. Keys under
    ``min_chars`` code points always stay. Adds ``n_lines`` (before) and ``n_dropped``, replacing
    such columns. A null text is one empty line and stays null; rows that repeat an id count as
    documents of their own when keys are counted.
    """
    kept = free_of(docs, "n_lines", "n_dropped")
    chunks = in_chunks(packed(kept, id_col, text_col), id_col, docs_per_chunk)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, chunk = (batch.column(c).to_numpy(zero_copy_only=False) for c in (id_col, CHUNK))
            for a, b, data, bounds in slices(batch.column(text_col)):
                key, length, at = line_keys(data, bounds)
                doc = owners(at)
                rows = np.unique(np.stack([key, doc.astype(np.uint64)])[:, length >= min_chars], axis=1)
                key, doc = rows[0], rows[1].astype(np.int64) + a
                order = np.lexsort((ids[doc], key, chunk[doc]))
                key, doc = key[order], doc[order]
                new = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (chunk[doc][1:] != chunk[doc][:-1]))) if len(key) else np.zeros(0, np.int64)
                last = np.append(new[1:], len(key)) - 1
                yield pa.RecordBatch.from_arrays([pa.array(chunk[doc[new]]), signed(key[new]), pa.array(np.diff(np.append(new, len(key)))), pa.array(ids[doc[last]])], ["chunk", "key", "n", "last"])

    def answer(asked: pa.Table) -> pa.Table:
        key = asked["key"].to_numpy().view(np.uint64)
        index = PerfectHash(np.unique(key))
        number = index.find(key)
        count = np.bincount(number, weights=asked["n"].to_numpy())
        last = np.full(len(count), np.iinfo(np.int64).min)
        np.maximum.at(last, number, asked["last"].to_numpy())
        shared = count[number] >= min_docs
        return pa.table({"chunk": asked["chunk"].filter(pa.array(shared)), "key": signed(key[shared]), "last": last[number[shared]]})

    def drop(texts: pa.Table, shared: pa.Table) -> pa.Table:
        known, first = np.unique(shared["key"].to_numpy().view(np.uint64), return_index=True)
        holder = shared["last"].to_numpy()[first]
        ids, column = texts[id_col].to_numpy(), texts[text_col].combine_chunks()
        lines, dropped, out = np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64), column.to_pylist()
        for a, _, data, bounds in slices(column):
            key, length, at = line_keys(data, bounds)
            doc = owners(at) + a
            lines[a : a + len(at) - 1] = np.diff(at)
            if not len(known):
                continue
            slot = np.minimum(np.searchsorted(known, key), len(known) - 1)
            gone = (known[slot] == key) & (length >= min_chars) & (holder[slot] != ids[doc])
            for d in np.unique(doc[gone]):
                mine = gone[at[d - a] : at[d - a + 1]]
                out[d] = "\n".join(line for line, g in zip(out[d].split("\n"), mine) if not g)
                dropped[d] = mine.sum()
        texts = texts.drop_columns([CHUNK]).set_column(texts.column_names.index(text_col), text_col, pa.array(out, pa.string()))
        return texts.append_column("n_lines", pa.array(lines)).append_column("n_dropped", pa.array(dropped))

    asked = chunks.mapInArrow(ask, "chunk int, key long, n long, last long").withColumn("shard", F.pmod("key", F.lit(shard_count(docs))))
    shared = asked.groupBy("shard").applyInArrow(answer, "chunk int, key long, last long")
    schema = chunks.drop(CHUNK).schema.toDDL() + ", n_lines long, n_dropped long"
    result = chunks.groupBy(CHUNK).cogroup(shared.groupBy("chunk")).applyInArrow(drop, schema)
    return unpacked(result, kept.columns, (id_col, text_col), "n_lines", "n_dropped")


def line_dedup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: lines, lines dropped as repeated elsewhere, and a digest of the text that stays."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    kept = drop_repeated_lines(docs)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
