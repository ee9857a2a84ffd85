"""Find and remove benchmark text in training documents.

The benchmark's windows of ``window`` consecutive words are hashed into one sorted array that
every task gets. Tasks hash each document's word windows, probe the array, compare the words of
the few windows with a known hash, and mark every word under a hit. Benchmark items go out in blocks of bounded size, so a benchmark of any length
works: each further block costs one more scan of the documents.

A word is a run of ASCII letters and digits and of non-ASCII characters; A-Z match a-z. An item
shorter than a window is one window itself. A null or empty text has no words and no hits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreroute.llm.texts import LOWER, free_of, owners, packed, prefix_hash, runs, slices, span_hash, text_buffer, unpacked, word_hashes

WORD = np.zeros(256, bool)
WORD[48:58] = WORD[97:123] = WORD[128:] = True
BLOCK_BYTES = 64 << 20


def plain_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lower-cased words with one zero byte after each, and where each word starts in them."""
    lowered = LOWER[data]
    start, end = runs(WORD[lowered], bounds)
    at = np.concatenate([[0], np.cumsum(end - start + 1)])
    solid = np.flatnonzero(WORD[lowered])
    out = np.zeros(at[-1], np.uint8)
    out[np.arange(len(solid)) + np.repeat(np.arange(len(start)), end - start)] = lowered[solid]
    return out, at


def equal_windows(a: tuple[np.ndarray, np.ndarray], first: np.ndarray, b: tuple[np.ndarray, np.ndarray], second: np.ndarray, n: int, step: int = 4096) -> np.ndarray:
    """Whether the ``n`` words of ``a`` from each of ``first`` on are those of ``b`` from ``second`` on."""
    (a, a_at), (b, b_at) = a, b
    size = a_at[first + n] - a_at[first]
    same = size == b_at[second + n] - b_at[second]
    for block in range(0, len(same), step):
        i = np.flatnonzero(same[block : block + step]) + block
        pair = np.repeat(np.arange(len(i)), size[i])
        offset = np.arange(len(pair)) - np.repeat(np.cumsum(size[i]) - size[i], size[i])
        differ = a[a_at[first[i]][pair] + offset] != b[b_at[second[i]][pair] + offset]
        same[i] = np.bincount(pair, differ, len(i)) == 0
    return same


class BenchmarkWindows:
    """Sorted window hashes of some benchmark items with the items that hold them, and the items' words."""

    def __init__(self, ids: list, texts: list[str | None], window: int):
        data, bounds = text_buffer(pa.array(texts, pa.large_string()))
        words, at = word_hashes(data, bounds, WORD)
        prefix, size = prefix_hash(words), np.diff(at)
        hashes, items, lengths, starts = [], [], [], []
        self.words = plain_words(data, bounds)
        for n in np.unique(np.minimum(size, window)):
            if n == 0:
                continue
            mine = size >= window if n == window else size == n
            start = np.concatenate([np.arange(at[i], at[i + 1] - n + 1) for i in np.flatnonzero(mine)])
            hashes.append(span_hash(prefix, start, start + n))
            items.append(np.searchsorted(at, start, "right") - 1)
            lengths.append(np.full(len(start), n))
            starts.append(start)
        self.ids = [str(i) for i in ids]
        hashes, items, lengths, starts = (np.concatenate(x) if x else np.zeros(0, t) for x, t in ((hashes, np.uint64), (items, np.int64), (lengths, np.int64), (starts, np.int64)))
        order = np.lexsort((hashes, lengths))
        self.by_length = {int(n): tuple(x[order][lengths[order] == n] for x in (hashes, items, starts)) for n in np.unique(lengths)}
        self.filters = {n: np.bincount((h >> np.uint64(44)).astype(np.int64), minlength=1 << 20) > 0 for n, (h, *_) in self.by_length.items()}

    def scan(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Word bounds of each document, hit words, and the (document, item) pairs found."""
        words, at = word_hashes(data, bounds, WORD)
        prefix, doc = prefix_hash(words), owners(at)
        cover, pairs, plain = np.zeros(len(words) + 1, np.int64), [], None
        for n, (known, items, starts) in self.by_length.items():
            start = np.arange(len(words) - n + 1)
            start = start[doc[start] == doc[start + n - 1]] if len(start) else start
            hashes = span_hash(prefix, start, start + n)
            likely = np.flatnonzero(self.filters[n][(hashes >> np.uint64(44)).astype(np.int64)])
            low, high = (np.searchsorted(known, hashes[likely], side) for side in ("left", "right"))
            found = high > low
            start, low, count = start[likely[found]], low[found], (high - low)[found]
            if not len(start):
                continue
            plain = plain or plain_words(data, bounds)
            every = np.repeat(low - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
            start = np.repeat(start, count)
            same = equal_windows(plain, start, self.words, starts[every], n)
            start, every = start[same], every[same]
            np.add.at(cover, start, 1)
            np.add.at(cover, start + n, -1)
            pairs.append(np.stack([doc[start], items[every]]))
        found = np.unique(np.concatenate(pairs, axis=1), axis=1) if pairs else np.zeros((2, 0), np.int64)
        return at, np.cumsum(cover[:-1]) > 0, found[0], found[1]


def benchmark_blocks(benchmark: DataFrame, id_col: str, text_col: str, block_bytes: int) -> Iterator[tuple[list, list]]:
    """The benchmark's items in blocks of at most ``block_bytes`` of text (or one item)."""
    ids, texts, size = [], [], 0
    for row in benchmark.select(id_col, text_col).toLocalIterator(prefetchPartitions=False):
        length = 4 * len(row[1] or "")
        if ids and size + length > block_bytes:
            yield ids, texts
            ids, texts, size = [], [], 0
        ids.append(row[0])
        texts.append(row[1])
        size += length
    yield ids, texts


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text_col: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``docs`` with ``n_words``, ``hit_words`` (numbers of the words under a hit) and ``item_ids``.

    ``item_ids`` holds, as sorted strings, the benchmark items with a window in the document.
    Repeated rows are judged alike; columns of those names in ``docs`` are replaced.
    """
    none = {"n_words": F.lit(0).cast("long"), "hit_words": F.array().cast("array<int>"), "item_ids": F.array().cast("array<string>")}
    own = free_of(docs, *none)
    marked = packed(own, text_col).withColumns(none)
    columns = marked.columns
    schema = f"{marked.schema.toDDL()}, _words long, _hit array<int>, _items array<string>"
    for ids, texts in benchmark_blocks(benchmark, item_id, item_text, block_bytes):
        shared = docs.sparkSession.sparkContext.broadcast(BenchmarkWindows(ids, texts, window))

        def scan(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for batch in batches:
                for a, b, data, bounds in slices(batch.column(text_col)):
                    at, hit, doc, item = index.scan(data, bounds)
                    local = np.flatnonzero(hit)
                    cuts = np.searchsorted(local, at).astype(np.int32)
                    names = pa.array([index.ids[i] for i in item], pa.string())
                    found = [
                        pa.array(np.diff(at)),
                        pa.ListArray.from_arrays(cuts, pa.array((local - at[owners(cuts)]).astype(np.int32))),
                        pa.ListArray.from_arrays(np.searchsorted(doc, np.arange(b - a + 1)).astype(np.int32), names),
                    ]
                    yield pa.RecordBatch.from_arrays([*batch.slice(a, b - a).columns, *found], [*columns, "_words", "_hit", "_items"])

        marked = marked.mapInArrow(scan, schema).select(
            *columns[:-3],
            F.col("_words").alias("n_words"),
            F.array_sort(F.array_union("hit_words", "_hit")).alias("hit_words"),
            F.array_sort(F.array_union("item_ids", "_items")).alias("item_ids"),
        )
    return unpacked(marked, own.columns, (text_col,), *none)


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words, words under a benchmark window, and the items found in it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    marked = mark_contamination(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return marked.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents that hold no benchmark window, with their own columns unchanged."""
    marked = mark_contamination(packed(docs, "text"), benchmark, window)
    return unpacked(marked.where(F.size("hit_words") == 0), docs.columns, ("text",))
