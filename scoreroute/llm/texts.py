"""Vectorised views of text columns: bytes, words, lines and their 64-bit hashes, in numpy.

Arrow hands a task its texts as one byte buffer with offsets. The helpers here work on slices of
that buffer of about ``SLICE_BYTES`` (or one document, if it is longer), so memory stays bounded
while every text is read whole.

Hashes are polynomial prefix hashes modulo 2**64 followed by a bit mixer: with prefix sums ``H``,
any span's hash is ``(H[end] - H[start]) * P**-start``, whatever the span's length. The same
function hashes bytes into words, and words into windows of words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20
CHUNK = "_text_chunk"

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

#: A-Z to a-z; every other byte, those of UTF-8 sequences included, stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: White space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread 64-bit values over all bits (a bijection for each seed)."""
    x = x + np.uint64((seed * 0xD1B54A32D192ED03 + 0x632BE59BD9B4E019) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(256, dtype=np.uint64), seed=7)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power(base: np.uint64, n: int) -> np.ndarray:
    """``base**0 ... base**(n-1)``; the longest table asked for so far is kept."""
    if len(_powers[base]) < n:
        table = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        table[0] = 1
        _powers[base] = np.cumprod(table, dtype=np.uint64)
    return _powers[base][:n]


def prefix_hash(codes: np.ndarray) -> np.ndarray:
    """Prefix sums over a sequence of bytes or 64-bit codes, for :func:`span_hash`."""
    codes = _BYTE_CODES[codes] if codes.dtype == np.uint8 else codes
    out = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _power(_BASE, len(codes)), out=out[1:])
    return out


def span_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans ``[start, end)``; equal spans have equal hashes wherever they are."""
    return mix((prefix[end] - prefix[start]) * _power(_INVERSE, len(prefix))[start])


def runs(mask: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each maximal run of True that does not cross a document bound."""
    edge = np.zeros(len(mask) + 1, bool)
    edge[bounds] = True
    padded = np.zeros(len(mask) + 2, bool)
    padded[1:-1] = mask
    start = np.flatnonzero(mask & (~padded[:-2] | edge[:-1]))
    end = np.flatnonzero(mask & (~padded[2:] | edge[1:])) + 1
    return start, end


def text_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and its row bounds (one more than rows). A null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        column = pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) else column
    column = column.fill_null("").cast(pa.large_string())
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = column.buffers()[2] if len(column) else None
    return (np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)), bounds


def slices(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, last row + 1, bytes, bounds)`` over consecutive rows of about ``SLICE_BYTES``."""
    data, bounds = text_buffer(column)
    row, rows = 0, len(bounds) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + SLICE_BYTES, "right")) - 1)
        yield row, end, data[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row]
        row = end


Step = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


class Piped(NamedTuple):
    """Rows that go through a Python ``step`` first, which gives them the columns of ``schema``.

    The next step joins this one. As steps of their own, each would hold a Python worker and its copy of the texts for every running task.
    """

    rows: DataFrame | Piped
    step: Step
    schema: StructType

    def mapInArrow(self, step: Step, schema: StructType | str) -> DataFrame:
        first = self.step
        return self.rows.mapInArrow(lambda batches: step(first(batches)), schema)

    def select(self, *columns: str) -> DataFrame:
        return self.mapInArrow(iter, self.schema).select(*columns)


def where_equal(rows: DataFrame | Piped, column: str, value: int) -> Piped:
    """The ``rows`` with this ``value`` in the ``column``, chosen in the next Python step."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pc.equal(batch.column(column), value))

    return Piped(rows, choose, rows.schema)


def word_hashes(data: np.ndarray, bounds: np.ndarray, word: np.ndarray = ~SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every lower-cased word, and the bounds of each document in that list.

    ``word`` says which bytes (after lower-casing A-Z) belong to words.
    """
    lowered = LOWER[data]
    start, end = runs(word[lowered], bounds)
    return span_hash(prefix_hash(lowered), start, end), np.searchsorted(start, bounds)


def owners(bounds: np.ndarray) -> np.ndarray:
    """For each item of a list cut at ``bounds``, the number of its document."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def signed(values: np.ndarray) -> pa.Array:
    """64-bit hashes as the signed integers that Spark stores."""
    return pa.array(np.ascontiguousarray(values, np.uint64).view(np.int64))


def free_of(docs: DataFrame, *names: str) -> DataFrame:
    """``docs`` without columns that an operator is about to add under the same name."""
    taken = {n.lower() for n in names}
    return docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in taken])


def packed(docs: DataFrame, *carried: str) -> DataFrame:
    """``docs`` as the ``carried`` columns plus one struct of all others, so that no name can clash."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in carried]
    unused = "_" * (1 + max(map(len, docs.columns)))
    # Not a constant: those move over a shuffle in one branch of a plan only, which then isn't shared.
    return docs.select(*carried, F.struct(F.isnull(carried[0]).alias(unused), *others).alias("_others"))


def unpacked(docs: DataFrame, columns: list[str], carried: tuple[str, ...], *added: str) -> DataFrame:
    """Undo :func:`packed`: ``columns`` in their order, then the ``added`` ones."""
    own = [F.col(c) if c in carried else F.col(f"_others.`{c}`").alias(c) for c in columns]
    return docs.select(*own, *added)


def in_chunks(docs: DataFrame, id_col: str = "doc_id", docs_per_chunk: int = 1024) -> DataFrame:
    """Distribute documents over chunks of about ``docs_per_chunk`` rows, numbered in a new column.

    Operators that look their texts' features up in a sharded index use the chunk as the return
    address: a chunk asks for each distinct feature once, however often it holds it. Built into
    one plan, both the asking and the answering branch read the same shuffle of the texts.
    """
    chunks = max(1, -(-docs.count() // docs_per_chunk))
    partitions = min(chunks, max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), chunks // 64))
    keyed = docs.withColumn(CHUNK, F.pmod(F.xxhash64(F.col(id_col)), F.lit(chunks)).cast("int"))
    return keyed.repartition(partitions, CHUNK)


def shard_count(docs: DataFrame, docs_per_shard: int = 8192) -> int:
    """Shards for an index over the documents' features, so that a shard's size stays the same as tables grow."""
    return max(8, -(-docs.count() // docs_per_shard))
