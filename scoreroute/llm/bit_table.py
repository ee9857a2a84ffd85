"""A table of bits that tells every task which hashes are wanted, in fixed size whatever the size of the corpus.

A wanted hash is always set. Others may share its place, so what passes is checked again by a join or an exact count. In a corpus that fills the
table, more passes than is wanted, with the same result in the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Places in the table (16 MB), and in each part of it that one task packs.
TABLE_BITS, PART_BITS = 27, 20


def is_set(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = (hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
    return (table[place >> 3] >> (7 - (place & 7)).astype(np.uint8)) & 1 == 1


def bit_table(hashes: DataFrame) -> np.ndarray:
    """Table with a bit for each ``hash``. Tasks pack its parts; the driver only joins them."""

    def pack(rows: pa.Table) -> pa.Table:
        bits = np.zeros(1 << PART_BITS, bool)
        bits[rows["place"].to_numpy() & ((1 << PART_BITS) - 1)] = True
        return pa.table({"part": rows["part"][:1], "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})

    places = hashes.select(F.shiftrightunsigned("hash", 64 - TABLE_BITS).alias("place")).distinct()
    parts = places.withColumn("part", F.shiftright("place", PART_BITS)).groupBy("part").applyInArrow(pack, "part long, bits binary")
    table = np.zeros(1 << (TABLE_BITS - 3), np.uint8)
    for part, bits in parts.collect():
        table[part << (PART_BITS - 3) : (part + 1) << (PART_BITS - 3)] = np.frombuffer(bits, np.uint8)
    return table


def probably_in(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """``rows`` whose ``key`` is in ``wanted``, and a few others. Put before a join, it keeps most other rows from being moved."""
    shared = rows.sparkSession.sparkContext.broadcast(bit_table(wanted.select(F.xxhash64(key).alias("hash"))))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch.column(batch.num_columns - 1).to_numpy().view(np.uint64)
            yield batch.filter(pa.array(is_set(shared.value, hashes))).select(batch.schema.names[:-1])

    return rows.withColumn("_hash", F.xxhash64(key)).mapInArrow(keep, rows.schema)
