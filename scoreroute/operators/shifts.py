"""Find the days on which an intent's scores move to another level.

Two spans of days are compared by the Mann-Whitney test: of all pairs of an earlier and a later score, how many rise? The strongest cut
splits an intent's days in two, and each side is searched again. All cuts of all spans follow from one table per intent: the number of
rising pairs between any two days.

That table is built over ranges of scores. A range counts the pairs within it; pairs across ranges follow from the ranges' scores per day.
A frequent intent is spread over many ranges, and only tables of days by days come together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreroute.functions.time import utc_day


def rising_pairs(days: np.ndarray, scores: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct days, their numbers of scores, and twice the rising pairs from each day (row) to each other (column).

    ``scores`` ascend and stand ``n`` times each; equal pairs count half.
    """
    found, at = np.unique(days, return_inverse=True)
    first, last = np.searchsorted(scores, scores, "left"), np.searchsorted(scores, scores, "right")
    pairs = np.zeros((len(found), len(found)), np.int64)
    for day in range(len(found)):
        below = np.concatenate([[0], np.cumsum(np.where(at == day, n, 0))])
        np.add.at(pairs[day], at, (below[first] + below[last]) * n)
    totals = np.zeros(len(found), np.int64)
    np.add.at(totals, at, n)
    return found, totals, pairs


def shifts_of(totals: list[int], pairs: np.ndarray, least: float) -> Iterator[tuple[int, float]]:
    """Cuts (number of the day, z) between days with ``totals`` scores, from twice the rising ``pairs`` of any two days."""
    sums = np.zeros((len(totals) + 1,) * 2, object)
    sums[1:, 1:] = pairs.cumsum(axis=0).cumsum(axis=1)
    before = [0, *np.cumsum(np.array(totals, object))]
    spans = [(0, len(totals))]
    while spans:
        start, end = spans.pop()
        best, cut = 0.0, None
        for day in range(start + 1, end):
            a, b = before[day] - before[start], before[end] - before[day]
            rising = sums[day, end] - sums[day, day] - sums[start, end] + sums[start, day]
            z = (rising - a * b) / 2 / math.sqrt(a * b * (a + b + 1) / 12)
            if abs(z) > abs(best):
                best, cut = z, day
        if cut is not None and abs(best) >= least:
            yield cut, best
            spans += [(start, cut), (cut, end)]


def score_shifts(entries: DataFrame, least: float = 3.0) -> DataFrame:
    """``intent, day, z`` for a log without redelivered rows: the days from which an intent's scores are higher (``z`` > 0) or lower.

    Days are UTC dates with scores. NULL intents and NULL or NaN scores are left out; infinite scores count by their order.
    """
    known = entries.where(F.col("intent").isNotNull() & F.col("score").isNotNull() & ~F.isnan("score"))
    counted = known.groupBy("intent", F.unix_date(utc_day("scored_at")).alias("day"), "score").agg(F.count(F.lit(1)).alias("n"))
    ranges = counted.repartitionByRange("intent", "score").sortWithinPartitions("intent", "score")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def summary(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
            rows = pa.Table.from_batches(parts)
            scores = rows["score"].to_numpy()
            days, totals, pairs = rising_pairs(rows["day"].to_numpy(), scores, rows["n"].to_numpy())
            return pa.RecordBatch.from_pydict({"intent": rows["intent"][:1].combine_chunks(), "low": scores[:1], "days": [days.tolist()], "totals": [totals.tolist()], "pairs": [pairs.ravel().tolist()]})

        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            names = batch.column("intent").dictionary_encode().indices.to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(names)) + 1).tolist(), batch.num_rows]
            for start, end in zip(cuts[:-1], cuts[1:]):
                part = batch.slice(start, end - start)
                if waiting and part.num_rows and waiting[0]["intent"][0] != part["intent"][0]:
                    yield summary(waiting)
                    waiting = []
                waiting += [part] if part.num_rows else []
        if waiting:
            yield summary(waiting)

    def search(rows: pa.Table) -> pa.Table:
        parts = sorted(rows.to_pylist(), key=lambda r: r["low"])
        days = sorted({d for r in parts for d in r["days"]})
        lower, pairs = np.zeros(len(days), object), np.zeros((len(days),) * 2, object)
        for r in parts:
            at, totals = np.searchsorted(days, r["days"]), np.zeros(len(days), object)
            totals[at] = r["totals"]
            pairs[np.ix_(at, at)] += np.array(r["pairs"], object).reshape(len(at), -1)
            pairs += 2 * np.outer(lower, totals)
            lower += totals
        found = [(days[cut], z) for cut, z in shifts_of(lower.tolist(), pairs, least)]
        return pa.table({"intent": pa.array([parts[0]["intent"]] * len(found), pa.string()), "day": pa.array([d for d, _ in found], pa.int32()), "z": pa.array([z for _, z in found], pa.float64())})

    parts = ranges.mapInArrow(count, "intent string, low double, days array<long>, totals array<long>, pairs array<long>")
    return parts.groupBy("intent").applyInArrow(search, "intent string, day int, z double").withColumn("day", F.date_from_unix_date("day"))
