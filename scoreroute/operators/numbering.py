"""Number rows 1, 2, ... within groups, ordered by a numeric key, without a one-task window.

A plain ``row_number()`` over ``partitionBy(group)`` sorts a whole group in one task. Here each
group's key range is cut into sub-ranges at approximate quantiles, rows are numbered within
(group, sub-range) windows that spread over many tasks, and each sub-range gets the count of the
rows before it from a small table of per-sub-range counts. The result is the exact global number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoreroute.operators.joins import bounded_broadcast

# About how many rows one task numbers.
ROWS_PER_RANGE = 1_000_000


def number_within_groups(
    df: DataFrame,
    group_col: str,
    order_col: str,
    out_col: str = "row_number",
    ranges_per_group: int | None = None,
    max_groups: int = 100_000,
    groups_bound: int | None = None,
) -> DataFrame:
    """Add ``out_col`` = 1-based rank of each row within its group by ``order_col`` ascending, NULL first.

    ``order_col`` must be numeric and unique within a group (ties are numbered arbitrarily). The
    number of groups must be small: pass ``groups_bound`` when it is known by construction (for
    example hash buckets), otherwise it is counted against ``max_groups``. Rows per group may be
    unbounded: by default the number of ranges follows the row count.
    """
    if ranges_per_group is None:
        ranges_per_group = max(1, -(-df.count() // (ROWS_PER_RANGE * (groups_bound or 1))))
    fractions = [i / ranges_per_group for i in range(1, ranges_per_group)]
    key = F.col(order_col)
    splits = (
        df.where(key.isNotNull())
        .groupBy(group_col)
        .agg(F.percentile_approx(key, fractions, 10_000).alias("_splits") if fractions else F.array().alias("_splits"))
    )
    splits = F.broadcast(splits) if groups_bound is not None and groups_bound <= max_groups else bounded_broadcast(splits, max_groups)
    sub = F.when(key.isNull(), F.lit(-1)).otherwise(
        F.coalesce(F.size(F.filter(F.col("_splits"), lambda s: s <= key)), F.lit(0))
    )
    ranged = df.join(splits, group_col, "left").withColumn("_sub", sub).drop("_splits")
    counts = ranged.groupBy(group_col, "_sub").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group_col).orderBy("_sub").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(group_col, "_sub", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    offset_rows = max_groups * (ranges_per_group + 1)
    offsets = (
        F.broadcast(offsets)
        if groups_bound is not None and groups_bound <= max_groups
        else bounded_broadcast(offsets, offset_rows)
    )
    local = Window.partitionBy(group_col, "_sub").orderBy(key.asc_nulls_first())
    return (
        ranged.join(offsets, [group_col, "_sub"], "left")
        .withColumn(out_col, F.col("_offset") + F.row_number().over(local))
        .drop("_sub", "_offset")
    )


def number_within_cells(
    df: DataFrame,
    group_cols: Sequence[str],
    cell_cols: Sequence[str],
    order_cols: Sequence[str],
    out_col: str = "row_number",
    total_col: str = "group_rows",
) -> DataFrame:
    """Add each row's 1-based number within its group, and the group's row count.

    Rows are ordered by ``cell_cols``, then ``order_cols``, ascending with NULL first; NULL is a value
    of a group like any other. Rows are numbered within their cell and shifted by the counts of the
    cells before it, so a hot group spreads over as many tasks as it has cells. Without ``cell_cols``
    a group is one cell: its rows move once, to one task.
    """
    if not cell_cols:
        whole = Window.partitionBy(*group_cols)
        number = F.row_number().over(whole.orderBy(*order_cols)).cast("long")
        return df.withColumns({out_col: number, total_col: F.count(F.lit(1)).over(whole)})
    # One struct as the key: unlike separate columns, its NULL fields equal each other in a join.
    celled = df.withColumn("_cell", F.struct(*group_cols, *cell_cols))
    counts = celled.groupBy("_cell").agg(F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy(*[F.col(f"_cell.{c}") for c in group_cols])
    before = group.orderBy(*[F.col(f"_cell.{c}") for c in cell_cols]).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_cell", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"), F.sum("_n").over(group).alias(total_col)
    )
    local = Window.partitionBy("_cell").orderBy(*order_cols)
    numbered = celled.join(offsets, "_cell").withColumn(out_col, F.col("_offset") + F.row_number().over(local))
    return numbered.drop("_cell", "_offset")
