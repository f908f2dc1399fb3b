"""Skew-aware window operators: running totals and previous values per key.

Regular keys use a standard window. For a hot key that window would run in a single task, so its rows are
range-partitioned into consecutive slices. Each slice is windowed separately and combined with the aggregate of
the preceding slices, which requires one summary row per slice.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.operators.ranking import (
    POSITION_COL,
    SLICE_COL,
    split_into_sorted_slices,
)
from tallyhouse.operators.skew import hash_keys, find_hot_keys


def running_total(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    value: Column,
    output_col: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add ``output_col``: the cumulative sum of ``value`` per key, up to and including the current row.

    ``value`` must be non-null, and ``order_by`` must have no ties within a key. ``like`` is an optional DataFrame
    with the same hot keys that is cheaper to sample.
    """

    def cumulative_sum(
        column: Column, window: WindowSpec, frame_end: int = Window.currentRow
    ) -> Column:
        return F.sum(column).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    return _cumulative_scan(
        df,
        key,
        order_by,
        output_col,
        like=like,
        within=lambda window: cumulative_sum(value, window),
        summary=F.sum(value),
        carry=lambda summary, window: cumulative_sum(summary, window, frame_end=-1),
        combine=lambda slice_total, offset: slice_total + F.zeroifnull(offset),
    )


def previous_value(
    df: DataFrame, key: str, order_by: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Add ``output_col``: the last non-null ``value`` in the key's preceding rows, or null if there is none.

    ``order_by`` must have no ties within a key. To carry forward a value that may be null, wrap it in a struct.
    """

    def previous_non_null(column: Column, window: WindowSpec) -> Column:
        return F.last(column, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    return _cumulative_scan(
        df,
        key,
        order_by,
        output_col,
        within=lambda window: previous_non_null(value, window),
        summary=F.max_by(value, F.when(value.isNotNull(), F.col(POSITION_COL))),
        carry=previous_non_null,
        combine=F.coalesce,
    )


def _cumulative_scan(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    output_col: str,
    *,
    like: DataFrame | None = None,
    within: Callable[[WindowSpec], Column],
    summary: Column,
    carry: Callable[[Column, WindowSpec], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Evaluate the window function ``within`` for each key.

    For a hot key, ``summary`` aggregates each slice to one value, ``carry`` accumulates the summaries of the
    preceding slices, and ``combine`` merges that with the row's result within its own slice.
    """
    unsliced_expr = within(Window.partitionBy(key).orderBy(*order_by))
    hot_keys = find_hot_keys(df if like is None else like, key)
    if not hot_keys:
        return df.withColumn(output_col, unsliced_expr)

    is_hot = hash_keys(key).isin(list(hot_keys))
    # Wrap the key in a struct to make the join null-safe.
    sliced = split_into_sorted_slices(df.filter(is_hot), [key, *order_by]).withColumn(
        "_key", F.struct(key)
    )
    summaries = sliced.groupBy("_key", SLICE_COL).agg(summary.alias("_summary"))
    prefix_expr = carry(
        F.col("_summary"), Window.partitionBy("_key").orderBy(SLICE_COL)
    )
    # Safe to broadcast: one row per slice plus one per hot key, at most twice the shuffle partition count.
    prefixes = F.broadcast(
        summaries.select("_key", SLICE_COL, prefix_expr.alias("_carried"))
    )
    hot_result = (
        sliced.withColumn(
            output_col, within(Window.partitionBy(key, SLICE_COL).orderBy(POSITION_COL))
        )
        .join(prefixes, ["_key", SLICE_COL])
        .select(
            *df.columns, combine(F.col(output_col), F.col("_carried")).alias(output_col)
        )
    )
    return (
        df.filter(~is_hot).withColumn(output_col, unsliced_expr).unionByName(hot_result)
    )
