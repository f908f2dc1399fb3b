"""Ranking and row numbering without shuffling all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.text import normalize_text
from tallyhouse.sources.scratch import materialize

SLICE_COL = "_slice"
POSITION_COL = "_position"

SortOrder = Sequence[Column | str]


def top_k(df: DataFrame, order_by: SortOrder, k: int) -> DataFrame:
    """Return the top ``k`` rows with a 1-based ``place``. Each task keeps its top ``k``, avoiding a global sort."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn("place", F.row_number().over(Window.orderBy(*order_by)))
    )


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, k: int
) -> DataFrame:
    """Return the top ``k`` rows per group with their ``place``. Each task shuffles at most ``k`` rows per group."""
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)


def split_into_sorted_slices(
    df: DataFrame, order_by: SortOrder, drop: Sequence[str] = ()
) -> DataFrame:
    """Range-partition the rows into sorted slices of roughly equal size.

    Adds ``SLICE_COL`` and the row's ``POSITION_COL`` within that slice, both 0-based. Spark picks range boundaries by
    sampling, so the result is materialized to keep them stable across downstream steps and task retries.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    # The lower 33 bits of monotonically_increasing_id are the row's index within its partition.
    position = F.monotonically_increasing_id().bitwiseAND(2**33 - 1)
    return materialize(
        sorted_df.withColumns(
            {SLICE_COL: F.spark_partition_id(), POSITION_COL: position}
        ).drop(*drop)
    )


def number_rows(
    df: DataFrame, order_by: SortOrder, drop: Sequence[str] = ()
) -> DataFrame:
    """Add ``place``, a consecutive 1-based row number. ``drop`` lists sort-only columns to remove from the result.

    A row's number is its position within its slice plus the sizes of the preceding slices. Only those sizes,
    one per shuffle partition, are collected to the driver.
    """
    sliced = split_into_sorted_slices(df, order_by, drop)
    sizes = dict(sliced.groupBy(SLICE_COL).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    offset = F.expr(f"array({', '.join(map(str, offsets))})")[F.col(SLICE_COL)]
    return sliced.withColumn("place", offset + F.col(POSITION_COL)).drop(
        SLICE_COL, POSITION_COL
    )


def number_alphabetically(
    df: DataFrame, text_cols: Sequence[str], *tiebreakers: str
) -> DataFrame:
    """Number all rows by ``text_cols`` (ignoring case and accents, nulls first), then by ``tiebreakers``."""
    sort_keys = {f"_folded_{name}": normalize_text(name) for name in text_cols}
    return number_rows(
        df.withColumns(sort_keys), [*sort_keys, *tiebreakers], drop=list(sort_keys)
    )
