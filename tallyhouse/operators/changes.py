"""Operators for applying a batch of changes to a keyed table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.sizes import get_shuffle_partitions


def add_column_if_missing(df: DataFrame, col_name: str, default: Column) -> DataFrame:
    """Add a column set to ``default``, unless it already exists."""
    return df if col_name in df.columns else df.withColumn(col_name, default)


def apply_latest_updates(
    df: DataFrame,
    updates: DataFrame,
    key: str,
    order_by: Sequence[str],
    update_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Overwrite ``update_cols`` with the values, including nulls, of each key's latest update by ``order_by``.

    Returns the updated rows or, with ``how="left"``, all rows. Updates for unknown keys are ignored.
    """
    latest = updates.groupBy(key).agg(
        F.max_by(F.struct(*update_cols), F.struct(*order_by)).alias("_new")
    )
    update = F.col("_new")
    values = {
        name: F.when(update.isNotNull(), update[name]).otherwise(F.col(name))
        for name in update_cols
    }
    return df.join(latest, key, how).withColumns(values).select(df.columns)


def increment_totals(
    totals: DataFrame, increments: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return updated totals for the keys in ``increments``. Both inputs need one row per key and the same columns."""
    combined = totals.join(increments, list(key_cols), "left_semi").unionByName(
        increments
    )
    measures = [field for field in totals.schema if field.name not in key_cols]
    return combined.groupBy(*key_cols).agg(
        *(F.sum(m.name).cast(m.dataType).alias(m.name) for m in measures)
    )


def missing_rows(
    expected: DataFrame, existing: DataFrame, copies_per_task: int = 100_000
) -> DataFrame:
    """Return the multiset difference of ``expected`` minus ``existing``.

    Equivalent to ``exceptAll``, but avoids generating all duplicates of a row in a single task.
    """
    signed = expected.withColumn("_n", F.lit(1)).unionByName(
        existing.withColumn("_n", F.lit(-1))
    )
    missing_counts = (
        signed.groupBy(expected.columns)
        .agg(F.sum("_n").alias("_n"))
        .filter(F.col("_n") > 0)
    )
    chunks = missing_counts.withColumn(
        "_n", F.explode(F.sequence("_n", F.lit(1), F.lit(-copies_per_task)))
    )
    copies = F.explode(F.sequence(F.lit(1), F.least("_n", F.lit(copies_per_task))))
    # An explicit partition count stops AQE from coalescing the chunks, which are small until exploded.
    repartitioned = chunks.repartition(get_shuffle_partitions(chunks), *chunks.columns)
    return repartitioned.withColumn("_n", copies).drop("_n")
