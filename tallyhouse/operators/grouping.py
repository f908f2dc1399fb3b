"""Aggregation helpers: grouping by normalized name, row counts, and anti joins."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import normalize_text


def count_by_name(
    df: DataFrame,
    name_col: str,
    count_col: str,
    required_names: DataFrame | None = None,
) -> DataFrame:
    """Count rows per ``name_col``, ignoring case and accents. Each group uses the spelling that sorts first.

    Pre-aggregates by exact spelling, so normalization runs once per spelling rather than once per row. Names in
    ``required_names`` are included even if they have no rows.
    """
    spelling_counts = df.groupBy(name_col).count()
    if required_names is not None:
        spelling_counts = spelling_counts.union(
            required_names.select(name_col, F.lit(0))
        )
    groups = spelling_counts.groupBy(normalize_text(name_col).alias("_folded"))
    return groups.agg(
        F.min(name_col).alias(name_col), F.sum("count").alias(count_col)
    ).drop("_folded")


def count_rows_per_frame(
    frames: Mapping[tuple, DataFrame], *label_cols: str
) -> DataFrame:
    """Return ``n_rows`` for each DataFrame, counted in one stage, with its key tuple unpacked into ``label_cols``."""
    spark = next(iter(frames.values())).sparkSession
    # Seed each count with 0 so that empty DataFrames appear in the result.
    zeros = spark.range(len(frames), numPartitions=1).selectExpr(
        "int(id) AS index", "0 AS n"
    )
    ones = (df.selectExpr(str(index), "1") for index, df in enumerate(frames.values()))
    counts = (
        reduce(DataFrame.union, ones, zeros)
        .groupBy("index")
        .agg(F.sum("n").alias("n_rows"))
    )
    labels = (
        F.lit(list(values))[F.col("index")].alias(name)
        for name, values in zip(label_cols, zip(*frames))
    )
    return counts.select(*labels, "n_rows")


def union_by_name(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), others, first
    )


def names_by_id(df: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """Return each non-null id in a denormalized DataFrame with its name that sorts first."""
    return (
        df.filter(F.col(id_col).isNotNull())
        .groupBy(id_col)
        .agg(F.min(name_col).alias(name_col))
    )


def select_distinct_ids(
    df: DataFrame, id_col: str, alias: str | None = None
) -> DataFrame:
    """Return the distinct non-null values of a column, for the right side of a semi or anti join.

    Partial aggregation reduces a hot id to one row per task before the shuffle, and the join reuses that shuffle.
    """
    return (
        df.filter(F.col(id_col).isNotNull())
        .select(F.col(id_col).alias(alias or id_col))
        .distinct()
    )


def not_in(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return rows whose ``key``, which must be non-null, is absent from ``other``, with SQL ``NOT IN`` semantics.

    If ``other`` contains a null key, the result is empty. Spark's own ``NOT IN`` broadcasts ``other``
    regardless of size; this uses a regular anti join and an ``EXISTS`` subquery instead.
    """
    has_null = other.filter(F.col(key).isNull()).exists()
    return df.filter(~has_null).join(select_distinct_ids(other, key), key, "left_anti")
