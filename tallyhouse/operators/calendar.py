"""Gap filling for time series, and daily snapshots of a table over a date range.

An *interval* is a row that is active from ``since`` (inclusive) to ``until`` (exclusive). A null bound is open-ended.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def fill_calendar(
    totals: DataFrame, date_col: str, last: date, step: str = "1 day"
) -> DataFrame:
    """Add a row of nulls for every missing ``step`` from the earliest date in ``totals`` through ``last``.

    ``totals`` must already be aggregated to one row per date in ``date_col``, with no dates after ``last``.
    Its size is therefore bounded by the date range regardless of source volume, so an unpartitioned window
    is safe. A row with a null date is passed through unchanged.
    """
    interval = F.expr(f"interval {step}")
    fill_end = F.coalesce(
        F.lead(date_col).over(Window.orderBy(date_col)) - interval, F.lit(last)
    )
    with_dates = totals.withColumn("_dates", F.sequence(date_col, fill_end, interval))
    exploded = with_dates.withColumn("_date", F.explode_outer("_dates"))
    is_original = F.col("_date").eqNullSafe(F.col(date_col))
    measures = (
        F.when(is_original, F.col(name)).alias(name)
        for name in totals.columns
        if name != date_col
    )
    return exploded.select(F.col("_date").alias(date_col), *measures)


def date_range(spark: SparkSession, first: date, last: date) -> DataFrame:
    """Return one row per ``day`` from ``first`` through ``last``."""
    offsets = spark.range((last - first).days + 1, numPartitions=1)
    return offsets.select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias("day")
    )


def clip_intervals(intervals: DataFrame, first: date, last: date) -> DataFrame:
    """Clip intervals to the dates from ``first`` through ``last``, dropping any that end up empty."""
    bounds = {
        "since": F.greatest("since", F.lit(first)),
        "until": F.least("until", F.lit(last + timedelta(1))),
    }
    return intervals.withColumns(bounds).filter(F.col("since") < F.col("until"))


def explode_intervals_by_day(
    intervals: DataFrame, first: date, last: date
) -> DataFrame:
    """Explode each interval into one row per active ``day`` from ``first`` through ``last``."""
    return clip_intervals(intervals, first, last).withColumn(
        "day", F.explode(F.sequence("since", F.date_sub("until", 1)))
    )


def explode_intervals_on_days(intervals: DataFrame, days: Sequence[date]) -> DataFrame:
    """Explode each interval into one row per active ``day`` in ``days``, which should be a short list."""

    def is_active(day: Column) -> Column:
        return ~((day < F.col("since")) | (day >= F.col("until"))).eqNullSafe(True)

    return intervals.withColumn(
        "day", F.explode(F.filter(F.lit(list(days)).cast("array<date>"), is_active))
    )


def compute_interval_deltas(
    intervals: DataFrame, group_cols: Sequence[str], *measures: str
) -> DataFrame:
    """Return the net change in the sums of ``measures`` per group and ``day`` on which an interval starts or ends."""
    bounds = F.stack(F.lit(2), "since", F.lit(1), "until", F.lit(-1)).alias(
        "day", "sign"
    )
    deltas = (
        intervals.filter("NOT (since >= until) <=> true")
        .select(bounds, *group_cols, *measures)
        .filter("day IS NOT NULL")
    )
    return deltas.groupBy("day", *group_cols).agg(
        *(F.sum(F.col("sign") * F.col(name)).alias(name) for name in measures)
    )


def daily_totals(
    intervals: DataFrame, first: date, last: date, *measures: str
) -> DataFrame:
    """Sum ``measures`` over the intervals active on each ``day`` in the range. Sums are null until the first value.

    Intervals are not exploded by day. Each is added on its first day and subtracted after its last, and a
    single window computes the running total over one row per day.
    """
    bounds = F.stack(F.lit(2), "since", F.lit(1), "until", F.lit(-1)).alias(
        "day", "sign"
    )
    deltas = clip_intervals(intervals, first, last).select(bounds, *measures)
    deltas = deltas.unionByName(
        date_range(intervals.sparkSession, first, last), allowMissingColumns=True
    )
    running_window = Window.orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = (
        F.sum(F.sum(F.col("sign") * F.col(name))).over(running_window).alias(name)
        for name in measures
    )
    return deltas.filter(F.col("day") <= last).groupBy("day").agg(*totals)
