"""Daily rental demand forecasts per store.

The expected count is the store's recent level multiplied by a weekday factor and a seasonal factor, which compares
the same month in previous years with the weeks before it. Both factors are estimated from the full chain-wide
history, which is much less noisy than a single store's. No days are excluded. All three components use medians over
whole weeks, so outliers such as bulk imports or promotions affect them no more than any other strong week.
"""

import math
from datetime import date, timedelta
from itertools import combinations_with_replacement
from statistics import median

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import add_months, timestamp_literal
from tallyhouse.rental.stores import rentals_per_store_day
from tallyhouse.rental.tables import RENTALS
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import Tables

# Lookback window, in weeks, for estimating a store's level.
LEVEL_WEEKS = 12
# Weight of the prior that shrinks the seasonal factor towards 1, in rentals per week.
PRIOR_RENTALS = 10

DailyCounts = dict[date, int]


def demand_forecast(
    db: Tables, month: date, level_weeks: int = LEVEL_WEEKS
) -> DataFrame:
    """Forecast each store's daily rentals for the month starting on ``month``.

    ``forecast`` is the median of a Poisson distribution with the expected mean, which minimises absolute error.
    It uses only rentals before ``month``; ``n_rentals`` is the actual count.
    """
    month_end = add_months(month, 1)
    counts = materialize(
        rentals_per_store_day(
            db,
            db.read(RENTALS).filter(F.col("rented_at") < timestamp_literal(month_end)),
        )
    )
    history = counts.filter(F.col("rental_date") < month)

    # Safe to collect: one row per calendar day, regardless of the number of stores.
    daily_totals = dict(history.groupBy("rental_date").sum("n_rentals").collect())
    season_factor = _season_factor(daily_totals, month, level_weeks)
    weekday_factors = _weekday_factors(daily_totals, month)

    forecast_dates = F.sequence(F.lit(month), F.lit(month_end - timedelta(1)))
    store_days = _store_levels(history, month, level_weeks).withColumn(
        "rental_date", F.explode(forecast_dates)
    )
    expected = (
        F.col("level")
        * season_factor
        * F.lit(weekday_factors)[F.weekday("rental_date")]
    )
    return store_days.join(
        counts.filter(F.col("rental_date") >= month),
        ["store_id", "rental_date"],
        "left",
    ).select(
        "store_id",
        F.col("rental_date").alias("forecast_date"),
        _poisson_median(expected).alias("forecast"),
        F.zeroifnull("n_rentals").alias("n_rentals"),
    )


def _store_levels(history: DataFrame, month: date, level_weeks: int) -> DataFrame:
    """Compute each store's daily level as the Hodges-Lehmann estimate of its weekly totals, divided by 7.

    Uses the ``level_weeks`` weeks before ``month``, or the weeks since the store opened if there are fewer.
    """
    age_days = F.datediff(F.lit(month), "rental_date")
    week_conditions = (
        age_days.between(7 * week + 1, 7 * week + 7) for week in range(level_weeks)
    )
    weekly_totals = F.array(
        *(
            F.sum(F.when(in_week, F.col("n_rentals")).otherwise(0))
            for in_week in week_conditions
        )
    )
    weeks_open = F.greatest(F.floor(F.max(age_days) / 7), F.lit(1)).cast("int")
    stores = history.groupBy("store_id").agg(
        F.slice(weekly_totals, 1, weeks_open).alias("weeks")
    )

    def compute_pairwise_means(x: Column, index: Column) -> Column:
        return F.transform(
            F.slice("weeks", index + 1, level_weeks), lambda y: (x + y) / 2
        )

    stores = stores.withColumn(
        "means", F.sort_array(F.flatten(F.transform("weeks", compute_pairwise_means)))
    )
    return stores.selectExpr(
        "store_id",
        "(means[(size(means) - 1) div 2] + means[size(means) div 2]) / 2 / 7 AS level",
    )


def _weekday_factors(daily_totals: DailyCounts, month: date) -> list[float]:
    """Compute each weekday's median share of a full seven-day week, normalized to a mean of 1."""
    weeks = {}
    for day, count in daily_totals.items():
        weeks.setdefault((day - month).days // 7, [0] * 7)[day.weekday()] = count
    shares = [
        median([(week[day] + 1) / (sum(week) + 7) for week in weeks.values()] or [1])
        for day in range(7)
    ]
    return [7 * share / sum(shares) for share in shares]


def _season_factor(daily_totals: DailyCounts, month: date, level_weeks: int) -> float:
    """Estimate the ratio of this month's weekly rentals to those of the preceding weeks, using previous years."""
    counts = {day.toordinal(): count for day, count in daily_totals.items()}
    ratios, weights = [1.0], [PRIOR_RENTALS]
    for year in {day.year for day in daily_totals if day.month == month.month}:
        start = month.replace(year=year).toordinal()
        weekly_totals = [
            sum(counts.get(start + 7 * week + day, 0) for day in range(7))
            for week in range(-level_weeks, 4)
        ]
        ratios.append(
            (_hodges_lehmann_estimate(weekly_totals[level_weeks:]) + 1)
            / (_hodges_lehmann_estimate(weekly_totals[:level_weeks]) + 1)
        )
        # Weight each year by its lowest weekly total, so the chain's opening is not mistaken for seasonality.
        weights.append(min(weekly_totals))
    return sum(ratio * weight for ratio, weight in zip(ratios, weights)) / sum(weights)


def _hodges_lehmann_estimate(totals: list[int]) -> float:
    """Return the median of all pairwise means, which is nearly as precise as the mean but robust to outliers."""
    return median((x + y) / 2 for x, y in combinations_with_replacement(totals, 2))


def _poisson_median(mean: Column) -> Column:
    return (
        F.when(mean > math.log(2), F.floor(mean + 1 / 3 - 0.02 / mean))
        .otherwise(0)
        .cast("double")
    )
