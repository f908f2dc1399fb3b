"""Approximate dashboard metrics that trade a small, bounded error for fixed memory per group."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.rental import facts
from tallyhouse.rental.tables import RENTALS
from tallyhouse.sources.tables import Tables

QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def renters_per_language(db: Tables, log2_registers: int = 14) -> DataFrame:
    """Count rentals and estimate distinct customers per film language, for each month and for ``'all'``.

    The all-time estimate merges the monthly HyperLogLog sketches, so rentals are read once and no customer
    ids are shuffled for the count. The standard error is about 0.8% at the default sketch size.
    """
    dated_rentals = db.read(RENTALS).filter(F.col("rented_at").isNotNull())
    monthly_sketches = (
        facts.with_language(
            db,
            dated_rentals,
            "customer_id",
            F.trunc("rented_at", "month").alias("month"),
        )
        .groupBy("language_id", "month")
        .agg(
            F.count("*").alias("n_rentals"),
            F.hll_sketch_agg("customer_id", log2_registers).alias("sketch"),
        )
    )
    month_label = F.format_string("%04d-%02d", F.year("month"), F.month("month"))
    return (
        monthly_sketches.withColumn(
            "period", F.explode(F.array(month_label, F.lit("all")))
        )
        .groupBy("language_id", "period")
        .agg(
            *facts.sum_measures("n_rentals"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_customers")
        )
    )


def return_time_quantiles(db: Tables, accuracy: int = 1000) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of rental duration per store, in seconds.

    Each value is an observed duration, with a relative rank error of at most ``1 / accuracy``.
    """
    returned = db.read(RENTALS).dropna(subset=["rented_at", "returned_at"])
    seconds = (
        (F.col("returned_at") - F.col("rented_at")).cast("bigint").alias("seconds")
    )
    stores = (
        facts.with_store(db, returned, seconds)
        .groupBy("store_id")
        .agg(
            F.count("*").alias("n_returned"),
            F.percentile_approx("seconds", list(QUANTILES.values()), accuracy).alias(
                "quantiles"
            ),
        )
    )
    return stores.withColumns(
        {name: F.col("quantiles")[i] for i, name in enumerate(QUANTILES)}
    ).drop("quantiles")


def popular_films(
    db: Tables, as_of: date, months: int = 12, share_denominator: int = 1000
) -> DataFrame:
    """Return the films with at least ``1 / share_denominator`` of the period's rentals, along with the period total.

    The exact total already requires the film of every inventory item, so a sketch would save nothing and the
    counts are exact.
    """
    film_counts = facts.rentals_per_film(
        db, facts.recent_rentals(db, as_of, months)
    ).filter(F.col("film_id").isNotNull())
    counts_with_total = film_counts.withColumn(
        "n_total", film_counts.agg(F.sum("n_rentals")).scalar()
    )
    return counts_with_total.filter(
        F.col("n_rentals") * share_denominator >= F.col("n_total")
    )
