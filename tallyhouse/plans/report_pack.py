"""The twenty standard rental reports for a given date.

Payments are joined to rentals once, and the metrics for every period are aggregated per inventory copy and per
customer in the same pass. Thirteen reports reuse these metrics, and two more share a materialized snapshot of
the last quarter's rentals.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import add_months, since
from tallyhouse.functions.money import to_cents
from tallyhouse.operators.grouping import count_rows_per_frame
from tallyhouse.operators.sizes import estimate_task_count
from tallyhouse.rental import customers, facts, films, stores
from tallyhouse.rental.tables import FILMS, INVENTORY, PAYMENTS, RENTALS
from tallyhouse.session import once
from tallyhouse.sources.results import Reports, write_reports
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import DataFrameSource, Tables


def write_report_pack(
    spark: SparkSession, db: Tables, out_dir: str, as_of: date
) -> DataFrame:
    """Write any missing reports to ``<out_dir>/<as_of>/<report>`` and return the row count of every report."""
    saved_reports = write_reports(
        spark, f"{out_dir}/{as_of}", standard_reports(db, as_of)
    )
    return count_rows_per_frame(
        {
            (step, name): saved_reports[name]
            for step, name in enumerate(saved_reports, start=1)
        },
        "step",
        "report",
    )


def standard_reports(db: Tables, as_of: date) -> Reports:
    """Return the report builders in pack order. Reports and their shared inputs are computed lazily."""
    get_shared_metrics = once(lambda: materialize(_compute_shared_metrics(db, as_of)))
    get_copy_metrics = once(
        lambda: materialize(
            get_shared_metrics()
            .filter("is_copy")
            .join(db.read(INVENTORY), "inventory_id")
        )
    )
    last_month = add_months(as_of, -1)

    @once
    def get_quarter_source() -> Tables:
        rentals = facts.recent_rentals(db, as_of, 3).select(
            "customer_id", "inventory_id", "rented_at"
        )
        return DataFrameSource(
            rentals=materialize(rentals),
            inventory=db.read(INVENTORY),
            films=db.read(FILMS),
        )

    def metrics_by_customer(**aliases: str) -> DataFrame:
        return _select_metrics(
            get_shared_metrics().filter("NOT is_copy"), ["customer_id"], aliases
        )

    def metrics_by_copy(**aliases: str) -> DataFrame:
        return _select_metrics(get_copy_metrics(), ["film_id", "store_id"], aliases)

    def metrics_by_film(**aliases: str) -> DataFrame:
        return (
            metrics_by_copy(**aliases)
            .groupBy("film_id")
            .agg(*facts.sum_measures(*aliases))
        )

    return {
        "top_renter": lambda: customers.top_renter_from_counts(
            metrics_by_customer(n_rentals="rentals_6")
        ),
        "top_films": lambda: films.top_films_from_counts(
            db, metrics_by_film(n_rentals="rentals_12")
        ),
        "category_revenue": lambda: films.category_revenue_from_totals(
            db, metrics_by_film(n_rentals="rentals", n_lines="lines", cents="cents")
        ),
        "renters_per_language": lambda: films.renters_per_language(
            get_quarter_source(), last_month.year, last_month.month
        ),
        "category_completists": lambda: customers.category_completists(db),
        "top_cities": lambda: customers.top_cities(db, as_of),
        "least_rented_categories": lambda: films.least_rented_categories_from_counts(
            db, metrics_by_film(n_rentals="rentals_12")
        ),
        "average_return_days": lambda: customers.average_return_days_from_totals(
            metrics_by_customer(n="returns", days="days", n_dated="dated")
        ),
        "top_staff_in_category": lambda: stores.top_staff_in_category(db),
        "frequent_renters": lambda: customers.rank_by_rental_count(
            db, metrics_by_customer(n_rentals="rentals")
        ),
        "average_rate_per_language": lambda: films.average_rate_per_language(db),
        "longest_rented_films": lambda: films.longest_rented_films_from_counts(
            db, metrics_by_film(n_rentals="rentals_12")
        ),
        "category_fans": lambda: customers.category_fans(db),
        "days_rented": lambda: metrics_by_customer(
            n="returns_1", total_days="days_1"
        ).drop("n"),
        "daily_store_rentals": lambda: stores.daily_store_rentals(
            get_quarter_source(), as_of
        ),
        "store_revenue": lambda: stores.store_revenue_from_totals(
            metrics_by_copy(n_payments="payments_6", cents="cents_6")
        ),
        "largest_payment": lambda: customers.largest_payment_from_amounts(
            db, metrics_by_customer(n="payments_12", amount="largest").drop("n")
        ),
        "top_revenue_categories": lambda: films.top_revenue_categories_from_totals(
            db, metrics_by_film(n_payments="payments_3", cents="cents_3")
        ),
        "rentals_per_language": lambda: films.rentals_per_language_from_counts(
            db, metrics_by_film(n_rentals="rentals_1")
        ),
        "lapsed_renters": lambda: customers.exclude_active_renters(
            db, metrics_by_customer(n_rentals="rentals_12")
        ),
    }


def _compute_shared_metrics(db: Tables, as_of: date) -> DataFrame:
    """Aggregate metrics per inventory copy and per customer. A numeric column suffix is the lookback in months."""

    def when_in_last_months(months: int, timestamp_col: str, value: Column) -> Column:
        return F.when(since(timestamp_col, as_of, months), value)

    payment_metrics = {"cents": to_cents("amount")}
    payment_metrics |= {
        f"cents_{months}": when_in_last_months(months, "paid_at", to_cents("amount"))
        for months in (3, 6)
    }
    payment_metrics |= {
        f"payments_{months}": when_in_last_months(months, "paid_at", F.lit(1))
        for months in (3, 6, 12)
    }
    rentals = db.read(RENTALS)
    payments = db.read(PAYMENTS).filter(F.col("rental_id").isNotNull())
    # Spark would size tasks by shuffle bytes, but a rental is only a few bytes there and two wide rows in memory.
    num_partitions = estimate_task_count(rentals, payments)
    payments_by_rental = payments.repartition(num_partitions, "rental_id").groupBy(
        "rental_id"
    )
    payments_by_rental = payments_by_rental.agg(
        *(F.sum(value).alias(name) for name, value in payment_metrics.items()),
        F.count("*").alias("n_payments"),
        F.max(when_in_last_months(12, "paid_at", F.col("amount"))).alias("largest"),
    )
    loan_days = customers.days_on_loan()
    rentals_with_payments = rentals.repartition(num_partitions, "rental_id").join(
        payments_by_rental, "rental_id", "left"
    )
    return rentals_with_payments.groupingSets(
        [["inventory_id"], ["customer_id"]], "inventory_id", "customer_id"
    ).agg(
        (F.grouping("customer_id") == 1).alias("is_copy"),
        F.count("*").alias("rentals"),
        *(
            F.count_if(since("rented_at", as_of, months)).alias(f"rentals_{months}")
            for months in (1, 6, 12)
        ),
        F.sum(F.coalesce("n_payments", F.lit(1))).alias("lines"),
        *facts.sum_measures(*payment_metrics),
        F.max("largest").alias("largest"),
        F.count("returned_at").alias("returns"),
        F.count(loan_days).alias("dated"),
        F.sum(loan_days).alias("days"),
        F.count(when_in_last_months(1, "rented_at", F.col("returned_at"))).alias(
            "returns_1"
        ),
        F.sum(when_in_last_months(1, "rented_at", loan_days)).alias("days_1"),
    )


def _select_metrics(
    metrics: DataFrame, keys: list[str], aliases: dict[str, str]
) -> DataFrame:
    """Select and alias metrics for a report. The first must be a count, and only rows where it is positive are kept."""
    selected = metrics.select(
        *keys, *(F.col(metric).alias(alias) for alias, metric in aliases.items())
    )
    return selected.filter(F.col(next(iter(aliases))) > 0)
