"""Groups of rental reports that benefit from the reporting copy. Each group is returned as a single DataFrame."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.grouping import union_by_name
from tallyhouse.rental import customers, films, stores
from tallyhouse.rental.load import INPUTS
from tallyhouse.session import run_concurrently
from tallyhouse.sources.results import Reports, read_tables
from tallyhouse.sources.tables import DataFrameSource, Tables


def revenue_review(spark: SparkSession, db: Tables, as_of: date) -> DataFrame:
    """Run the five reports that join all rentals to payments. On the reporting copy, this join needs no shuffle."""
    db = DataFrameSource(**read_tables(db, INPUTS))
    reports = {
        "category_revenue": lambda: films.category_revenue(db),
        "store_revenue": lambda: stores.store_revenue(db, as_of),
        "top_revenue_categories": lambda: films.top_revenue_categories(db, as_of),
        "vip_renters": lambda: customers.vip_renters(db),
        "balances_due": lambda: customers.with_balance_due(db).select(
            "customer_id", "balance_due"
        ),
    }
    return _union_reports(spark, reports)


def period_review(spark: SparkSession, db: Tables, as_of: date) -> DataFrame:
    """Run the nine reports covering the last 1, 3, 6 or 12 months. On the reporting copy, earlier months are pruned.

    Reports filtered by payment date prune only payments. They still scan all rentals, since any may be paid late.
    """
    reports = {
        "top_renter": lambda: customers.top_renter(db, as_of),
        "top_films": lambda: films.top_films(db, as_of),
        "days_rented": lambda: customers.days_rented(db, as_of),
        "daily_store_rentals": lambda: stores.daily_store_rentals(db, as_of),
        "store_revenue": lambda: stores.store_revenue(db, as_of),
        "largest_payment": lambda: customers.largest_payment(db, as_of),
        "top_revenue_categories": lambda: films.top_revenue_categories(db, as_of),
        "rentals_per_language": lambda: films.rentals_per_language(db, as_of),
        "lapsed_renters": lambda: customers.lapsed_renters(db, as_of),
    }
    return _union_reports(spark, reports)


def _union_reports(spark: SparkSession, reports: Reports) -> DataFrame:
    """Union the reports, tagging each row with its ``report`` name and filling missing columns with nulls."""
    results = zip(reports, run_concurrently(spark, reports.values()))
    return union_by_name(
        *(df.select(F.lit(name).alias("report"), "*") for name, df in results)
    )
