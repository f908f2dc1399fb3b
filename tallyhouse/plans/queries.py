"""Entry points for the multi-step pipelines. Pass the same ``out_dir`` again to resume a run."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import views
from tallyhouse.budget import schedule as budget_schedule
from tallyhouse.budget import tables as budget_tables
from tallyhouse.defaults import RUN_DATE
from tallyhouse.functions.dates import add_months
from tallyhouse.plans import reviews, university_pack
from tallyhouse.plans.budget_day import run_budget_day
from tallyhouse.plans.feed_run import run_feed
from tallyhouse.plans.month_start import run_month_start
from tallyhouse.plans.report_pack import write_report_pack
from tallyhouse.rental import layout, load
from tallyhouse.rental import schedule as rental_schedule
from tallyhouse.rental import tables as rental_tables
from tallyhouse.sources.feed import read_feed
from tallyhouse.sources.results import reserve_output_folder, read_tables
from tallyhouse.sources.scratch import create_scratch_folder
from tallyhouse.sources.tables import FolderSource, read_optional_table
from tallyhouse.sources.warehouse import open_tables, open_warehouse
from tallyhouse.university.tables import (
    DEGREES,
    DEPARTMENTS,
    ENROLMENTS,
    PERSONS,
    SUBJECTS,
)

_YEAR_LATER = add_months(RUN_DATE, 12)


def rental_report_pack(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = RUN_DATE,
) -> DataFrame:
    """Write each of the twenty rental reports to its own folder and return their row counts."""
    db = open_tables(spark, data_dir)
    if out_dir:
        reserve_output_folder(spark, f"{out_dir}/{as_of}", read_tables(db, load.INPUTS))
    return write_report_pack(spark, db, out_dir or create_scratch_folder(spark), as_of)


def university_report_pack(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    degrees_dir: str | None = None,
    departments_dir: str | None = None,
) -> DataFrame:
    """Write each of the eighteen university reports to its own folder and return row counts and control totals."""
    db = open_tables(spark, data_dir)
    degrees = read_optional_table(spark, degrees_dir, DEGREES)
    reference_tables = {
        "degrees": degrees,
        "departments": read_optional_table(spark, departments_dir, DEPARTMENTS),
    }
    if out_dir:
        reserve_output_folder(
            spark,
            out_dir,
            read_tables(db, (PERSONS, SUBJECTS, ENROLMENTS)) | reference_tables,
        )
    reports = university_pack.standard_reports(db, **reference_tables)
    return university_pack.write_university_pack(
        spark, reports, out_dir or create_scratch_folder(spark)
    )


def reporting_copy(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Copy the rental tables into a layout optimized for reporting and return row counts per month."""
    return layout.rows_per_month(
        _prepare_reporting_copy(spark, data_dir, out_dir, buckets)
    )


def revenue_review(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = RUN_DATE,
    buckets: int | None = None,
) -> DataFrame:
    """Return revenue by category and store, VIP flags and balances due from the reporting copy in ``out_dir``."""
    return reviews.revenue_review(
        spark, _prepare_reporting_copy(spark, data_dir, out_dir, buckets), as_of
    )


def period_review(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = RUN_DATE,
    buckets: int | None = None,
) -> DataFrame:
    """Run the nine trailing-period reports on the reporting copy in ``out_dir``."""
    return reviews.period_review(
        spark, _prepare_reporting_copy(spark, data_dir, out_dir, buckets), as_of
    )


def run_sql(
    spark: SparkSession, data_dir: str, domain: str, statement: str
) -> DataFrame:
    """Run a SQL statement against the tables and functions of one domain: budget, rental or world."""
    return views.create_sql_session(spark, data_dir, domain).sql(statement)


def month_start_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Run the rental chain's five periodic jobs in order, and return a control total for each."""
    return run_month_start(open_warehouse(spark, out_dir, data_dir), run_date)


def budget_day_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Run the budget jobs for ``run_date`` in order and return the row count of each output table."""
    return run_budget_day(open_warehouse(spark, out_dir, data_dir), run_date).drop(
        "total"
    )


def change_feed_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the full change feed to the budget and rental tables, and count the calls by type and outcome."""
    return run_feed(
        open_warehouse(spark, out_dir, data_dir), read_feed(spark, data_dir)
    )


def budget_schedule_replay(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first: date = RUN_DATE,
    last: date = _YEAR_LATER,
) -> DataFrame:
    """Replay budget calls and nightly jobs over a date range and return the metrics for each run."""
    warehouse = open_warehouse(spark, out_dir, data_dir)
    budget_schedule.replay_schedule(warehouse, read_feed(spark, data_dir), first, last)
    return warehouse.read(budget_tables.SCHEDULE_RUNS).filter(
        F.col("run_date").between(first, last)
    )


def rental_schedule_replay(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first: date = RUN_DATE,
    last: date = _YEAR_LATER,
) -> DataFrame:
    """Replay rental calls and scheduled jobs over a date range and return the metrics for each run."""
    warehouse = open_warehouse(spark, out_dir, data_dir)
    rental_schedule.replay_schedule(warehouse, read_feed(spark, data_dir), first, last)
    return warehouse.read(rental_tables.SCHEDULE_RUNS).filter(
        F.col("run_at").cast("date").between(first, last)
    )


def _prepare_reporting_copy(
    spark: SparkSession, data_dir: str, out_dir: str | None, buckets: int | None
) -> FolderSource:
    return layout.write_reporting_copy(
        spark,
        open_tables(spark, data_dir),
        out_dir or create_scratch_folder(spark),
        buckets,
    )
