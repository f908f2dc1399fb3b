"""Entry points for budget reports and jobs. Each takes a SparkSession and the directory containing the tables.

Jobs write to the warehouse in ``out_dir`` (a scratch warehouse by default) and return the stored results.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import views
from tallyhouse.budget import calls, incomes, periodic, reports, sync, tables
from tallyhouse.defaults import RUN_DATE
from tallyhouse.functions.dates import at_hour
from tallyhouse.functions.money import TOTAL_TYPE
from tallyhouse.sources.feed import (
    CHANGE_FEED,
    get_distinct_calls,
    has_outcome,
    read_journal,
    read_feed,
    with_call_counts,
)
from tallyhouse.sources.warehouse import open_tables, open_warehouse


def budget_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all budgets with the currency-formatted amount and the budget year."""
    return reports.budget_listing(open_tables(spark, data_dir))


def budget_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each budget's total expenses and remaining balance."""
    return reports.budget_balances(open_tables(spark, data_dir))


def budget_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return budget details for the ``budget_get`` requests in the change feed."""
    db = open_tables(spark, data_dir)
    return reports.budget_lookup(
        db,
        get_distinct_calls(db.read(CHANGE_FEED), "budget_get").select(
            "change_id", "budget_id"
        ),
    )


def budget_lookup_in_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the budget lookup as one SQL statement that calls the ``budget_details`` table function per request."""
    session = views.create_sql_session(spark, data_dir, "budget")
    get_distinct_calls(
        read_feed(session, data_dir), "budget_get"
    ).createOrReplaceTempView("requests")
    return session.sql(
        "SELECT change_id, details.* FROM requests, LATERAL budget_details(requests.budget_id) details"
    )


def budget_overruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first overrun time and the final balance of each overspent budget."""
    return reports.budget_overruns(open_tables(spark, data_dir))


def budget_insert_batch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Insert new budgets, and return each call with its generated ID or its error."""
    warehouse = open_warehouse(spark, out_dir, data_dir)
    calls.insert_budgets(warehouse, read_feed(spark, data_dir), strict)
    outcomes = read_journal(warehouse, "budget_insert")
    return outcomes.select(
        "change_id", "budget_id", "budget_name", "amount", "budget_date", "error"
    )


def budget_update_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Update budgets, and return all budgets with their number of logged updates."""
    warehouse = open_warehouse(spark, out_dir, data_dir)
    calls.update_budgets(warehouse, read_feed(spark, data_dir), strict)
    outcomes = read_journal(warehouse, "budget_update")
    return with_call_counts(
        warehouse.read(tables.BUDGETS),
        outcomes,
        "budget_id",
        n_logged=has_outcome("updated"),
    )


def budget_delete_guarded(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Apply delete calls to budgets that have no expenses, and return each call's outcome."""
    warehouse = open_warehouse(spark, out_dir, data_dir)
    calls.delete_budgets(warehouse, read_feed(spark, data_dir), strict)
    return read_journal(warehouse, "budget_delete").select(
        "change_id", "budget_id", "outcome", "error"
    )


def expense_posting(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Post new expenses, and return each budget's resulting amount and number of posted expenses."""
    warehouse = open_warehouse(spark, out_dir, data_dir)
    calls.post_expenses(warehouse, read_feed(spark, data_dir))
    budgets = warehouse.read(tables.BUDGETS).select(
        "budget_id", F.col("amount").cast(TOTAL_TYPE)
    )
    outcomes = read_journal(warehouse, "expense_insert")
    return with_call_counts(
        budgets, outcomes, "budget_id", n_posted=has_outcome("posted")
    )


def budget_call_replay(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Apply all budget and expense calls in order, and return the final state of the pre-existing budgets."""
    warehouse = open_warehouse(spark, out_dir, data_dir)
    calls.replay_calls(warehouse, read_feed(spark, data_dir), strict)
    current = warehouse.read(tables.BUDGETS).withColumn("deleted", F.lit(False))
    deleted = warehouse.read(tables.DELETED_BUDGETS).withColumn("deleted", F.lit(True))
    inserted = read_journal(warehouse, "budget_insert").filter(has_outcome("inserted"))
    budgets = current.unionByName(deleted).join(inserted, "budget_id", "left_anti")
    return with_call_counts(
        budgets.select(
            "budget_id", "deleted", "budget_name", F.col("amount").cast(TOTAL_TYPE)
        ),
        read_journal(warehouse, "budget_update", "expense_insert"),
        "budget_id",
        n_logged=has_outcome("updated", "posted"),
    )


def income_update_guard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Apply the income calls, and return each income with its counts of applied and rejected updates."""
    warehouse = open_warehouse(spark, out_dir, data_dir)
    incomes.apply_income_calls(warehouse, read_feed(spark, data_dir), strict)
    return with_call_counts(
        warehouse.read(tables.INCOMES),
        read_journal(warehouse, "income_update"),
        "income_id",
        n_applied=has_outcome("updated"),
        n_rejected=has_outcome("rejected"),
    )


def daily_budget_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Store and return the daily summary of budget count and total expenses."""
    warehouse = open_warehouse(spark, out_dir, data_dir)
    periodic.summarize_day(warehouse, run_date)
    return warehouse.read(tables.DAILY_SUMMARIES).filter(
        F.col("summary_date") == run_date
    )


def monthly_budget_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Store and return the monthly summary of budget count and total expenses."""
    warehouse = open_warehouse(spark, out_dir, data_dir)
    periodic.summarize_month(warehouse, run_date)
    return warehouse.read(tables.MONTHLY_SUMMARIES).filter(
        F.col("report_month") == f"{run_date:%Y-%m}"
    )


def budget_summary_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Backfill the daily summaries through ``run_date``, and return the summary table."""
    warehouse = open_warehouse(spark, out_dir, data_dir)
    periodic.backfill_daily_summaries(warehouse, run_date)
    return warehouse.read(tables.DAILY_SUMMARIES)


def close_old_budgets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_at: datetime = at_hour(RUN_DATE),
) -> DataFrame:
    """Close budgets older than a year, and return all budgets, flagging those logged by this run."""
    warehouse = open_warehouse(spark, out_dir, data_dir)
    periodic.close_old_budgets(warehouse, run_at)
    return warehouse.read(tables.BUDGETS).withColumn(
        "logged", periodic.is_older_than(run_at.date())
    )


def budget_log_retention(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Purge budget log entries older than a month, and return the remaining entries."""
    warehouse = open_warehouse(spark, out_dir, data_dir)
    periodic.purge_budget_log(warehouse, run_date)
    return warehouse.read(tables.BUDGET_LOG)


def external_budget_sync(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    outside_dir: str | None = None,
    run_at: datetime = at_hour(RUN_DATE),
) -> DataFrame:
    """Sync with the external extract in ``outside_dir`` (default: ``data_dir``), and return a per-budget report."""
    warehouse = open_warehouse(spark, out_dir, data_dir)
    sync.sync_budgets(warehouse, open_tables(spark, outside_dir or data_dir), run_at)
    return sync.build_sync_report(warehouse.current(), run_at)
