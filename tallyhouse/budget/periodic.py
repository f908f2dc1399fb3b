"""Periodic budget jobs. Retries of the same run are idempotent; a later run executes the job again."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse import messages
from tallyhouse.budget import rules
from tallyhouse.budget.tables import (
    BUDGET_LOG,
    BUDGETS,
    DAILY_SUMMARIES,
    EXPENSES,
    MONTHLY_SUMMARIES,
)
from tallyhouse.functions.dates import add_months, timestamp_literal, since
from tallyhouse.functions.money import TOTAL_TYPE
from tallyhouse.operators.calendar import fill_calendar
from tallyhouse.sources.tables import Tables
from tallyhouse.sources.warehouse import Warehouse


def summarize_day(warehouse: Warehouse, run_date: date) -> None:
    """Upsert the budget count and cumulative expense total, keyed by run date. Runs daily."""
    run = warehouse.begin("summarize_day", run_date)
    if run.done:
        return
    run.merge(
        DAILY_SUMMARIES,
        _aggregate_totals(run).withColumn("summary_date", F.lit(run_date)),
    )
    run.publish()


def summarize_month(warehouse: Warehouse, run_date: date) -> None:
    """Upsert the budget count and cumulative expense total, keyed by run month. Runs monthly."""
    run = warehouse.begin("summarize_month", run_date)
    if run.done:
        return
    run.merge(
        MONTHLY_SUMMARIES,
        _aggregate_totals(run).withColumn("report_month", F.lit(f"{run_date:%Y-%m}")),
    )
    run.publish()


def backfill_daily_summaries(warehouse: Warehouse, run_date: date) -> None:
    """Recompute all end-of-day summaries through ``run_date``. Rows with a null date count from the first day."""
    run = warehouse.begin()
    day = F.col("summary_date")
    daily_increments = _aggregate_totals(run, "summary_date").filter(
        day.isNull() | (day <= run_date)
    )
    # The window has one row per calendar day; the null date sorts first.
    cumulative_window = Window.orderBy("summary_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    summaries = fill_calendar(daily_increments, "summary_date", last=run_date).select(
        "summary_date",
        F.zeroifnull(F.sum("n_budgets").over(cumulative_window)).alias("n_budgets"),
        F.sum("total_expenses")
        .over(cumulative_window)
        .cast(TOTAL_TYPE)
        .alias("total_expenses"),
    )
    run.merge(DAILY_SUMMARIES, summaries.filter(day.isNotNull()))
    run.publish()


def is_older_than(run_date: date, months: int = 12) -> Column:
    """Check whether ``budget_date`` is more than ``months`` months before ``run_date``. False for null dates."""
    return F.col("budget_date").isNotNull() & (
        F.col("budget_date") < add_months(run_date, -months)
    )


def close_old_budgets(warehouse: Warehouse, run_at: datetime, months: int = 12) -> None:
    """Close expired budgets. All are logged, but only those not already closed are rewritten. Runs daily."""
    run = warehouse.begin("close_old_budgets", run_at)
    if run.done:
        return
    closed_status = F.lit(messages.BUDGET_CLOSED)
    expired = run.read(BUDGETS).filter(is_older_than(run_at.date(), months))
    run.merge(
        BUDGETS,
        expired.filter(~closed_status.eqNullSafe(F.col("budget_status"))).withColumn(
            "budget_status", closed_status
        ),
    )
    run.append(BUDGET_LOG, rules.build_log_entries(expired, timestamp_literal(run_at)))
    run.publish()


def purge_budget_log(warehouse: Warehouse, run_date: date, months: int = 1) -> None:
    """Delete entries logged before midnight ``months`` months ago, keeping those with a null timestamp. Runs weekly."""
    run = warehouse.begin("purge_budget_log", run_date)
    if run.done:
        return
    run.delete_where(BUDGET_LOG, ~since("logged_at", run_date, months))
    run.publish()


def _aggregate_totals(db: Tables, *group_columns: str) -> DataFrame:
    """Compute ``n_budgets`` and ``total_expenses`` in one aggregation, overall or by budget or expense date."""
    budgets = db.read(BUDGETS).select(
        F.col("budget_date").alias("summary_date"), F.lit(1).alias("budget")
    )
    expenses = db.read(EXPENSES).select(
        F.col("spent_at").cast("date").alias("summary_date"), "amount"
    )
    combined = budgets.unionByName(expenses, allowMissingColumns=True)
    return combined.groupBy(*group_columns).agg(
        F.count("budget").alias("n_budgets"), F.sum("amount").alias("total_expenses")
    )
