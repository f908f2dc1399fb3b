"""Replay budget calls and nightly jobs over a date range, with each job seeing the state as of its run date.

The result is equivalent to running each night sequentially, without rescanning tables for every run. Calls do not
depend on the jobs, so they are validated first. This gives every budget, expense and log entry a validity
interval, and the nightly metrics are aggregated over those intervals.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse import messages
from tallyhouse.budget import calls, periodic, rules
from tallyhouse.budget.tables import (
    BUDGET_LOG,
    BUDGETS,
    DAILY_SUMMARIES,
    EXPENSES,
    MONTHLY_SUMMARIES,
    SCHEDULE_RUNS,
)
from tallyhouse.functions.dates import (
    add_months,
    expiry_date,
    first_run_after,
    timestamp_at_hour,
)
from tallyhouse.functions.money import TOTAL_TYPE
from tallyhouse.operators.calendar import daily_totals, explode_intervals_by_day
from tallyhouse.operators.grouping import union_by_name
from tallyhouse.sources.feed import has_outcome, is_type
from tallyhouse.sources.scratch import materialize, short_lived_scratch
from tallyhouse.sources.tables import Tables
from tallyhouse.sources.warehouse import Warehouse

CLOSE_AFTER_MONTHS = 12
LOG_RETENTION_MONTHS = 1
PURGE_INTERVAL_DAYS = 7


@short_lived_scratch()
def replay_schedule(
    warehouse: Warehouse, feed: DataFrame, first: date, last: date
) -> None:
    """Apply the calls made before ``last``, and replay the midnight runs from ``first`` through ``last``.

    Each run sees the calls made strictly before it, stores the summaries, and closes and logs expired budgets. The
    first run and every seventh after it also purge the log. All changes are published together. Dates covered by an
    earlier replay are skipped, so passing the same ``first`` with a later ``last`` resumes the schedule.
    """
    run = warehouse.begin()
    (last_run_date,) = run.read(SCHEDULE_RUNS).agg(F.max("run_date")).first()
    start = max(first, last_run_date + timedelta(1)) if last_run_date else first
    if start > last:
        return
    outcomes = calls.validate_and_record_calls(run, feed, before=last)
    lifetimes = _get_budget_lifetimes(run, outcomes)
    expired = lifetimes.dropna(subset=["budget_date"])
    expired = expired.withColumn(
        "since", F.greatest("since", expiry_date("budget_date", CLOSE_AFTER_MONTHS))
    )
    purge_date = _purge_date(first, start)
    nightly_metrics = _compute_nightly_metrics(
        run, outcomes, lifetimes, expired, purge_date, start, last
    )

    upserts, deleted = calls.apply_calls(run, outcomes)
    unchanged = run.read(BUDGETS).join(
        upserts.unionByName(deleted), "budget_id", "left_anti"
    )
    status = F.when(
        periodic.is_older_than(last, CLOSE_AFTER_MONTHS), messages.BUDGET_CLOSED
    ).otherwise(F.col("budget_status"))
    run.replace(
        BUDGETS, unchanged.unionByName(upserts).withColumn("budget_status", status)
    )

    # Skip closure log entries that the final purge would delete.
    retention_cutoff = add_months(
        last - timedelta((last - first).days % PURGE_INTERVAL_DAYS),
        -LOG_RETENTION_MONTHS,
    )
    closure_entries = rules.build_log_entries(
        explode_intervals_by_day(expired, max(start, retention_cutoff), last),
        timestamp_at_hour("day"),
    )
    run.delete_where(BUDGET_LOG, purge_date <= last)
    run.append(
        BUDGET_LOG,
        calls.build_call_log_entries(outcomes)
        .filter(purge_date > last)
        .union(closure_entries),
    )

    summary_columns = ("n_budgets", "total_expenses")
    month = F.date_format("run_date", "yyyy-MM")
    run.merge(
        DAILY_SUMMARIES,
        nightly_metrics.select(
            F.col("run_date").alias("summary_date"), *summary_columns
        ),
    )
    run.merge(
        MONTHLY_SUMMARIES,
        nightly_metrics.filter(F.day("run_date") == 1).select(
            month.alias("report_month"), *summary_columns
        ),
    )
    run.append(SCHEDULE_RUNS, nightly_metrics)
    run.publish()


def _get_budget_lifetimes(db: Tables, outcomes: DataFrame) -> DataFrame:
    """Return each stored or inserted budget with the interval of run dates on which it exists."""
    next_run_date = first_run_after("changed_at")
    deletes = outcomes.filter(has_outcome("deleted")).select(
        "budget_id", next_run_date.alias("until")
    )
    inserts = outcomes.filter(has_outcome("inserted")).select(
        "budget_id", "budget_date", next_run_date.alias("since")
    )
    stored = (
        db.read(BUDGETS)
        .select("budget_id", "budget_date")
        .join(deletes, "budget_id", "left")
    )
    return materialize(union_by_name(stored, inserts))


def _purge_date(first: date, start: date) -> Column:
    """Return the date on which a log entry is purged, or null if ``logged_at`` is null."""
    eligible_date = F.greatest(
        expiry_date("logged_at", LOG_RETENTION_MONTHS), F.lit(start)
    )
    days_until_purge = F.pmod(
        F.datediff(F.lit(first), eligible_date), F.lit(PURGE_INTERVAL_DAYS)
    )
    return F.when(
        F.col("logged_at").isNotNull(), F.date_add(eligible_date, days_until_purge)
    )


def _compute_nightly_metrics(
    db: Tables,
    outcomes: DataFrame,
    lifetimes: DataFrame,
    expired: DataFrame,
    purge_date: Column,
    start: date,
    last: date,
) -> DataFrame:
    """Compute the budget, expense and log metrics as of the end of each nightly run."""
    new_expenses = outcomes.filter(is_type("expense_insert")).select(
        "amount", first_run_after("changed_at").alias("since")
    )
    budget_intervals = [
        lifetimes.withColumn("n_budgets", F.lit(1)),
        expired.withColumn("n_closed", F.lit(1)),
    ]
    intervals = union_by_name(
        *budget_intervals, db.read(EXPENSES).select("amount"), new_expenses
    )
    nightly_totals = materialize(
        daily_totals(intervals, start, last, "n_budgets", "amount", "n_closed")
    )

    log_entries = [
        db.read(BUDGET_LOG).withColumn("n", F.lit(1)),
        calls.build_call_log_entries(outcomes).withColumns(
            {"n": F.lit(1), "since": first_run_after("logged_at")}
        ),
        nightly_totals.select(
            timestamp_at_hour("day").alias("logged_at"),
            F.col("n_closed").alias("n"),
            F.col("day").alias("since"),
        ),
    ]
    log_counts = daily_totals(
        union_by_name(*log_entries).withColumn("until", purge_date), start, last, "n"
    )
    metrics = nightly_totals.withColumn(
        "amount", F.col("amount").cast(TOTAL_TYPE)
    ).join(log_counts, "day")
    return materialize(
        metrics.fillna(0, ["n_budgets", "n_closed", "n"]).toDF(
            *SCHEDULE_RUNS.schema.names
        )
    )
