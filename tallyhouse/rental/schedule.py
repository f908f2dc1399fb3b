"""Backfill the rental chain: apply its change feed and run its five jobs on point-in-time state.

The result is the same as running the jobs sequentially, without rescanning the tables for every run. Calls do not
depend on the jobs, so they are processed first. This gives each rental and payment a validity interval, from which
each job computes all of its runs in a single pass.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial
from itertools import count, takewhile

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import (
    add_months,
    expiry_date,
    at_hour,
    first_run_after,
    timestamp_at_hour,
    timestamp_literal,
    since,
)
from tallyhouse.functions.money import TOTAL_TYPE, to_cents, total_or_zero
from tallyhouse.operators.calendar import (
    clip_intervals,
    daily_totals,
    date_range,
    explode_intervals_on_days,
    explode_intervals_by_day,
)
from tallyhouse.operators.changes import apply_latest_updates
from tallyhouse.operators.grouping import union_by_name
from tallyhouse.operators.skew import skew_aware_join
from tallyhouse.rental import facts, films, intake, periodic, tables, updates
from tallyhouse.session import run_concurrently
from tallyhouse.sources.feed import CALL_ORDER, has_outcome, call_order_key
from tallyhouse.sources.scratch import materialize, short_lived_scratch
from tallyhouse.sources.warehouse import Run, Warehouse

AUDIT_MONTHS = 6
IDLE_MONTHS = 12


@dataclass(frozen=True)
class Job:
    """A scheduled job that runs at ``hour`` every ``months`` months, or daily if ``months`` is 0."""

    name: str
    hour: int
    months: int


REPORT_JOB = Job("monthly_rental_report", 0, 1)
BALANCES_JOB = Job("refresh_balances_due", 1, 1)
ALERTS_JOB = Job("alert_idle_films", 2, 0)
PURGE_JOB = Job("purge_renter_audit", 3, 6)
COUNTS_JOB = Job("refresh_category_counts", 4, 1)


@dataclass(frozen=True)
class Period:
    """The inclusive date range ``start`` to ``last`` of a schedule whose jobs all had their initial run on ``first``."""

    first: date
    start: date
    last: date

    def days(self, job: Job) -> list[date]:
        """Return the run dates of ``job`` within the period."""
        run_dates = (
            (
                add_months(self.first, n * job.months)
                if job.months
                else self.first + timedelta(n)
            )
            for n in count()
        )
        return [
            day
            for day in takewhile(lambda day: day <= self.last, run_dates)
            if day >= self.start
        ]


@dataclass(frozen=True)
class ChangeHistory:
    """The rentals, payments and updates that result from applying the calls.

    ``born`` is the insert time of a rental or payment (null for existing rows). ``gone`` is a rental's delete time.
    """

    rentals: DataFrame
    payments: DataFrame
    rate_updates: DataFrame
    renter_updates: DataFrame


@short_lived_scratch()
def replay_schedule(
    warehouse: Warehouse, feed: DataFrame, first: date, last: date
) -> None:
    """Run all five jobs from ``first`` through ``last``, and apply the calls made before the final run.

    Each run sees all stored rows, regardless of their dates, with the calls strictly before it applied. All output
    is published together. Days covered by an earlier replay are skipped, so passing the same ``first`` with a later
    ``last`` resumes the schedule.
    """
    run = warehouse.begin()
    (last_run_date,) = (
        run.read(tables.SCHEDULE_RUNS).agg(F.max("run_at").cast("date")).first()
    )
    period = Period(
        first,
        max(first, last_run_date + timedelta(1)) if last_run_date else first,
        last,
    )
    if period.start > last:
        return
    cutoff = at_hour(
        last, COUNTS_JOB.hour if last in period.days(COUNTS_JOB) else ALERTS_JOB.hour
    )
    history = _apply_calls(
        run, feed.filter(F.col("changed_at") < timestamp_literal(cutoff))
    )
    jobs = (
        _write_monthly_reports,
        _refresh_balances,
        _alert_idle_films,
        _apply_audit_retention,
        _refresh_category_counts,
    )
    summaries = run_concurrently(
        warehouse.spark, [partial(job, run, history, period) for job in jobs]
    )
    run.append(tables.SCHEDULE_RUNS, union_by_name(*summaries))
    run.publish()


def _apply_calls(run: Run, feed: DataFrame) -> ChangeHistory:
    handlers = (
        intake.apply_calls,
        updates.apply_film_rates,
        updates.record_renter_updates,
    )
    outcomes, rate_updates, renter_updates = run_concurrently(
        feed.sparkSession, [partial(handler, run, feed) for handler in handlers]
    )
    deletes = outcomes.filter(has_outcome("deleted")).select(
        "rental_id", F.col("changed_at").alias("gone")
    )
    rentals = union_by_name(
        run.read(tables.RENTALS),
        intake.new_rentals(outcomes).withColumn("born", F.col("rented_at")),
    )
    rentals = rentals.select(
        "rental_id", "customer_id", "inventory_id", "rented_at", "born"
    )
    payments = union_by_name(
        run.read(tables.PAYMENTS),
        intake.new_payments(outcomes).withColumn("born", F.col("paid_at")),
    )
    payments = payments.select("rental_id", "amount", "born")
    return ChangeHistory(
        materialize(rentals.join(deletes, "rental_id", "left")),
        payments,
        rate_updates,
        renter_updates,
    )


def _write_monthly_reports(
    run: Run, history: ChangeHistory, period: Period
) -> DataFrame:
    report_month = F.add_months(F.trunc("day", "month"), -1)
    recent_rentals = history.rentals.filter(
        since("rented_at", period.start.replace(day=1), 1)
    )
    report_rentals = explode_intervals_on_days(
        _to_visibility_intervals(REPORT_JOB, recent_rentals), period.days(REPORT_JOB)
    ).filter(F.trunc("rented_at", "month") == report_month)
    payments = skew_aware_join(
        history.payments,
        report_rentals.select("rental_id", "day"),
        "rental_id",
        selective=True,
    )
    payments = payments.filter(
        F.col("born").isNull()
        | (F.col("born") < timestamp_at_hour("day", REPORT_JOB.hour))
    )
    totals = (
        facts.with_payments(report_rentals, payments)
        .groupBy("day")
        .agg(*facts.sum_measures(*periodic.REPORT_MEASURES))
    )
    monthly_totals = materialize(
        _join_to_run_days(REPORT_JOB, period, totals).withColumn("month", report_month)
    )
    run.merge(
        tables.MONTHLY_REPORTS,
        periodic.build_report_rows(
            monthly_totals, timestamp_at_hour("day", REPORT_JOB.hour)
        ),
    )
    return _summarize_runs(REPORT_JOB, monthly_totals, F.lit(1), total_or_zero("cents"))


def _refresh_balances(run: Run, history: ChangeHistory, period: Period) -> DataFrame:
    run_dates = period.days(BALANCES_JOB)
    renters = run.read(tables.RENTERS)
    visible_from = F.coalesce(
        first_run_after("born", BALANCES_JOB.hour), F.lit(period.start)
    )
    settlement_dates = history.payments.groupBy("rental_id").agg(
        F.min(visible_from).alias("settled")
    )
    unpaid_intervals = _to_visibility_intervals(BALANCES_JOB, history.rentals).join(
        settlement_dates, "rental_id", "left"
    )
    unpaid_intervals = materialize(
        clip_intervals(
            unpaid_intervals.withColumn("until", F.least("until", "settled")),
            period.start,
            period.last,
        )
    )

    inventory = facts.join_inventory_to_films(
        run, run.read(tables.FILMS).select("film_id", "rental_rate")
    )
    unpaid_rentals = explode_intervals_on_days(
        facts.join_rentals_to_inventory(
            unpaid_intervals, inventory, "customer_id", "since", "until"
        ),
        run_dates,
    )
    priced_rentals = _apply_updates_as_of(
        unpaid_rentals, history.rate_updates, "film_id", ["rental_rate"], run_dates
    )
    balances = priced_rentals.groupBy("customer_id", "day").agg(
        F.sum(to_cents("rental_rate")).alias("cents")
    )
    balances = materialize(balances.join(renters, "customer_id", "left_semi"))

    updated_renters = apply_latest_updates(
        renters,
        history.renter_updates,
        "customer_id",
        CALL_ORDER,
        updates.CONTACT_COLUMNS,
        how="left",
    )
    if run_dates:
        updated_renters = updated_renters.join(
            balances.filter(F.col("day") == run_dates[-1]).drop("day"),
            "customer_id",
            "left",
        )
        updated_renters = updated_renters.withColumn(
            "balance_due", total_or_zero("cents")
        ).drop("cents")
    run.replace(tables.RENTERS, updated_renters)
    totals = _join_to_run_days(
        BALANCES_JOB, period, balances.groupBy("day").agg(*facts.sum_measures("cents"))
    )
    return _summarize_runs(
        BALANCES_JOB, totals, F.lit(renters.count()), total_or_zero("cents")
    )


def _alert_idle_films(run: Run, history: ChangeHistory, period: Period) -> DataFrame:
    """Write idle film alerts. Each rental suppresses its film's alerts for an interval; the gaps are idle days."""
    recent_rentals = _to_visibility_intervals(
        ALERTS_JOB,
        history.rentals.filter(since("rented_at", period.start, IDLE_MONTHS)),
    )
    recent_rentals = recent_rentals.withColumn(
        "until", F.least("until", expiry_date("rented_at", IDLE_MONTHS))
    )
    max_until = F.max("until").alias("until")
    copy_intervals = (
        clip_intervals(recent_rentals, period.start, period.last)
        .groupBy("inventory_id", "since")
        .agg(max_until)
    )
    # At most one interval per film and start date, plus an empty sentinel after the period to close the last gap.
    sentinel_date = F.lit(period.last + timedelta(1))
    film_intervals = union_by_name(
        skew_aware_join(copy_intervals, run.read(tables.INVENTORY), "inventory_id")
        .groupBy("film_id", "since")
        .agg(max_until),
        run.read(tables.FILMS).select("film_id", sentinel_date.alias("since")),
    )
    preceding_window = (
        Window.partitionBy("film_id")
        .orderBy("since")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps = film_intervals.select(
        "film_id", F.max("until").over(preceding_window), "since"
    ).toDF("film_id", "since", "until")
    gaps = clip_intervals(gaps, period.start, period.last).join(
        run.read(tables.FILMS).select("film_id", "title"), "film_id"
    )
    gaps = materialize(gaps)
    alerts = periodic.build_alert_rows(
        explode_intervals_by_day(gaps, period.start, period.last),
        timestamp_at_hour("day", ALERTS_JOB.hour),
    )
    run.append(tables.FILM_ALERTS, alerts)
    return _summarize_runs(
        ALERTS_JOB,
        _compute_run_totals(ALERTS_JOB, period, gaps.withColumn("n", F.lit(1))),
        F.col("n"),
    )


def _apply_audit_retention(
    run: Run, history: ChangeHistory, period: Period
) -> DataFrame:
    balance_dates = period.days(BALANCES_JOB)
    renters = run.read(tables.RENTERS).select("customer_id", *updates.CONTACT_COLUMNS)
    snapshots = renters.withColumn(
        "day", F.explode(F.lit(balance_dates).cast("array<date>"))
    )
    snapshots = _apply_updates_as_of(
        snapshots,
        history.renter_updates,
        "customer_id",
        updates.CONTACT_COLUMNS,
        balance_dates,
    )
    entries = union_by_name(
        updates.build_audit_entries(history.renter_updates),
        periodic.build_balance_audit(
            snapshots, timestamp_at_hour("day", BALANCES_JOB.hour)
        ),
    )
    purge_dates = period.days(PURGE_JOB)
    is_retained = (
        since("logged_at", purge_dates[-1], AUDIT_MONTHS)
        if purge_dates
        else F.lit(True)
    )
    run.delete_where(tables.RENTER_AUDIT, ~is_retained)
    run.append(tables.RENTER_AUDIT, entries.filter(is_retained))

    new_entries = entries.withColumn(
        "since", first_run_after("logged_at", PURGE_JOB.hour)
    )
    intervals = union_by_name(run.read(tables.RENTER_AUDIT), new_entries).withColumn(
        "until", expiry_date("logged_at", AUDIT_MONTHS)
    )
    return _summarize_runs(
        PURGE_JOB,
        _compute_run_totals(PURGE_JOB, period, intervals.withColumn("n", F.lit(1))),
        F.col("n"),
    )


def _refresh_category_counts(
    run: Run, history: ChangeHistory, period: Period
) -> DataFrame:
    rentals = _to_visibility_intervals(COUNTS_JOB, history.rentals)
    film_categories = run.read(tables.FILM_CATEGORIES)
    if run_dates := period.days(COUNTS_JOB):
        run.replace(
            tables.CATEGORIES,
            films.rentals_per_category(
                run, explode_intervals_on_days(rentals, run_dates[-1:])
            ),
        )
    inventory = facts.join_inventory_to_films(
        run, film_categories.groupBy("film_id").agg(F.count("*").alias("n"))
    )
    totals = _compute_run_totals(
        COUNTS_JOB,
        period,
        facts.join_rentals_to_inventory(rentals, inventory, "since", "until"),
    )
    return _summarize_runs(
        COUNTS_JOB,
        totals,
        F.lit(film_categories.select("category_id").distinct().count()),
        F.col("n"),
    )


def _to_visibility_intervals(job: Job, rentals: DataFrame) -> DataFrame:
    """Add the date interval during which each rental exists at the job's run hour."""
    return rentals.withColumns(
        {
            "since": first_run_after("born", job.hour),
            "until": first_run_after("gone", job.hour),
        }
    )


def _apply_updates_as_of(
    df: DataFrame,
    calls: DataFrame,
    key: str,
    columns: Sequence[str],
    run_dates: list[date],
) -> DataFrame:
    """Overwrite ``columns`` with the values of the latest call, if any, before the balance run on each row's ``day``."""
    visibility_bounds = {
        "since": first_run_after("changed_at", BALANCES_JOB.hour),
        "until": F.lit(None).cast("date"),
    }
    latest_updates = (
        explode_intervals_on_days(calls.withColumns(visibility_bounds), run_dates)
        .groupBy(key, "day")
        .agg(F.max_by(F.struct(*columns), call_order_key()))
    )
    joined = skew_aware_join(
        df, latest_updates.toDF(key, "day", "_new"), [key, "day"], "left"
    )
    return joined.withColumns(
        {name: F.coalesce("_new", F.struct(*columns))[name] for name in columns}
    )


def _join_to_run_days(job: Job, period: Period, totals: DataFrame) -> DataFrame:
    dates = date_range(totals.sparkSession, period.start, period.last)
    return dates.filter(F.col("day").isin(period.days(job))).join(totals, "day", "left")


def _compute_run_totals(job: Job, period: Period, intervals: DataFrame) -> DataFrame:
    totals = daily_totals(intervals, period.start, period.last, "n").fillna(0)
    return totals.filter(F.col("day").isin(period.days(job))) if job.months else totals


def _summarize_runs(
    job: Job, runs: DataFrame, n_rows: Column, total: Column | None = None
) -> DataFrame:
    columns = (
        F.lit(job.name),
        timestamp_at_hour("day", job.hour),
        n_rows.cast("bigint"),
        F.lit(total).cast(TOTAL_TYPE),
    )
    return runs.select(*columns).toDF(*tables.SCHEDULE_RUNS.schema.names)
