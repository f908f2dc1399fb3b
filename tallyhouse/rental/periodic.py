"""Scheduled jobs for the rental chain. A retry with the same run time is a no-op; a later run time runs again."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse import messages
from tallyhouse.functions.dates import add_months, timestamp_literal, month_start, since
from tallyhouse.functions.money import total_or_zero
from tallyhouse.functions.text import format_template
from tallyhouse.operators.calendar import fill_calendar
from tallyhouse.operators.sizes import materialize_for_join, prune_by_key_ranges
from tallyhouse.operators.skew import skew_aware_join
from tallyhouse.rental import customers, facts, films
from tallyhouse.rental.tables import (
    CATEGORIES,
    FILM_ALERTS,
    MONTHLY_REPORTS,
    PAYMENTS,
    RENTALS,
    RENTER_AUDIT,
    RENTERS,
)
from tallyhouse.rental.updates import renter_snapshot
from tallyhouse.sources.scratch import short_lived_scratch
from tallyhouse.sources.warehouse import Warehouse

REPORT_MEASURES = ("n_rentals", "n_lines", "cents")


@short_lived_scratch()
def report_last_month(warehouse: Warehouse, run_at: datetime) -> None:
    """Monthly: upsert the count and revenue of the previous month's rentals, regardless of payment date."""
    run = warehouse.begin("report_last_month", run_at)
    if run.done:
        return
    month = add_months(month_start(run_at), -1)
    payments = run.read(PAYMENTS).select("rental_id", "amount")
    rentals = facts.rentals_of_month(run, month).select("rental_id")
    rentals = materialize_for_join(rentals, for_join_with=payments)
    payments = skew_aware_join(
        prune_by_key_ranges(payments, rentals, "rental_id"),
        rentals,
        "rental_id",
        "left_semi",
    )
    totals = facts.with_payments(rentals, payments).agg(
        *facts.sum_measures(*REPORT_MEASURES)
    )
    run.merge(
        MONTHLY_REPORTS,
        build_report_rows(
            totals.withColumn("month", F.lit(month)), timestamp_literal(run_at)
        ),
    )
    run.publish()


def backfill_monthly_reports(warehouse: Warehouse, run_at: datetime) -> None:
    """Recompute the reports for all past months to cover missed runs and late-arriving payments."""
    run = warehouse.begin()
    rentals = run.read(RENTALS).filter(
        F.col("rented_at") < timestamp_literal(month_start(run_at))
    )
    totals = (
        facts.with_payments(rentals, run.read(PAYMENTS))
        .groupBy(F.trunc("rented_at", "month").alias("month"))
        .agg(*facts.sum_measures(*REPORT_MEASURES))
    )
    monthly_totals = fill_calendar(
        totals, "month", last=add_months(month_start(run_at), -1), step="1 month"
    )
    run.merge(
        MONTHLY_REPORTS, build_report_rows(monthly_totals, timestamp_literal(run_at))
    )
    run.publish()


@short_lived_scratch()
def refresh_balances(warehouse: Warehouse, run_at: datetime) -> None:
    """Monthly: recompute ``balance_due``. Every customer is updated, so each gets an audit entry."""
    run = warehouse.begin("refresh_balances", run_at)
    if run.done:
        return
    run.replace(RENTERS, customers.with_balance_due(run))
    run.append(
        RENTER_AUDIT, build_balance_audit(run.read(RENTERS), timestamp_literal(run_at))
    )
    run.publish()


def alert_idle_films(warehouse: Warehouse, run_at: datetime, months: int = 12) -> None:
    """Daily: record an alert for every film with no rentals in the last ``months``."""
    run = warehouse.begin("alert_idle_films", run_at)
    if run.done:
        return
    run.append(
        FILM_ALERTS,
        build_alert_rows(
            films.idle_films(run, run_at.date(), months), timestamp_literal(run_at)
        ),
    )
    run.publish()


def purge_renter_audit(warehouse: Warehouse, run_at: datetime, months: int = 6) -> None:
    """Half-yearly: delete audit entries logged before midnight ``months`` ago. Undated entries are retained."""
    run = warehouse.begin("purge_renter_audit", run_at)
    if run.done:
        return
    run.delete_where(RENTER_AUDIT, ~since("logged_at", run_at.date(), months))
    run.publish()


def refresh_category_counts(warehouse: Warehouse, run_at: datetime) -> None:
    """Monthly: recompute and overwrite each category's all-time rental count."""
    run = warehouse.begin("refresh_category_counts", run_at)
    if run.done:
        return
    run.replace(CATEGORIES, films.rentals_per_category(run, run.read(RENTALS)))
    run.publish()


def build_balance_audit(renters: DataFrame, run_at: Column) -> DataFrame:
    """Build the audit entries for a balance refresh. Contact data is unchanged, so old and new snapshots match."""
    return renters.select(
        "customer_id",
        run_at.alias("logged_at"),
        F.lit(messages.RENTER_UPDATED).alias("action"),
        renter_snapshot().alias("old_data"),
        renter_snapshot().alias("new_data"),
    )


def build_alert_rows(idle_films: DataFrame, run_at: Column) -> DataFrame:
    """Build one alert row per idle film."""
    return idle_films.select(
        "film_id",
        format_template(messages.FILM_IDLE, "title").alias("message"),
        run_at.alias("alerted_at"),
    )


def build_report_rows(months: DataFrame, run_at: Column) -> DataFrame:
    """Build monthly report rows from a DataFrame with ``month`` and the ``REPORT_MEASURES`` columns."""
    return months.select(
        F.year("month").alias("report_year"),
        F.month("month").alias("report_month"),
        F.zeroifnull("n_rentals").alias("n_rentals"),
        F.zeroifnull("n_lines").alias("n_lines"),
        total_or_zero("cents").alias("revenue"),
        run_at.alias("generated_at"),
    )
