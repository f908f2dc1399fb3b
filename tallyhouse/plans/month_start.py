"""Pipeline of the five rental jobs that run on the first night of each month."""

from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.functions.dates import at_hour
from tallyhouse.plans.steps import Step, run_steps
from tallyhouse.rental import periodic, tables
from tallyhouse.sources.warehouse import Warehouse


def run_month_start(warehouse: Warehouse, run_date: date) -> DataFrame:
    """Run the jobs with logical timestamps an hour apart from midnight, and summarize each output table."""
    steps = [
        Step(
            "monthly_report",
            periodic.report_last_month,
            at_hour(run_date, 0),
            tables.MONTHLY_REPORTS,
            "revenue",
        ),
        Step(
            "balances",
            periodic.refresh_balances,
            at_hour(run_date, 1),
            tables.RENTERS,
            "balance_due",
        ),
        Step(
            "idle_alerts",
            periodic.alert_idle_films,
            at_hour(run_date, 2),
            tables.FILM_ALERTS,
        ),
        Step(
            "audit_purge",
            periodic.purge_renter_audit,
            at_hour(run_date, 3),
            tables.RENTER_AUDIT,
        ),
        Step(
            "category_counts",
            periodic.refresh_category_counts,
            at_hour(run_date, 4),
            tables.CATEGORIES,
            "n_rentals",
        ),
    ]
    return run_steps(warehouse, steps)
