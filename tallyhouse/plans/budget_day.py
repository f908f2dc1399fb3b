"""Daily pipeline for the budget office."""

from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.budget import periodic, tables
from tallyhouse.functions.dates import at_hour
from tallyhouse.plans.steps import Step, run_steps
from tallyhouse.sources.warehouse import Warehouse


def run_budget_day(warehouse: Warehouse, run_date: date) -> DataFrame:
    """Run the daily jobs, plus the log purge on Mondays and the monthly summary on the first of the month."""
    steps = [
        Step("daily_summary", periodic.summarize_day, run_date, tables.DAILY_SUMMARIES),
        Step(
            "close_old_budgets",
            periodic.close_old_budgets,
            at_hour(run_date),
            tables.BUDGET_LOG,
        ),
    ]
    if run_date.isoweekday() == 1:
        steps.append(
            Step("log_purge", periodic.purge_budget_log, run_date, tables.BUDGET_LOG)
        )
    if run_date.day == 1:
        steps.append(
            Step(
                "monthly_summary",
                periodic.summarize_month,
                run_date,
                tables.MONTHLY_SUMMARIES,
            )
        )
    return run_steps(warehouse, steps)
