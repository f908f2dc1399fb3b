"""Pipeline that applies every type of mutating call in the change feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.budget import calls as budget_calls
from tallyhouse.budget.incomes import apply_income_calls
from tallyhouse.rental import intake, updates
from tallyhouse.sources.feed import CALL_JOURNAL
from tallyhouse.sources.warehouse import Warehouse

# Calls handled by different jobs are independent, so this is equivalent to applying all calls in feed order.
JOBS = (
    budget_calls.replay_calls,
    apply_income_calls,
    updates.update_renters,
    updates.update_film_rates,
    intake.replay_calls,
)


def run_feed(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Run all jobs on the pending calls and return counts of all processed calls by type and outcome."""
    for job in JOBS:
        job(warehouse, feed)
    return (
        warehouse.read(CALL_JOURNAL)
        .groupBy("change_type", "outcome")
        .agg(F.count("*").alias("n_calls"))
    )
