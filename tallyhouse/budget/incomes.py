"""Apply change feed calls to the income table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.budget import rules
from tallyhouse.budget.tables import INCOMES
from tallyhouse.operators.sizes import prune_by_key_ranges
from tallyhouse.operators.skew import skew_aware_join
from tallyhouse.sources.feed import (
    has_outcome,
    is_type,
    call_order_key,
    new_calls,
    record_outcomes,
)
from tallyhouse.sources.scratch import short_lived_scratch
from tallyhouse.sources.warehouse import Warehouse


@short_lived_scratch()
def apply_income_calls(
    warehouse: Warehouse, feed: DataFrame, strict: bool = False
) -> None:
    """Insert incomes and update their amounts, rejecting updates to a negative amount.

    The first insert for an ID is applied without validation. Duplicate inserts and updates before it exists are no-ops.
    """
    run = warehouse.begin()
    calls = new_calls(run, feed, "income_insert", "income_update")
    outcomes = record_outcomes(
        run,
        _validate_income_calls(
            calls, prune_by_key_ranges(run.read(INCOMES), calls, "income_id")
        ),
        strict,
    )
    applied = outcomes.filter(has_outcome("inserted", "updated"))
    run.merge(
        INCOMES,
        applied.groupBy("income_id").agg(
            F.max_by("amount", call_order_key()).alias("amount")
        ),
    )
    run.publish()


def _validate_income_calls(calls: DataFrame, incomes: DataFrame) -> DataFrame:
    inserts = calls.filter(is_type("income_insert")).select(
        "income_id", call_order_key().alias("_created_at")
    )
    creation_info = (
        inserts.unionByName(
            incomes.select("income_id", F.lit(True).alias("_stored")),
            allowMissingColumns=True,
        )
        .groupBy("income_id")
        .agg(
            F.min("_created_at").alias("_created_at"),
            (F.count("_stored") > 0).alias("_stored"),
        )
    )
    is_first_insert = ~F.col("_stored") & (call_order_key() == F.col("_created_at"))
    income_exists = F.col("_stored") | (call_order_key() > F.col("_created_at"))
    outcome = (
        F.when(
            is_type("income_insert"),
            F.when(is_first_insert, "inserted").otherwise("ignored"),
        )
        .when(
            income_exists,
            F.when(rules.income_update_error().isNull(), "updated").otherwise(
                "rejected"
            ),
        )
        .otherwise("not_found")
    )
    outcomes = skew_aware_join(calls, creation_info, "income_id", "left").select(
        *calls.columns, outcome.alias("outcome")
    )
    return outcomes.withColumn(
        "error", F.when(has_outcome("rejected"), rules.income_update_error())
    )
