"""Validation rules and side effects shared by the batch, streaming and sync jobs that modify budgets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse import messages
from tallyhouse.budget.tables import BUDGETS
from tallyhouse.functions import column
from tallyhouse.functions.money import TOTAL_TYPE, from_cents, to_cents


def name_error() -> Column:
    """Return the validation error for a budget name, or null if it is valid."""
    return F.when(
        F.length("budget_name") > BUDGETS.max_lengths["budget_name"],
        messages.NAME_TOO_LONG,
    )


def insert_error() -> Column:
    """Return the validation error for a new budget, or null if it is valid. Zero and null amounts are allowed."""
    return F.coalesce(
        name_error(), F.when(F.col("amount") < 0, messages.NEGATIVE_BUDGET)
    )


def income_update_error() -> Column:
    """Return the validation error for an income update, or null if it is valid."""
    return F.when(F.col("amount") < 0, messages.NEGATIVE_INCOME)


def build_log_entries(changes: DataFrame, logged_at: Column | str) -> DataFrame:
    """Build one budget log entry for each row of ``changes``."""
    return changes.select(
        "budget_id",
        F.lit(messages.BUDGET_UPDATED).alias("action"),
        column(logged_at).alias("logged_at"),
    )


def aggregate_charges(expenses: DataFrame) -> DataFrame:
    """Compute ``n_expenses`` and the total ``charge`` per budget. The charge is null if any amount is null."""
    has_no_null_amounts = F.count("amount") == F.count("*")
    return expenses.groupBy("budget_id").agg(
        F.when(has_no_null_amounts, from_cents(F.sum(to_cents("amount")))).alias(
            "charge"
        ),
        F.count("*").alias("n_expenses"),
    )


def subtract_expenses(
    budgets: DataFrame, expenses: DataFrame, how: str = "inner"
) -> DataFrame:
    """Subtract ``expenses`` from their budgets. Return the matched budgets, or all budgets with ``how="left"``.

    ``amount`` is cast to a wider type because the remaining balance may be a large negative number.
    """
    balance = F.when(F.col("n_expenses").isNull(), F.col("amount")).otherwise(
        F.col("amount") - F.col("charge")
    )
    budgets_with_charges = budgets.join(aggregate_charges(expenses), "budget_id", how)
    return budgets_with_charges.withColumn("amount", balance.cast(TOTAL_TYPE)).select(
        budgets.columns
    )
