"""Reports on budgets and their remaining balances."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.budget.tables import BUDGETS, EXPENSES
from tallyhouse.functions.money import (
    TOTAL_TYPE,
    exact_ratio,
    format_currency,
    from_cents,
    to_cents,
    total_or_zero,
)
from tallyhouse.operators.grouping import select_distinct_ids
from tallyhouse.operators.history import running_total
from tallyhouse.operators.skew import skew_aware_join
from tallyhouse.sources.tables import Tables


def budget_listing(db: Tables) -> DataFrame:
    """Return all budgets with the currency-formatted amount and the budget year."""
    derived_columns = {
        "amount_text": format_currency("amount"),
        "budget_year": F.year("budget_date"),
    }
    return db.read(BUDGETS).withColumns(derived_columns)


def budget_lookup(db: Tables, requests: DataFrame) -> DataFrame:
    """Join requests to budgets on ``budget_id``, dropping requests with an unknown ID."""
    budgets = db.read(BUDGETS)
    return skew_aware_join(requests, budgets, "budget_id").select(
        *requests.columns, *budgets.drop("budget_id").columns
    )


def budget_balances(db: Tables, requests: DataFrame | None = None) -> DataFrame:
    """Return the total expenses, remaining balance and percentage spent for each budget.

    Stored amounts are treated as the original allocations. Posting expenses also reduces the stored amount, so in
    a warehouse where expenses are posted, that amount is already the balance. Pass ``requests`` to select specific
    ``budget_id`` values instead of all budgets; unknown IDs get a null balance and percentage.
    """
    budgets = db.read(BUDGETS).select("budget_id", "amount")
    if requests is not None:
        budgets = select_distinct_ids(requests, "budget_id").join(
            budgets, "budget_id", "left"
        )
    totals = (
        db.read(EXPENSES)
        .groupBy("budget_id")
        .agg(F.sum(to_cents("amount")).alias("cents"))
    )
    amount = F.col("amount")
    spent = total_or_zero("cents")
    percentage = F.when(amount == 0, 0).otherwise(
        exact_ratio(spent * 100, amount, 20, 2)
    )
    return budgets.join(totals, "budget_id", "left").select(
        "budget_id",
        spent.alias("spent"),
        (amount - spent).cast(TOTAL_TYPE).alias("balance"),
        percentage.alias("pct_spent"),
    )


def budget_overruns(db: Tables) -> DataFrame:
    """Return budgets whose running balance went negative, with first overrun time and balance, and final balance.

    Expenses with the same timestamp are summed, and those with a null amount or timestamp are ignored.
    """
    expenses = db.read(EXPENSES).dropna(subset=["budget_id", "amount", "spent_at"])
    budgets = db.read(BUDGETS).dropna(subset=["amount"])
    # The opening balance is each budget's first transaction: its timestamp is null, and nulls sort first.
    opening_balances = budgets.select("budget_id", to_cents("amount").alias("cents"))
    debits = expenses.groupBy("budget_id", "spent_at").agg(
        (-F.sum(to_cents("amount"))).alias("cents")
    )
    transactions = debits.unionByName(opening_balances, allowMissingColumns=True)
    balances = running_total(
        transactions,
        "budget_id",
        ["spent_at"],
        F.col("cents"),
        "balance",
        like=expenses,
    )

    overrun_at = F.when(F.col("balance") < 0, F.col("spent_at"))
    overruns = balances.groupBy("budget_id").agg(
        F.min(overrun_at).alias("overrun_at"),
        from_cents(F.min_by("balance", overrun_at)).alias("balance_then"),
        from_cents(F.sum("cents")).alias("balance_final"),
    )
    return overruns.filter(F.col("overrun_at").isNotNull()).join(
        budgets, "budget_id", "left_semi"
    )
