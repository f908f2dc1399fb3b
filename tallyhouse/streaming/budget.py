"""Streaming jobs for the budget office."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse import messages
from tallyhouse.budget import rules
from tallyhouse.budget.tables import BUDGET_LOG, BUDGETS, EXPENSES
from tallyhouse.functions.money import TOTAL_TYPE
from tallyhouse.operators.grouping import select_distinct_ids
from tallyhouse.operators.sizes import prune_by_key_ranges
from tallyhouse.operators.skew import skew_aware_join, prune_to_batch
from tallyhouse.sources.feed import is_type
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import Table, Tables
from tallyhouse.sources.tracking import ChangeTracker
from tallyhouse.sources.warehouse import Run, Warehouse
from tallyhouse.streaming.sink import start_warehouse_sink

# Contains only budgets with at least one expense. The budgets table retains the original amounts.
BUDGET_REMAINDERS = Table(
    "budget_remainders",
    "budget_id bigint, remaining decimal(20,2), n_expenses bigint",
    key=("budget_id",),
)
ACCEPTED_CALLS = Table(
    "accepted_calls",
    """change_id bigint, changed_at timestamp_ntz, change_type string, budget_id bigint, income_id bigint,
    amount decimal(10,2), budget_name string, budget_date date""",
    key=("change_id",),
    append_only=True,
)
REJECTED_CALLS = Table(
    "rejected_calls",
    f"{ACCEPTED_CALLS.ddl}, error string",
    key=("change_id",),
    append_only=True,
)
BUDGETS_WITH_EXPENSES = Table(
    "budgets_with_expenses", "budget_id bigint", key=("budget_id",)
)


def remaining_amounts(source: Tables) -> DataFrame:
    """Return each budget's remaining amount and expense count, based on the expenses streamed so far."""
    return _join_remainders(source.read(BUDGETS), source.read(BUDGET_REMAINDERS))


def maintain_budget_remainders(
    warehouse: Warehouse, expenses: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Subtract each incoming expense from its budget's remaining amount, and log it."""

    def apply_expenses(run: Run, batch: DataFrame) -> None:
        budgets = prune_to_batch(
            run.read(BUDGETS).select("budget_id", "amount"), batch, "budget_id"
        )
        remainders = prune_to_batch(run.read(BUDGET_REMAINDERS), batch, "budget_id")
        previous_remainders = _join_remainders(budgets, remainders).withColumnRenamed(
            "n_expenses", "n_before"
        )
        updated_remainders = previous_remainders.join(
            rules.aggregate_charges(batch), "budget_id"
        ).select(
            "budget_id",
            (F.col("remaining") - F.col("charge")).cast(TOTAL_TYPE).alias("remaining"),
            (F.col("n_before") + F.col("n_expenses")).alias("n_expenses"),
        )
        run.merge(BUDGET_REMAINDERS, updated_remainders)
        posted_expenses = skew_aware_join(
            batch.select("budget_id", "spent_at"),
            budgets.select("budget_id"),
            "budget_id",
            "left_semi",
        )
        run.append(BUDGET_LOG, rules.build_log_entries(posted_expenses, "spent_at"))

    return start_warehouse_sink(
        warehouse,
        "keep_budget_remainders",
        expenses,
        EXPENSES.schema.names,
        apply_expenses,
        trigger_interval,
    )


def read_validated_calls(source: Tables) -> DataFrame:
    """Read all calls validated so far. Accepted calls have a null ``error``."""
    return source.read(ACCEPTED_CALLS).unionByName(
        source.read(REJECTED_CALLS), allowMissingColumns=True
    )


def validate_calls(
    warehouse: Warehouse, feed: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Route each call that has a validation rule to the accepted or rejected table exactly once, without applying it.

    Deletes are validated against the expenses as of the start of their batch. Expense files are read incrementally.
    """

    def route_calls(run: Run, batch: DataFrame) -> None:
        batch = batch.filter(is_type("budget_insert", "budget_delete", "income_update"))
        processed_ids = prune_by_key_ranges(
            read_validated_calls(run), batch, "change_id"
        ).select("change_id")
        calls = batch.distinct().join(processed_ids, "change_id", "left_anti")
        deletes = batch.filter(is_type("budget_delete"))
        budgets_with_expenses = (
            prune_to_batch(_refresh_budgets_with_expenses(run), deletes, "budget_id")
            .join(
                prune_to_batch(
                    run.read(BUDGETS).select("budget_id"), deletes, "budget_id"
                ),
                "budget_id",
                "left_semi",
            )
            .withColumn("has_expenses", F.lit(True))
        )
        error = (
            F.when(is_type("budget_insert"), rules.insert_error())
            .when(is_type("income_update"), rules.income_update_error())
            .when(F.col("has_expenses"), messages.BUDGET_HAS_EXPENSES)
        )
        validated_calls = skew_aware_join(
            calls, budgets_with_expenses, "budget_id", "left", like=batch
        ).select(*calls.columns, error.alias("error"))
        run.append_split(validated_calls, "error", ACCEPTED_CALLS, REJECTED_CALLS)

    return start_warehouse_sink(
        warehouse,
        "screen_calls",
        feed,
        ACCEPTED_CALLS.schema.names,
        route_calls,
        trigger_interval,
    )


def _refresh_budgets_with_expenses(run: Run) -> DataFrame:
    """Refresh and return the ids of budgets with expenses. Rebuild them if an expense file was modified or removed."""
    new_expenses = ChangeTracker(run, BUDGETS_WITH_EXPENSES.name).added_rows(EXPENSES)
    if new_expenses is None:
        budget_ids = materialize(select_distinct_ids(run.read(EXPENSES), "budget_id"))
        run.replace(BUDGETS_WITH_EXPENSES, budget_ids)
        return budget_ids
    budget_ids = run.read(BUDGETS_WITH_EXPENSES)
    if new_expenses.isEmpty():
        return budget_ids
    charged_ids = materialize(select_distinct_ids(new_expenses, "budget_id"))
    new_ids = materialize(
        charged_ids.join(
            prune_to_batch(budget_ids, charged_ids, "budget_id"),
            "budget_id",
            "left_anti",
        )
    )
    run.append(BUDGETS_WITH_EXPENSES, new_ids)
    return budget_ids.union(new_ids)


def _join_remainders(budgets: DataFrame, remainders: DataFrame) -> DataFrame:
    has_no_expenses = F.col("n_expenses").isNull()
    return budgets.join(remainders, "budget_id", "left").select(
        "budget_id",
        F.when(has_no_expenses, F.col("amount"))
        .otherwise(F.col("remaining"))
        .alias("remaining"),
        F.zeroifnull("n_expenses").alias("n_expenses"),
    )
