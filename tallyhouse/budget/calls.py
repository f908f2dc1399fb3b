"""Apply change feed calls to budgets and expenses, one call type at a time or all together.

The result is equivalent to applying the calls sequentially. A budget's calls do not need to be sorted, because
three events determine the result: its first delete, its first expense and its last update.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse import messages
from tallyhouse.budget import rules
from tallyhouse.budget.tables import BUDGET_LOG, BUDGETS, DELETED_BUDGETS, EXPENSES
from tallyhouse.functions.dates import timestamp_literal
from tallyhouse.operators.changes import apply_latest_updates
from tallyhouse.operators.grouping import select_distinct_ids
from tallyhouse.operators.ranking import number_rows
from tallyhouse.operators.sizes import prune_by_key_ranges
from tallyhouse.operators.skew import skew_aware_join, filter_by_keys
from tallyhouse.sources.feed import (
    CALL_ORDER,
    has_outcome,
    is_type,
    call_order_key,
    new_calls,
    record_outcomes,
)
from tallyhouse.sources.scratch import materialize, short_lived_scratch
from tallyhouse.sources.tables import Tables
from tallyhouse.sources.warehouse import Run, Warehouse

_UPDATED_COLUMNS = ("budget_name", "amount")


@short_lived_scratch()
def insert_budgets(warehouse: Warehouse, feed: DataFrame, strict: bool = False) -> None:
    """Append new budgets with generated IDs, rejecting negative amounts and names that are too long."""
    run = warehouse.begin()
    run.append(
        BUDGETS,
        _get_new_budgets(
            record_outcomes(run, _validate_inserts(run, feed, feed), strict)
        ),
    )
    run.publish()


@short_lived_scratch()
def update_budgets(warehouse: Warehouse, feed: DataFrame, strict: bool = False) -> None:
    """Update budget names and amounts, and log every applied call."""
    run = warehouse.begin()
    updates = record_outcomes(
        run, _validate_changes(run, feed, "budget_update"), strict
    ).filter(has_outcome("updated"))
    run.merge(
        BUDGETS,
        apply_latest_updates(
            run.read(BUDGETS), updates, "budget_id", CALL_ORDER, _UPDATED_COLUMNS
        ),
    )
    run.append(BUDGET_LOG, rules.build_log_entries(updates, "changed_at"))
    run.publish()


@short_lived_scratch()
def delete_budgets(warehouse: Warehouse, feed: DataFrame, strict: bool = False) -> None:
    """Move budgets to ``DELETED_BUDGETS``, refusing to delete budgets that have expenses."""
    run = warehouse.begin()
    deletes = record_outcomes(
        run, _validate_changes(run, feed, "budget_delete"), strict
    ).filter(has_outcome("deleted"))
    run.merge(BUDGETS, deletes=deletes)
    run.append(
        DELETED_BUDGETS, run.read(BUDGETS).join(deletes, "budget_id", "left_semi")
    )
    run.publish()


@short_lived_scratch()
def post_expenses(warehouse: Warehouse, feed: DataFrame) -> None:
    """Append new expenses, deduct each from its budget if that budget exists, and log every deduction."""
    run = warehouse.begin()
    outcomes = record_outcomes(run, _validate_changes(run, feed, "expense_insert"))
    posted = outcomes.filter(has_outcome("posted"))
    run.append(EXPENSES, _get_new_expenses(outcomes))
    run.merge(BUDGETS, rules.subtract_expenses(run.read(BUDGETS), posted))
    run.append(BUDGET_LOG, rules.build_log_entries(posted, "changed_at"))
    run.publish()


@short_lived_scratch()
def replay_calls(warehouse: Warehouse, feed: DataFrame, strict: bool = False) -> None:
    """Apply inserts, updates, expenses and deletes together. Calls cannot target budgets inserted in the same batch."""
    run = warehouse.begin()
    outcomes = validate_and_record_calls(run, feed, strict)
    run.merge(BUDGETS, *apply_calls(run, outcomes))
    run.append(BUDGET_LOG, build_call_log_entries(outcomes))
    run.publish()


def validate_and_record_calls(
    run: Run, feed: DataFrame, strict: bool = False, before: date | None = None
) -> DataFrame:
    """Validate and journal new calls of all four types. ``before`` is an optional, exclusive cutoff date."""
    due_calls = (
        feed
        if before is None
        else feed.filter(F.col("changed_at") < timestamp_literal(before))
    )
    changes = _validate_changes(
        run, due_calls, "budget_update", "expense_insert", "budget_delete"
    )
    return record_outcomes(
        run,
        changes.unionByName(
            _validate_inserts(run, due_calls, feed), allowMissingColumns=True
        ),
        strict,
    )


def apply_calls(run: Run, outcomes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Append new expenses and archive deleted budgets. Return the budgets to upsert and the budgets to delete."""
    affected = materialize(_compute_budget_states(run.read(BUDGETS), outcomes))
    updated = affected.filter("NOT deleted").drop("deleted")
    deleted = affected.filter("deleted").drop("deleted")
    run.append(DELETED_BUDGETS, deleted)
    run.append(EXPENSES, _get_new_expenses(outcomes))
    return (
        updated.unionByName(_get_new_budgets(outcomes), allowMissingColumns=True),
        deleted,
    )


def build_call_log_entries(outcomes: DataFrame) -> DataFrame:
    """Build a log entry for each applied update and posted expense."""
    return rules.build_log_entries(
        outcomes.filter(has_outcome("updated", "posted")), "changed_at"
    )


def _validate_inserts(db: Tables, due_calls: DataFrame, feed: DataFrame) -> DataFrame:
    """Return new inserts in ``due_calls`` with their outcomes. Accepted inserts get consecutive IDs in call order."""
    calls = new_calls(db, due_calls, "budget_insert").withColumn(
        "error", rules.insert_error()
    )
    is_accepted = F.col("error").isNull()
    outcome_columns = {
        "budget_id": F.when(
            is_accepted,
            F.col("place") + _find_id_offset(db, feed, max(calls.count(), 1)),
        ),
        "outcome": F.when(is_accepted, "inserted").otherwise("rejected"),
    }
    return (
        number_rows(calls, [~is_accepted, *CALL_ORDER])
        .withColumns(outcome_columns)
        .drop("place")
    )


def _find_id_offset(db: Tables, feed: DataFrame, n_ids: int) -> int:
    """Find an offset followed by ``n_ids`` free IDs that exceed every ID ever used and that no call references.

    A new budget must not inherit the expense of an unmatched call. IDs above the highest used ID are split into
    blocks of ``n_ids``, and the first unreferenced block is chosen.
    """
    used_ids = (
        db.read(BUDGETS)
        .select("budget_id")
        .union(db.read(DELETED_BUDGETS).select("budget_id"))
    )
    max_id = max(used_ids.agg(F.max("budget_id")).first()[0] or 0, 0)
    referenced_blocks = feed.filter(F.col("budget_id") > max_id).selectExpr(
        f"(budget_id - {max_id} - 1) div {n_ids} AS block"
    )
    free_blocks = (
        referenced_blocks.selectExpr("block + 1 AS block")
        .union(feed.sparkSession.range(1))
        .subtract(referenced_blocks.distinct())
    )
    return max_id + n_ids * free_blocks.agg(F.min("block")).first()[0]


def _validate_changes(db: Tables, feed: DataFrame, *change_types: str) -> DataFrame:
    """Validate new calls of the given types against existing budgets, adding ``outcome`` and ``error`` columns."""
    calls = new_calls(db, feed, *change_types)
    budgets = prune_by_key_ranges(db.read(BUDGETS), calls, "budget_id").select(
        "budget_id", F.lit(True).alias("_exists")
    )
    if "budget_delete" in change_types:
        budgets = budgets.join(
            _get_deletion_times(calls, db.read(EXPENSES)), "budget_id", "left"
        )
        deleted_at = F.col("_deleted_at")
    else:
        deleted_at = F.lit(None)
    name_error = rules.name_error() if "budget_update" in change_types else F.lit(None)
    outcome = (
        F.when(is_type("budget_update") & name_error.isNotNull(), "rejected")
        .when(F.col("_exists").isNull() | (call_order_key() > deleted_at), "not_found")
        .when(call_order_key() == deleted_at, "deleted")
        .when(is_type("budget_delete"), "refused")
        .when(is_type("budget_update"), "updated")
        .otherwise("posted")
    )
    error = F.when(has_outcome("rejected"), name_error).when(
        has_outcome("refused"), messages.BUDGET_HAS_EXPENSES
    )
    joined = skew_aware_join(calls, budgets, "budget_id", "left")
    return joined.select(*calls.columns, outcome.alias("outcome")).withColumn(
        "error", error
    )


def _get_deletion_times(calls: DataFrame, expenses: DataFrame) -> DataFrame:
    """Return each budget's deletion time. Only its first delete can succeed, because expenses are never removed."""
    first_call_times = calls.groupBy("budget_id").agg(
        _first_call_time("budget_delete").alias("_deleted_at"),
        _first_call_time("expense_insert").alias("_spent_at"),
    )
    delete_precedes_expenses = F.col("_deleted_at") == F.least(
        "_deleted_at", "_spent_at"
    )
    ids_with_expenses = filter_by_keys(
        expenses.select("budget_id"),
        select_distinct_ids(calls.filter(is_type("budget_delete")), "budget_id"),
    )
    return (
        first_call_times.filter(delete_precedes_expenses)
        .join(ids_with_expenses.distinct(), "budget_id", "left_anti")
        .drop("_spent_at")
    )


def _first_call_time(change_type: str) -> Column:
    return F.min(F.when(is_type(change_type), call_order_key()))


def _compute_budget_states(budgets: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Apply each affected budget's latest update, subtract subsequent expenses, and add a ``deleted`` flag."""
    updates = outcomes.filter(has_outcome("updated"))
    posted = outcomes.filter(has_outcome("posted"))
    last_updates = updates.groupBy("budget_id").agg(
        F.max(call_order_key()).alias("_updated_at")
    )
    posted = skew_aware_join(
        posted.select("budget_id", "amount", *CALL_ORDER),
        last_updates,
        "budget_id",
        "left",
    )
    expenses_after_update = posted.filter(
        F.col("_updated_at").isNull() | (call_order_key() > F.col("_updated_at"))
    )

    applied_by_budget = outcomes.filter(
        has_outcome("updated", "posted", "deleted")
    ).groupBy("budget_id")
    affected = budgets.join(
        applied_by_budget.agg(F.bool_or(has_outcome("deleted")).alias("deleted")),
        "budget_id",
    )
    updated = apply_latest_updates(
        affected, updates, "budget_id", CALL_ORDER, _UPDATED_COLUMNS, how="left"
    )
    return rules.subtract_expenses(updated, expenses_after_update, how="left")


def _get_new_budgets(outcomes: DataFrame) -> DataFrame:
    return outcomes.filter(has_outcome("inserted")).select(
        "budget_id", "budget_name", "amount", "budget_date"
    )


def _get_new_expenses(outcomes: DataFrame) -> DataFrame:
    """Return an expense row for every expense call, whether or not its budget exists."""
    calls = outcomes.filter(is_type("expense_insert"))
    return calls.select("budget_id", "amount", F.col("changed_at").alias("spent_at"))
