"""Sync budgets and expenses with a full extract from an external system."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse import messages
from tallyhouse.budget import rules
from tallyhouse.budget.tables import (
    BUDGET_LOG,
    BUDGETS,
    DELETED_BUDGETS,
    EXPENSES,
    EXTERNAL_BUDGETS,
    EXTERNAL_EXPENSES,
    SYNC_ACTIONS,
    SYNC_QUARANTINE,
)
from tallyhouse.functions.dates import timestamp_literal
from tallyhouse.functions.money import TOTAL_TYPE
from tallyhouse.operators.changes import missing_rows
from tallyhouse.operators.grouping import select_distinct_ids, union_by_name
from tallyhouse.operators.skew import skew_aware_join
from tallyhouse.sources.scratch import materialize, short_lived_scratch
from tallyhouse.sources.tables import Tables
from tallyhouse.sources.warehouse import Warehouse

_VALUE_COLUMNS = ("budget_name", "amount", "budget_date")


@short_lived_scratch()
def sync_budgets(warehouse: Warehouse, outside: Tables, run_at: datetime) -> None:
    """Post expenses found only in ``outside``, then sync budgets to match it, and record each action. Runs daily.

    Posted expenses are deducted from their budgets and logged, so a budget that differs only by those needs no update.
    The usual validation rules apply: new budgets cannot be negative, names must fit the length limit, and budgets
    with expenses cannot be deleted. Rejected actions are quarantined without blocking the rest. A budget keeps its
    status, and is not updated if the extract has conflicting rows for it. Expenses are never deleted, and only the
    differences are written.
    """
    run = warehouse.begin("sync_budgets", run_at)
    if run.done:
        return
    expenses = run.read(EXPENSES).select(EXPENSES.schema.names)
    synced_at = timestamp_literal(run_at)
    new_expenses = materialize(
        missing_rows(outside.read(EXTERNAL_EXPENSES).select(expenses.columns), expenses)
    )
    budgets = rules.subtract_expenses(run.read(BUDGETS), new_expenses, "left")
    changes = materialize(
        _compute_changes(
            budgets, outside.read(EXTERNAL_BUDGETS), expenses, new_expenses
        )
    )

    def is_accepted(*actions: str) -> Column:
        return F.col("error").isNull() & F.col("action").isin(*actions)

    is_charged = F.expr("was_stored AND n_posted > 0")
    deleted = changes.filter(is_accepted("delete")).select(budgets.columns)
    run.merge(
        BUDGETS,
        changes.filter(is_accepted("insert", "update") | is_charged).select(
            budgets.columns
        ),
        deleted,
    )
    run.append(DELETED_BUDGETS, deleted)
    run.append(EXPENSES, new_expenses)
    deductions = skew_aware_join(
        new_expenses,
        changes.filter(is_charged).select("budget_id"),
        "budget_id",
        "left_semi",
    )
    run.append(
        BUDGET_LOG,
        rules.build_log_entries(
            union_by_name(deductions, changes.filter(is_accepted("update"))), synced_at
        ),
    )
    sync_actions = changes.withColumn("synced_at", synced_at)
    run.append(SYNC_ACTIONS, sync_actions.select(SYNC_ACTIONS.schema.names))
    rejected = sync_actions.filter(F.col("error").isNotNull())
    run.append(
        SYNC_QUARANTINE,
        rejected.select("synced_at", "budget_id", "action", "theirs.*", "error"),
    )
    run.publish()


def build_sync_report(db: Tables, run_at: datetime) -> DataFrame:
    """Return all stored budgets and any other IDs processed by the sync at ``run_at``, with the action for each."""
    actions = db.read(SYNC_ACTIONS).filter(
        F.col("synced_at") == timestamp_literal(run_at)
    )
    budgets = (
        db.read(BUDGETS)
        .select("budget_id", *_VALUE_COLUMNS)
        .withColumn("amount", F.col("amount").cast(TOTAL_TYPE))
    )
    aggregations = (
        F.min(name).alias(name) for name in ("action", "error", *_VALUE_COLUMNS)
    )
    report = (
        union_by_name(budgets, actions)
        .groupBy("budget_id")
        .agg(*aggregations, F.sum("n_posted").alias("n_posted"))
    )
    return report.fillna({"action": "none", "n_posted": 0})


def _compute_changes(
    budgets: DataFrame, extract: DataFrame, expenses: DataFrame, new_expenses: DataFrame
) -> DataFrame:
    """Return the resulting budget, ``action``, ``n_posted`` and ``error`` for each ID with a change or new expenses."""
    record = F.struct(
        *(
            F.col(name).cast(budgets.schema[name].dataType).alias(name)
            for name in _VALUE_COLUMNS
        )
    )
    external_budgets = extract.groupBy("budget_id").agg(
        F.min(record).alias("theirs"), F.max(record).alias("rival")
    )
    ids_with_expenses = select_distinct_ids(
        expenses.union(new_expenses), "budget_id"
    ).withColumn("has_expenses", F.lit(True))
    joined = (
        budgets.withColumn("ours", record)
        .join(ids_with_expenses, "budget_id", "left")
        .join(external_budgets, "budget_id", "full")
        .join(
            new_expenses.groupBy("budget_id").agg(F.count("*").alias("n_posted")),
            "budget_id",
            "full",
        )
        .fillna(0, "n_posted")
    )
    action = (
        F.when(F.expr("ours <=> theirs"), "none")
        .when(F.col("ours").isNull(), "insert")
        .when(F.col("theirs").isNull(), "delete")
        .otherwise("update")
    )
    error = (
        F.when(
            F.expr("theirs IS NOT NULL AND (budget_id IS NULL OR theirs != rival)"),
            messages.BAD_KEY,
        )
        .when(F.col("action") == "insert", rules.insert_error())
        .when(F.col("action") == "update", rules.name_error())
        .when(
            F.expr("action = 'delete' AND has_expenses"), messages.BUDGET_HAS_EXPENSES
        )
    )
    proposed = joined.withColumns(
        {name: F.col("theirs")[name] for name in _VALUE_COLUMNS} | {"action": action}
    )
    validated = proposed.filter("action != 'none' OR n_posted > 0").withColumn(
        "error", error
    )
    final_record = F.coalesce(F.when(F.col("error").isNull(), F.col("theirs")), "ours")
    output_columns = {name: final_record[name] for name in _VALUE_COLUMNS} | {
        "was_stored": F.col("ours").isNotNull()
    }
    return validated.withColumns(output_columns).drop("ours", "rival", "has_expenses")
