"""Check the output tables of the budget jobs against the sequential reference model."""

from pathlib import Path

import pytest

from tallyhouse.budget import calls as jobs
from tallyhouse.budget import queries
from tallyhouse.budget.incomes import apply_income_calls
from tallyhouse.budget.tables import BUDGET_LOG, BUDGETS, EXPENSES, INCOMES
from tallyhouse.sources.feed import CALL_QUARANTINE, CHANGE_FEED, RejectedCall
from tallyhouse.sources.warehouse import Warehouse
from tests.one_by_one import (
    BudgetReferenceModel,
    deduplicate_and_sort_calls,
    overlapping_batches,
)
from tests.support import (
    to_multiset,
    calls,
    list_file_mtimes,
    make_dataframe,
    money,
    stopped,
    write_tables,
)

CHANGE_TYPES_BY_JOB = {
    jobs.insert_budgets: ["budget_insert"],
    jobs.update_budgets: ["budget_update"],
    jobs.delete_budgets: ["budget_delete"],
    jobs.post_expenses: ["expense_insert"],
    jobs.replay_calls: [
        "budget_insert",
        "budget_update",
        "budget_delete",
        "expense_insert",
    ],
}


@pytest.mark.parametrize("job", CHANGE_TYPES_BY_JOB)
def test_calls_apply_exactly_once_despite_overlapping_batches_and_crash(
    spark, tmp_path, awkward_dir, awkward_rows, job
):
    first_batch_df, full_feed_df = (
        make_dataframe(spark, CHANGE_FEED, rows)
        for rows in overlapping_batches(awkward_rows[CHANGE_FEED])
    )
    with stopped(after=True):
        job(Warehouse(spark, tmp_path, awkward_dir), first_batch_df)
    warehouse = Warehouse(spark, tmp_path, awkward_dir)
    job(warehouse, full_feed_df)

    model = BudgetReferenceModel(awkward_rows[BUDGETS], awkward_rows[EXPENSES])
    max_existing_id = max(model.budgets)
    model.apply(
        deduplicate_and_sort_calls(awkward_rows[CHANGE_FEED], *CHANGE_TYPES_BY_JOB[job])
    )
    budgets = warehouse.read(BUDGETS).toArrow().to_pylist()
    new_budgets = [
        budget for budget in budgets if budget["budget_id"] > max_existing_id
    ]
    assert len({budget["budget_id"] for budget in budgets}) == len(budgets)
    assert to_multiset(budgets) - to_multiset(new_budgets) == to_multiset(
        model.budgets.values()
    )
    assert to_multiset(new_budgets, *BUDGETS.schema.names[1:]) == to_multiset(
        model.inserted, *BUDGETS.schema.names[1:]
    )
    assert to_multiset(warehouse.read(EXPENSES)) == to_multiset(
        model.expenses, *EXPENSES.schema.names
    )
    assert to_multiset(warehouse.read(BUDGET_LOG)) == to_multiset(model.log)
    assert to_multiset(
        warehouse.read(CALL_QUARANTINE).filter("error IS NOT NULL"), "change_id"
    ) == to_multiset(model.rejected)


@pytest.mark.parametrize(
    "job",
    [jobs.insert_budgets, jobs.update_budgets, jobs.delete_budgets, apply_income_calls],
)
def test_strict_mode_writes_nothing_if_a_call_is_rejected(
    spark, tmp_path, awkward_dir, awkward_rows, job
):
    with pytest.raises(RejectedCall):
        job(
            Warehouse(spark, tmp_path, awkward_dir),
            make_dataframe(spark, CHANGE_FEED, awkward_rows[CHANGE_FEED]),
            strict=True,
        )
    assert not list(Path(tmp_path).iterdir())


def test_deleted_budget_id_is_not_reused(spark, tmp_path):
    data_dir = write_tables(tmp_path, {BUDGETS: [{"budget_id": 9}], EXPENSES: []})
    warehouse = Warehouse(spark, tmp_path / "out", data_dir)
    jobs.delete_budgets(
        warehouse,
        make_dataframe(spark, CHANGE_FEED, calls(("budget_delete", {"budget_id": 9}))),
        strict=True,
    )
    second_batch = calls(
        ("budget_insert", {}), ("budget_get", {"budget_id": 2**63 - 1}), first_id=2
    )
    jobs.insert_budgets(
        warehouse, make_dataframe(spark, CHANGE_FEED, second_batch), strict=True
    )
    assert to_multiset(warehouse.read(BUDGETS)) == to_multiset(
        [(10, None, None, None, None)]
    )


def test_incomes_persist_across_batches(spark, tmp_path):
    requests = [
        ("income_update", 1, "5"),
        ("income_insert", 1, "-1"),
        ("income_insert", 2, "2"),
        ("income_insert", 1, "7"),
        ("income_update", 1, "-0.01"),
        ("income_update", 2, None),
        ("income_update", 3, "-4"),
        ("income_insert", None, "1"),
    ]
    feed = calls(
        *(
            (kind, {"income_id": key, "amount": money(amount)})
            for kind, key, amount in requests
        )
    )
    warehouse = Warehouse(spark, tmp_path)
    apply_income_calls(warehouse, make_dataframe(spark, CHANGE_FEED, feed[:3]))
    apply_income_calls(warehouse, make_dataframe(spark, CHANGE_FEED, feed))
    assert to_multiset(warehouse.read(INCOMES)) == to_multiset(
        [(1, money("-1")), (2, None)]
    )
    assert to_multiset(
        warehouse.read(CALL_QUARANTINE), "change_id", "error"
    ) == to_multiset([(5, "El monto del ingreso no puede ser negativo")])


def test_new_budgets_skip_ids_referenced_by_orphan_calls(spark, tmp_path):
    data_dir = write_tables(tmp_path, {BUDGETS: [{"budget_id": 2**62}], EXPENSES: []})
    orphan_calls = [
        ("expense_insert", {"budget_id": 2**62 + offset}) for offset in (1, 3, 4)
    ]
    warehouse = Warehouse(spark, tmp_path / "out", data_dir)
    jobs.insert_budgets(
        warehouse,
        make_dataframe(
            spark, CHANGE_FEED, calls(*[("budget_insert", {})] * 2, *orphan_calls)
        ),
    )
    assert sorted(
        key - 2**62 for (key,) in to_multiset(warehouse.read(BUDGETS), "budget_id")
    ) == [0, 5, 6]


def test_rerun_without_new_calls_writes_nothing(spark, tmp_path, awkward_dir):
    queries.expense_posting(spark, awkward_dir, str(tmp_path))
    mtimes_before = list_file_mtimes(tmp_path)
    queries.expense_posting(spark, awkward_dir, str(tmp_path))
    assert list_file_mtimes(tmp_path) == mtimes_before
