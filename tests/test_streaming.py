"""Test that streaming results match batch results regardless of arrival order, micro-batch boundaries and restarts."""

import os
import random
from datetime import date
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse.budget.queries import expense_posting
from tallyhouse.budget.tables import BUDGET_LOG, BUDGETS, EXPENSES
from tallyhouse.rental.tables import PAYMENTS, RENTALS, RENTERS, STAFF_COUNTERS
from tallyhouse.sources.feed import CHANGE_FEED
from tallyhouse.sources.tables import FolderSource
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import budget, queries, rental
from tests.event_log import logged_work
from tests.support import assert_matches_sql, to_multiset, calls, to_arrow, write_tables

STREAM_INPUTS = {
    queries.stream_staff_rental_counts: [RENTALS],
    queries.stream_store_day_revenue: [PAYMENTS],
    queries.stream_unpaid_rentals: [RENTALS, PAYMENTS],
    queries.stream_renter_updates: [CHANGE_FEED],
    queries.stream_budget_remaining: [EXPENSES],
    queries.stream_call_guards: [CHANGE_FEED],
    queries.stream_rental_guard: [CHANGE_FEED],
}


def test_only_unmatched_payments_are_kept_in_state(spark, tmp_path):
    def process_batch(rental_ids, paid_rental_ids):
        rows = {
            RENTALS: [{"rental_id": key} for key in rental_ids],
            PAYMENTS: [{"rental_id": key} for key in paid_rental_ids],
        }
        unpaid_df = queries.stream_unpaid_rentals(
            spark, write_tables(tmp_path / "in", rows), str(tmp_path / "out")
        )
        unmatched_df = Warehouse(spark, tmp_path / "out").read(
            rental.UNMATCHED_PAYMENTS
        )
        return [
            sorted(key for (key,) in to_multiset(df, "rental_id").elements())
            for df in (unpaid_df, unmatched_df)
        ]

    assert process_batch([-1, 63, 64], [-1, 63, 5]) == [[64], [5]]
    assert process_batch([5], [-1, 63, 64, 62]) == [[], [62]]
    assert process_batch([6], [5, 64]) == [[6], [62]]


def test_call_guard_detects_expenses_added_after_first_run(spark, tmp_path):
    def add_expenses_and_request_delete(expenses, first_id):
        feed = calls(("budget_delete", {"budget_id": 1}), first_id=first_id)
        write_tables(data_dir, {EXPENSES: expenses, CHANGE_FEED: feed})
        return queries.stream_call_guards(
            spark, data_dir, str(tmp_path / "out")
        ).dropna()

    data_dir = write_tables(tmp_path / "in", {BUDGETS: [{"budget_id": 1}]})
    assert add_expenses_and_request_delete([], first_id=1).isEmpty()
    assert to_multiset(
        add_expenses_and_request_delete([{"budget_id": 1}], first_id=2), "change_id"
    ) == to_multiset([(2,)])


@pytest.fixture
def protected_budgets(spark, tmp_path):
    """Provide a function that sends deletes for budgets 1 to 4 to the call guard and returns the rejected budget IDs."""
    data_dir = write_tables(
        tmp_path / "in", {BUDGETS: [{"budget_id": key} for key in range(5)]}
    )
    first_ids = count(0, 4)

    def request_deletes():
        feed = calls(
            *(("budget_delete", {"budget_id": key}) for key in (1, 2, 3, 4)),
            first_id=next(first_ids)
        )
        queries.stream_call_guards(
            spark, write_tables(data_dir, {CHANGE_FEED: feed}), str(tmp_path / "out")
        )
        rejected = to_multiset(
            Warehouse(spark, tmp_path / "out").read(budget.REJECTED_CALLS),
            "change_id",
            "budget_id",
        )
        return {key for change_id, key in rejected if change_id >= feed[0]["change_id"]}

    return request_deletes


def test_call_guard_detects_overwritten_and_deleted_expense_files(
    tmp_path, protected_budgets
):
    for key in (1, 3):
        write_tables(tmp_path / "in", {EXPENSES: [{"budget_id": key}]})
    assert protected_budgets() == {1, 3}

    first_file, second_file = sorted((tmp_path / "in" / "expenses.parquet").iterdir())
    original_size = first_file.stat().st_size
    pq.write_table(to_arrow(EXPENSES, [{"budget_id": 2}]), first_file)
    assert first_file.stat().st_size == original_size
    assert protected_budgets() == {2, 3}

    second_file.unlink()
    assert protected_budgets() == {2}


def test_call_guard_reads_expenses_incrementally_from_source_and_other_jobs(
    spark, tmp_path, protected_budgets
):
    data_dir = write_tables(tmp_path / "in", {EXPENSES: [{"budget_id": 1}] * 5000})
    assert protected_budgets() == {1}

    expense_calls = calls(("expense_insert", {"budget_id": 3}), first_id=1000)
    write_tables(
        data_dir,
        {EXPENSES: [{"budget_id": 1}, {"budget_id": 2}], CHANGE_FEED: expense_calls},
    )
    expense_posting(spark, data_dir, str(tmp_path / "out"))
    with logged_work(spark) as metrics:
        assert protected_budgets() == protected_budgets() == {1, 2, 3}
    assert metrics.rows_read < 1000
    assert (
        Warehouse(spark, tmp_path / "out").read(budget.BUDGETS_WITH_EXPENSES).count()
        == 3
    )


def test_each_streamed_expense_of_a_known_budget_is_logged(
    spark, tmp_path, awkward_dir
):
    expense_counts = to_multiset(
        queries.stream_budget_remaining(spark, awkward_dir, str(tmp_path)),
        "budget_id",
        "n_expenses",
    )
    log_entries = to_multiset(
        Warehouse(spark, tmp_path).read(BUDGET_LOG), "budget_id", "action"
    )
    assert log_entries == {(key, "ACTUALIZADO"): n for key, n in expense_counts if n}


def test_streamed_updates_preserve_other_renter_columns(
    spark, tmp_path, awkward_dir, awkward_rows
):
    queries.stream_renter_updates(spark, awkward_dir, str(tmp_path))
    unchanged_columns = (
        "customer_id",
        "city_id",
        "city_name",
        "is_active",
        "created_at",
    )
    assert to_multiset(
        Warehouse(spark, tmp_path).read(RENTERS), *unchanged_columns
    ) == to_multiset(awkward_rows[RENTERS], *unchanged_columns)


def test_running_stream_ingests_files_regardless_of_age(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", {RENTALS: [{"rental_id": 1, "staff_id": 4}]}
    )
    late_dir = (
        Path(
            write_tables(
                tmp_path / "late", {RENTALS: [{"rental_id": 2, "staff_id": 4}]}
            )
        )
        / "rentals.parquet"
    )
    os.utime(late_dir / "part-0.parquet", (1e9, 1e9))
    warehouse = Warehouse(spark, tmp_path / "out")
    query = rental.maintain_staff_counters(
        warehouse,
        FolderSource(spark, data_dir).stream(RENTALS),
        every="200 milliseconds",
    )
    try:
        query.processAllAvailable()
        os.link(
            late_dir / "part-0.parquet",
            Path(data_dir) / "rentals.parquet" / "late.parquet",
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_multiset(warehouse.read(STAFF_COUNTERS)) == to_multiset([(4, 2)])


def test_concurrent_streams_can_write_to_same_warehouse(spark, tmp_path, awkward_dir):
    warehouse = Warehouse(spark, tmp_path, awkward_dir)
    source = FolderSource(spark, awkward_dir)
    staff_query = rental.maintain_staff_counters(warehouse, source.stream(RENTALS))
    budget_query = budget.maintain_budget_remainders(warehouse, source.stream(EXPENSES))
    staff_query.awaitTermination()
    budget_query.awaitTermination()
    assert_matches_sql(
        queries.stream_staff_rental_counts, warehouse.read(STAFF_COUNTERS), awkward_dir
    )
    assert_matches_sql(
        queries.stream_budget_remaining,
        budget.remaining_amounts(warehouse),
        awkward_dir,
    )
