from datetime import date, datetime

from tallyhouse import messages
from tallyhouse.budget import periodic, queries, tables
from tallyhouse.budget.calls import post_expenses, replay_calls
from tallyhouse.budget.sync import sync_budgets
from tallyhouse.budget.tables import (
    BUDGET_LOG,
    BUDGETS,
    DAILY_SUMMARIES,
    EXPENSES,
    EXTERNAL_BUDGETS,
    EXTERNAL_EXPENSES,
)
from tallyhouse.sources.feed import CHANGE_FEED
from tallyhouse.sources.warehouse import Warehouse
from tests.support import (
    to_multiset,
    calls,
    make_dataframe,
    make_dataframe_source,
    money,
    stopped,
    write_tables,
)


def make_budget_warehouse(spark, data_dir, source_tables):
    return Warehouse(spark, data_dir / "out", write_tables(data_dir, source_tables))


def test_summaries_preserve_other_periods_and_are_idempotent(spark, tmp_path):
    warehouse = make_budget_warehouse(
        spark, tmp_path, {BUDGETS: [], EXPENSES: [(None, None, None)]}
    )
    for day in (date(2025, 3, 31), date(2025, 4, 1), date(2025, 4, 1)):
        periodic.summarize_day(warehouse, day)
        periodic.summarize_month(warehouse, day)
    assert to_multiset(warehouse.read(DAILY_SUMMARIES)) == to_multiset(
        [(date(2025, 3, 31), 0, None), (date(2025, 4, 1), 0, None)]
    )
    assert to_multiset(warehouse.read(tables.MONTHLY_SUMMARIES)) == to_multiset(
        [("2025-03", 0, None), ("2025-04", 0, None)]
    )


def test_backfill_overwrites_past_days_and_preserves_later_days(spark, tmp_path):
    budgets = [{"budget_id": 1}, {"budget_id": 2, "budget_date": date(2025, 3, 29)}]
    expenses = [
        (9, money("4"), datetime(2025, 3, 31, 23, 59)),
        (1, money("1"), datetime(2025, 4, 2)),
    ]
    warehouse = make_budget_warehouse(
        spark, tmp_path, {BUDGETS: budgets, EXPENSES: expenses}
    )
    periodic.summarize_day(warehouse, date(2025, 3, 30))
    periodic.summarize_day(warehouse, date(2025, 4, 5))
    periodic.backfill_daily_summaries(warehouse, date(2025, 4, 1))
    assert to_multiset(warehouse.read(DAILY_SUMMARIES)) == to_multiset(
        [
            (date(2025, 3, 29), 2, None),
            (date(2025, 3, 30), 2, None),
            (date(2025, 3, 31), 2, money("4")),
            (date(2025, 4, 1), 2, money("4")),
            (date(2025, 4, 5), 2, money("5")),
        ]
    )


def test_close_old_budgets_logs_again_next_day_but_not_on_retry(spark, tmp_path):
    budget_dates = {
        1: date(2024, 3, 31),
        2: date(2024, 4, 1),
        3: date(2024, 4, 2),
        4: None,
    }
    budgets = [
        {"budget_id": key, "budget_date": day} for key, day in budget_dates.items()
    ]
    warehouse = make_budget_warehouse(spark, tmp_path, {BUDGETS: budgets})
    first_run_at = datetime(2025, 4, 1)
    second_run_at = datetime(2025, 4, 2)
    for run_at in (first_run_at, first_run_at, second_run_at):
        periodic.close_old_budgets(warehouse, run_at)
    expected_statuses = [(1, "CERRADO"), (2, "CERRADO"), (3, None), (4, None)]
    assert to_multiset(
        warehouse.read(BUDGETS), "budget_id", "budget_status"
    ) == to_multiset(expected_statuses)
    assert to_multiset(
        warehouse.read(BUDGET_LOG), "budget_id", "logged_at"
    ) == to_multiset([(1, first_run_at), (1, second_run_at), (2, second_run_at)])


def test_purge_keeps_null_timestamps_and_loses_no_data_on_crash(spark, tmp_path):
    log = [
        (1, "ACTUALIZADO", logged_at)
        for logged_at in (
            datetime(2024, 2, 28, 23, 59),
            datetime(2024, 2, 29),
            None,
            None,
        )
    ]
    warehouse = make_budget_warehouse(spark, tmp_path, {BUDGET_LOG: log})
    with stopped():
        periodic.purge_budget_log(warehouse, date(2024, 3, 31))
    assert to_multiset(warehouse.read(BUDGET_LOG)) == to_multiset(log)
    assert to_multiset(
        queries.budget_log_retention(
            spark, str(tmp_path), warehouse.root, date(2024, 3, 31)
        )
    ) == to_multiset(log[1:])


def test_sync_applies_valid_changes_and_quarantines_invalid_ones(spark, tmp_path):
    def make_budget(budget_id, name="same", amount="1", status="ABIERTO"):
        return (budget_id, name, money(amount), None, status)

    duplicate_expense = (4, money("9"), None)
    null_amount_expense = (5, None, datetime(2025, 1, 1))
    orphan_expense = (None, money("1"), None)
    posted_expenses = [
        duplicate_expense,
        duplicate_expense,
        null_amount_expense,
        orphan_expense,
        (1, money("3"), None),
        (8, money("5"), None),
    ]
    local_tables = {
        BUDGETS: [make_budget(key) for key in range(1, 8)],
        EXPENSES: [duplicate_expense, (1, money("2"), None)],
    }
    extract = [
        make_budget(1, amount="-2"),
        make_budget(2, None),
        make_budget(6, "x" * 101),
        make_budget(7, "a"),
        make_budget(7, "b"),
    ]
    extract += [make_budget(8), make_budget(9, amount="-1"), make_budget(None)]
    external_tables = {
        EXTERNAL_BUDGETS: [row[:-1] for row in extract * 2],
        EXTERNAL_EXPENSES: [duplicate_expense, *posted_expenses],
    }
    data_dir = write_tables(tmp_path / "ours", local_tables)
    external_dir = write_tables(tmp_path / "theirs", external_tables)

    def run_sync(day):
        out_dir = str(tmp_path / "out")
        run_at = datetime(2025, 4, day)
        result_df = queries.external_budget_sync(
            spark, data_dir, out_dir, external_dir, run_at
        )
        return to_multiset(result_df, "budget_id", "action", "error", "n_posted")

    rejected = [
        (4, "delete", messages.BUDGET_HAS_EXPENSES, 2),
        (5, "delete", messages.BUDGET_HAS_EXPENSES, 1),
        (6, "update", messages.NAME_TOO_LONG, 0),
        (7, "update", messages.BAD_KEY, 0),
        (9, "insert", messages.NEGATIVE_BUDGET, 0),
        (None, "insert", messages.BAD_KEY, 1),
    ]
    applied = [
        (1, "none", None, 1),
        (2, "update", None, 0),
        (3, "delete", None, 0),
        (8, "insert", None, 1),
    ]
    with stopped():
        run_sync(1)
    assert run_sync(1) == run_sync(1) == to_multiset(rejected + applied)
    warehouse = Warehouse(spark, tmp_path / "out")
    assert to_multiset(
        warehouse.read(tables.SYNC_QUARANTINE), "budget_id", "action", "error"
    ) == to_multiset(row[:3] for row in rejected)
    assert run_sync(2) == to_multiset(
        [(*row[:3], 0) for row in rejected]
        + [(key, "none", None, 0) for key in (1, 2, 8)]
    )

    updated_budgets = [
        make_budget(1, amount="-2"),
        make_budget(2, None),
        make_budget(4, amount="-17"),
        make_budget(5, amount=None),
    ]
    assert to_multiset(warehouse.read(BUDGETS)) == to_multiset(
        [*updated_budgets, make_budget(6), make_budget(7), make_budget(8, status=None)]
    )
    assert to_multiset(warehouse.read(EXPENSES)) == to_multiset(
        local_tables[EXPENSES] + posted_expenses
    )
    assert to_multiset(warehouse.read(BUDGET_LOG)) == to_multiset(
        (key, "ACTUALIZADO", datetime(2025, 4, 1)) for key in (1, 2, 4, 4, 5)
    )


def test_chained_jobs_handle_amounts_exceeding_source_precision(spark, tmp_path):
    source_tables = {
        BUDGETS: [(1, "a", money("-99999999"), date(2020, 1, 1), None)],
        EXPENSES: [],
    }
    warehouse = make_budget_warehouse(spark, tmp_path, source_tables)
    feed = calls(
        ("expense_insert", {"budget_id": 1, "amount": money("2")}),
        ("budget_insert", {"amount": money("3")}),
    )
    post_expenses(warehouse, make_dataframe(spark, CHANGE_FEED, feed))
    replay_calls(warehouse, make_dataframe(spark, CHANGE_FEED, feed))
    periodic.close_old_budgets(warehouse, datetime(2025, 4, 1))
    assert to_multiset(
        warehouse.read(BUDGETS), "amount", "budget_status"
    ) == to_multiset([(-100000001, "CERRADO"), (3, None)])

    extract = [budget[:-1] for budget in source_tables[BUDGETS]]
    sync_budgets(
        warehouse,
        make_dataframe_source(
            spark, {EXTERNAL_BUDGETS: extract, EXTERNAL_EXPENSES: []}
        ),
        datetime(2025, 4, 2),
    )
    assert to_multiset(warehouse.read(BUDGETS)) == to_multiset(
        [(*budget, "CERRADO") for budget in extract]
    )
