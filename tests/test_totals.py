"""Test that totals maintained incrementally from signed deltas match a full recompute and reconcile with their history."""

from collections import Counter
from datetime import date, datetime
from itertools import count

import pytest

from tallyhouse.rental import queries, totals
from tallyhouse.rental.tables import (
    CATEGORIES,
    FILM_CATEGORIES,
    INVENTORY,
    MONTHLY_REPORTS,
    PAYMENTS,
    RENTALS,
    TOTALS_HISTORY,
)
from tallyhouse.sources.feed import CHANGE_FEED
from tallyhouse.sources.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    to_multiset,
    list_file_mtimes,
    money,
    stopped,
    write_tables,
)

JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)
MAY = date(2025, 5, 1)
TOTALS_COLUMNS = "report_year", "report_month", "n_rentals", "n_lines", "revenue"


def assert_matches_full_recompute(spark, data_dir, out_dir):
    """Assert that the monthly totals, category totals and latest history rows match the two full recompute jobs."""
    warehouse = Warehouse(spark, out_dir)
    monthly_totals = to_multiset(warehouse.read(MONTHLY_REPORTS), *TOTALS_COLUMNS)
    category_totals = to_multiset(warehouse.read(CATEGORIES))
    history = sorted(
        warehouse.read(TOTALS_HISTORY).collect(),
        key=lambda row: row.change_date or date.min,
    )
    latest = {row[1:3]: row[3:6] for row in history}
    delta_sums = Counter()
    for row in history:
        delta_sums[row[1:3]] += row.rentals_change
    assert {group: measures[0] for group, measures in latest.items()} == delta_sums
    assert monthly_totals == to_multiset(
        (month.year, month.month, *measures)
        for (month, _), measures in latest.items()
        if month
    )
    assert all(
        latest[None, key][0] == n_rentals for key, _, n_rentals in category_totals
    )

    recomputed_df = queries.monthly_report_backfill(
        spark, data_dir, out_dir, datetime(2030, 1, 1)
    )
    assert {row for row in monthly_totals if row[2]} == set(
        to_multiset(recomputed_df.filter("n_rentals > 0"))
    )
    assert category_totals == to_multiset(
        queries.refresh_category_counts(spark, data_dir, out_dir)
    )


def test_interrupted_incremental_runs_produce_same_history_as_single_run(
    spark, tmp_path, awkward_dir, scalable_plans
):
    def update_totals(end_date):
        return queries.rental_totals_upkeep(spark, awkward_dir, str(tmp_path), end_date)

    assert {
        day for (day,) in to_multiset(update_totals(date(2025, 8, 31)), "change_date")
    } == {None}
    with pytest.MonkeyPatch.context() as patch:
        patch.delattr(totals, "_recount")
        with stopped(after=True):
            update_totals(date(2025, 9, 20))
        with stopped():
            update_totals(date(2025, 10, 10))
        assert_matches_sql(
            queries.rental_totals_upkeep, update_totals(None), awkward_dir
        )
        mtimes_before = list_file_mtimes(tmp_path)
        update_totals(None)
    assert list_file_mtimes(tmp_path) == mtimes_before
    assert_matches_full_recompute(spark, awkward_dir, str(tmp_path))


@pytest.fixture
def data_dir(spark, tmp_path):
    """Write the input tables: rental 1 (January, categories 1 and 2) has two payments totalling 3; rental 2 is unpaid."""
    rentals = [
        {"rental_id": key, "inventory_id": key, "rented_at": datetime(2025, key, 9)}
        for key in (1, 2)
    ]
    tables = {
        RENTALS: rentals,
        PAYMENTS: [
            {"payment_id": key, "rental_id": 1, "amount": money(key)} for key in (1, 2)
        ],
        INVENTORY: [(1, 1, None), (2, 2, None)],
        FILM_CATEGORIES: [(1, 1, "Acción"), (1, 2, "Drama"), (2, 3, "Comedia")],
    }
    return write_tables(tmp_path / "in", tables)


@pytest.fixture
def deliver(spark, tmp_path, data_dir):
    """Provide a function that appends calls to the change feed, runs the job and returns the dated history rows.

    Each call is a tuple of (day in May, change type, rental ID).
    """
    change_ids = count()

    def process_calls(*calls):
        feed = [
            {
                "change_id": next(change_ids),
                "changed_at": datetime(2025, 5, day),
                "change_type": change_type,
                "rental_id": rental_id,
            }
            | {"inventory_id": 2, "amount": money("5")}
            for day, change_type, rental_id in calls
        ]
        write_tables(data_dir, {CHANGE_FEED: feed})
        history_df = queries.rental_totals_upkeep(
            spark, data_dir, str(tmp_path / "out")
        )
        return to_multiset(
            (day.day, month or category, *measures)
            for day, month, category, *measures in to_multiset(history_df)
            if day
        )

    return process_calls


def test_late_payment_and_delete_update_only_affected_month_and_categories(
    spark, tmp_path, data_dir, deliver
):
    assert deliver() == {}
    initial_reports = to_multiset(
        Warehouse(spark, tmp_path / "out").read(MONTHLY_REPORTS)
    )
    history = deliver(
        (3, "payment_insert", 1), (7, "rental_delete", 1), (8, "payment_insert", 1)
    )
    assert history == to_multiset(
        [
            (3, JANUARY, 1, 3, 8),
            (7, JANUARY, 0, 0, 0),
            (7, 1, 0, None, None),
            (7, 2, 0, None, None),
        ]
    )
    (unchanged_report,) = initial_reports & to_multiset(
        Warehouse(spark, tmp_path / "out").read(MONTHLY_REPORTS)
    )
    assert unchanged_report[1:3] == (2025, 2)
    assert_matches_full_recompute(spark, data_dir, str(tmp_path / "out"))


def test_late_arriving_calls_are_recorded_on_latest_history_date(
    spark, tmp_path, data_dir, deliver
):
    initial_history = [(2, FEBRUARY, 1, 1, 5), (9, MAY, 1, 1, 5), (9, 3, 2, None, None)]
    assert deliver(
        (1, "payment_insert", 3), (2, "payment_insert", 2), (9, "rental_insert", 3)
    ) == to_multiset(initial_history)
    assert deliver((4, "rental_delete", 2)) == to_multiset(
        [*initial_history[:2], (9, FEBRUARY, 0, 0, 0)]
    )
    assert_matches_full_recompute(spark, data_dir, str(tmp_path / "out"))


def test_external_changes_are_recorded_as_corrections(
    spark, tmp_path, data_dir, deliver
):
    assert deliver((2, "payment_insert", 2)) == to_multiset([(2, FEBRUARY, 1, 1, 5)])
    write_tables(
        data_dir,
        {
            PAYMENTS: [{"payment_id": -1, "rental_id": 1}],
            FILM_CATEGORIES: [(2, 1, "Acción")],
        },
    )
    corrected_history = [
        (2, FEBRUARY, 1, 1, 5),
        (2, JANUARY, 1, 3, 3),
        (2, 1, 2, None, None),
        (6, FEBRUARY, 1, 2, 10),
    ]
    assert deliver((6, "payment_insert", 2)) == to_multiset(corrected_history)
    assert_matches_full_recompute(spark, data_dir, str(tmp_path / "out"))
