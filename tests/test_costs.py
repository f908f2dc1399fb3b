"""Check that a small batch's cost depends on its size, not table size, and that reports run together share work."""

from datetime import date, datetime, timedelta
from functools import cache

import pytest

from tallyhouse.budget.tables import BUDGETS, EXPENSES
from tallyhouse.operators import sizes
from tallyhouse.plans.queries import rental_report_pack
from tallyhouse.plans.report_pack import standard_reports
from tallyhouse.rental import intake
from tallyhouse.rental import queries as rental
from tallyhouse.rental.tables import (
    FILM_CATEGORIES,
    FILMS,
    INVENTORY,
    PAYMENTS,
    RENTALS,
    RENTERS,
)
from tallyhouse.sources.feed import CHANGE_FEED, read_feed
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.snapshot import IDS_PER_PARTITION
from tallyhouse.sources.tables import DataFrameSource
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import queries
from tests.event_log import logged_work
from tests.support import calls, connect_duckdb, money, settings, write_tables

ROWS_PER_FILE = 2000
# Lower the thresholds so that stored tables count as large while a batch still counts as small.
SCALED_DOWN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "12k",
    IDS_PER_PARTITION: str(ROWS_PER_FILE),
}


@cache
def rows_with_ids(ids):
    """Build one row per id for each table, using the same id for all of the row's foreign keys."""
    key_columns = (
        "rental_id",
        "payment_id",
        "customer_id",
        "inventory_id",
        "budget_id",
        "change_id",
        "store_id",
    )
    event_time = datetime(2024, 1, 1) + timedelta(days=ids[0] // ROWS_PER_FILE * 200)
    rows = [
        dict.fromkeys(key_columns, key)
        | {"amount": money("1"), "paid_at": event_time, "changed_at": event_time}
        for key in ids
    ]
    feed = [
        row | {"change_type": ("budget_delete", "renter_update")[row["change_id"] % 2]}
        for row in rows
    ]
    return dict.fromkeys(
        [RENTALS, PAYMENTS, RENTERS, INVENTORY, BUDGETS, EXPENSES], rows
    ) | {CHANGE_FEED: feed}


def write_files(data_dir, n_files, tables):
    for file_index in range(n_files):
        rows_by_table = rows_with_ids(
            range(file_index * ROWS_PER_FILE, (file_index + 1) * ROWS_PER_FILE)
        )
        write_tables(data_dir, {table: rows_by_table[table] for table in tables})
    return str(data_dir)


@pytest.mark.parametrize(
    ("entry_point", "streamed", "others"),
    [
        (queries.stream_store_day_revenue, PAYMENTS, [RENTALS, INVENTORY]),
        (queries.stream_unpaid_rentals, PAYMENTS, [RENTALS]),
        (queries.stream_renter_updates, CHANGE_FEED, [RENTERS]),
        (queries.stream_budget_remaining, EXPENSES, [BUDGETS]),
        (queries.stream_call_guards, CHANGE_FEED, [BUDGETS, EXPENSES]),
    ],
)
def test_micro_batch_reads_do_not_grow_with_table_size(
    spark, tmp_path, entry_point, streamed, others
):
    def measure_rows_read(n_files):
        data_dir = write_files(tmp_path / f"in{n_files}", n_files, others)
        out_dir = str(tmp_path / f"out{n_files}")
        # stream_unpaid_rentals keeps unpaid rentals as its state, so most rentals must stay unpaid.
        write_files(
            data_dir,
            1 if entry_point is queries.stream_unpaid_rentals else n_files,
            [streamed],
        )
        entry_point(spark, data_dir, out_dir)
        late_and_recent_ids = (
            0,
            1,
            *range(n_files * ROWS_PER_FILE - 8, n_files * ROWS_PER_FILE),
        )
        batch = [
            row | {"change_id": 10**9 + row["change_id"]}
            for row in rows_with_ids(late_and_recent_ids)[streamed]
        ]
        write_tables(data_dir, {streamed: batch})
        with logged_work(spark) as metrics:
            entry_point(spark, data_dir, out_dir)
        return metrics.rows_read

    with settings(spark, SCALED_DOWN_CONF):
        assert 0 < measure_rows_read(20) <= 1.25 * measure_rows_read(2)


def test_rental_batch_shuffles_only_rows_of_affected_customers(spark, tmp_path):
    data_dir = write_files(tmp_path / "in", 20, [RENTALS, PAYMENTS])
    warehouse = Warehouse(spark, tmp_path / "out", data_dir)
    feed = calls(
        *(
            ("rental_insert", {"rental_id": 10**6 + n, "customer_id": 3000 * n})
            for n in range(11)
        )
    )
    with settings(spark, SCALED_DOWN_CONF):
        intake.replay_calls(
            warehouse, read_feed(spark, write_tables(data_dir, {CHANGE_FEED: feed[:1]}))
        )
        with logged_work(spark) as metrics:
            intake.replay_calls(
                warehouse,
                read_feed(spark, write_tables(data_dir, {CHANGE_FEED: feed[1:]})),
            )
    assert warehouse.read(RENTALS).count() == 20 * ROWS_PER_FILE + 11
    assert metrics.rows_shuffled < 1000
    assert not any(
        "Arrow" in operator or "Python" in operator for operator in metrics.steps
    )


@pytest.mark.parametrize(
    "entry_point",
    [
        rental.rental_intake,
        rental.rental_guard_replay,
        rental.rental_call_replay,
        rental.rental_totals_upkeep,
        rental.ledger_upkeep,
        queries.stream_rental_guard,
    ],
)
def test_rental_batch_reads_do_not_grow_with_table_size(spark, tmp_path, entry_point):
    hot_customer_id = -1

    def measure_batch(n_files):
        data_dir = write_files(tmp_path / f"in{n_files}", n_files, [INVENTORY])
        out_dir = tmp_path / f"out{n_files}"
        for file_index in range(n_files):
            rows = rows_with_ids(
                range(file_index * ROWS_PER_FILE, (file_index + 1) * ROWS_PER_FILE)
            )[RENTALS]
            # The walk-in account is a hot key: it has a third of the rentals, half of them unpaid.
            rentals = [
                row
                | {
                    "customer_id": (
                        row["rental_id"] if row["rental_id"] % 3 else hot_customer_id
                    )
                }
                for row in rows
            ]
            rentals = [row | {"rented_at": row["paid_at"]} for row in rentals]
            write_tables(
                data_dir,
                {
                    RENTALS: rentals,
                    PAYMENTS: [row for row in rows if row["rental_id"] % 6],
                },
            )
        customer_ids = 1, hot_customer_id, 2, 4, 4, 5, 7
        requests = [
            ("rental_insert", {"rental_id": 10**6 + n, "customer_id": key})
            for n, key in enumerate(customer_ids)
        ]
        requests += [
            (kind, {"rental_id": key})
            for kind in ("payment_insert", "rental_delete")
            for key in (6, 7)
        ]
        first_call, *remaining_calls = calls(
            *((kind, arguments | {"inventory_id": 3}) for kind, arguments in requests)
        )
        entry_point(
            spark,
            write_tables(
                data_dir, {CHANGE_FEED: [first_call], FILM_CATEGORIES: [], FILMS: []}
            ),
            str(out_dir),
        )
        with logged_work(spark) as metrics:
            entry_point(
                spark,
                write_tables(data_dir, {CHANGE_FEED: remaining_calls}),
                str(out_dir),
            )
        return metrics

    with settings(spark, SCALED_DOWN_CONF):
        small_metrics = measure_batch(2)
        large_metrics = measure_batch(20)
    assert 0 < large_metrics.rows_read <= 1.25 * small_metrics.rows_read
    assert (
        large_metrics.rows_shuffled
        <= 1.25 * small_metrics.rows_shuffled + ROWS_PER_FILE
    )


def test_report_pack_limits_repeated_table_scans(spark, data_root):
    data_dir = data_root / "sf0.01"
    ((n_fact_rows,),) = (
        connect_duckdb(data_dir)
        .sql("SELECT (SELECT count(*) FROM rentals) + count(*) FROM payments")
        .fetchall()
    )
    with logged_work(spark) as metrics:
        rental_report_pack(spark, str(data_dir))
    assert metrics.rows_read < 5.5 * n_fact_rows


def test_report_pack_task_memory_does_not_grow_with_table_size(spark, monkeypatch):
    def measure_task_memory(n_rows):
        id_exprs = (
            f"id AS {name}" for name in ("rental_id", "customer_id", "inventory_id")
        )
        timestamp_exprs = (
            f"timestamp_ntz'2025-03-01' AS {name}"
            for name in ("rented_at", "returned_at", "paid_at")
        )
        df = spark.range(n_rows, numPartitions=n_rows // 50_000).selectExpr(
            *id_exprs, *timestamp_exprs, "1.50 AS amount"
        )
        df = materialize(
            df.withColumns(
                {name: df[name] % 100 for name in ("customer_id", "inventory_id")}
            )
        )
        with logged_work(spark) as metrics:
            top_renter_df = standard_reports(
                DataFrameSource(rentals=df, payments=df), date(2025, 4, 1)
            )["top_renter"]()
        assert tuple(top_renter_df.first()) == (0, n_rows // 100)
        return metrics.task_memory

    monkeypatch.setattr(sizes, "_BYTES_PER_TASK", 2**18)
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        assert measure_task_memory(500_000) < 1.5 * measure_task_memory(50_000)
