"""Test partition pruning on month-partitioned tables and shuffle-free joins on co-bucketed tables."""

import re
from datetime import date, datetime

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tallyhouse.plans import queries as plans
from tallyhouse.rental import ledger, queries
from tallyhouse.rental.tables import PAYMENTS, RENTALS
from tallyhouse.sources.feed import CHANGE_FEED
from tallyhouse.sources.tables import FolderSource, SchemaMismatch, read_period
from tallyhouse.sources.warehouse import SourceConflict, Warehouse
from tests.event_log import logged_work
from tests.support import (
    assert_matches_sql,
    to_multiset,
    calls,
    get_executed_plan,
    corrupt_files,
    stopped,
    to_arrow,
    write_tables,
)


def files_outside_period(root_dir, first_month, last_month=date.max):
    """Return the Parquet files in the null partition and in partitions outside ``[first_month, last_month]``."""
    month_by_path = {
        path: path.parent.name.partition("=")[2]
        for path in root_dir.rglob("*.parquet")
        if path.is_file()
    }
    return [
        path
        for path, month in month_by_path.items()
        if not str(first_month) <= month <= str(last_month)
    ]


@pytest.fixture
def by_month(spark, tmp_path, awkward_rows):
    """Simulate an export from an external tool, with rentals and payments partitioned by month."""
    for table in (RENTALS, PAYMENTS):
        rows = to_arrow(table, awkward_rows[table])
        rows = rows.append_column(
            table.month,
            pc.floor_temporal(rows[table.dated_by], unit="month").cast("date32"),
        )
        pq.write_to_dataset(
            rows,
            tmp_path / "in" / f"{table.name}.parquet",
            partition_cols=[table.month],
        )
    write_tables(
        tmp_path / "in",
        {table: rows for table, rows in awkward_rows.items() if not table.month},
    )
    return tmp_path / "in"


@pytest.mark.parametrize(
    ("job", "months"),
    [
        (queries.monthly_rental_report, [date(2025, 3, 1)] * 2),
        (queries.alert_idle_films, [date(2024, 4, 1)]),
    ],
)
def test_job_prunes_partitions_outside_period(
    spark, tmp_path, by_month, awkward_dir, job, months
):
    corrupt_files(files_outside_period(by_month / "rentals.parquet", *months))
    assert_matches_sql(
        job, job(spark, str(by_month), out_dir=str(tmp_path / "out")), awkward_dir
    )


def test_read_period_includes_appended_rows_and_prunes_partitions(
    spark, tmp_path, by_month, awkward_rows
):
    warehouse = Warehouse(spark, tmp_path / "out", by_month)
    start = datetime(2025, 3, 1)
    end = datetime(2025, 4, 1)
    late_rows = [
        {"payment_id": 10**6, "paid_at": datetime(2025, 3, 31)},
        {"payment_id": 10**6 + 1, "paid_at": end},
    ]
    run = warehouse.begin()
    run.append(
        PAYMENTS,
        FolderSource(
            spark, write_tables(tmp_path / "late", {PAYMENTS: late_rows})
        ).read(PAYMENTS),
    )
    run.publish()

    corrupt_files(
        files_outside_period(by_month / "payments.parquet", start.date(), start.date())
    )
    expected = [
        row
        for row in awkward_rows[PAYMENTS] + late_rows
        if row["paid_at"] and start <= row["paid_at"] < end
    ]
    assert len(expected) > 1
    assert to_multiset(
        read_period(warehouse.current(), PAYMENTS, start, end), "payment_id"
    ) == to_multiset(expected, "payment_id")


@pytest.mark.parametrize("query", [queries.top_renter, queries.monthly_rental_report])
def test_schema_mismatch_within_period_is_detected(spark, by_month, query):
    invalid_table = to_arrow(RENTALS, [{"rental_id": 1}]).drop_columns("customer_id")
    pq.write_table(
        invalid_table,
        by_month / "rentals.parquet" / "rented_month=2025-03-01" / "bad.parquet",
    )
    with pytest.raises(SchemaMismatch, match="lacks customer_id"):
        query(spark, str(by_month))


def test_monthly_report_scans_one_month_of_rentals(
    spark, by_month, awkward_dir, awkward_rows
):
    def count_rows_read(data_dir):
        with logged_work(spark) as metrics:
            report_df = queries.monthly_rental_report(spark, data_dir)
        assert_matches_sql(queries.monthly_rental_report, report_df, awkward_dir)
        return metrics.rows_read

    rows_outside_month = [
        row
        for row in awkward_rows[RENTALS]
        if not str(row["rented_at"]).startswith("2025-03")
    ]
    assert count_rows_read(str(by_month)) <= count_rows_read(awkward_dir) - len(
        rows_outside_month
    )


def test_period_query_includes_rentals_appended_to_partitioned_export(
    spark, tmp_path, by_month
):
    requests = calls(
        ("rental_insert", {"rental_id": 5000, "customer_id": 5000}), first_id=10**6
    )
    queries.rental_intake(
        spark, write_tables(by_month, {CHANGE_FEED: requests}), str(tmp_path / "out")
    )
    assert to_multiset(
        queries.top_renter(spark, str(tmp_path / "out"), date(2027, 6, 1))
    ) == to_multiset([(5000, 1)])


@pytest.fixture(scope="module")
def copy_dir(spark, awkward_dir, tmp_path_factory):
    out_dir = tmp_path_factory.mktemp("reporting") / "the chain's copy"
    with stopped(at_publish=6):
        plans.reporting_copy(spark, awkward_dir, str(out_dir), buckets=3)
    assert_matches_sql(
        plans.reporting_copy,
        plans.reporting_copy(spark, awkward_dir, str(out_dir), 3),
        awkward_dir,
    )
    return out_dir


def test_new_session_uses_reporting_copy_buckets_and_partitions(
    spark, awkward_dir, copy_dir
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert "Exchange hashpartitioning(rental_id" in get_executed_plan(
        queries.store_revenue(session, awkward_dir)
    )
    plan = get_executed_plan(queries.store_revenue(session, str(copy_dir)))
    assert "Exchange hashpartitioning(rental_id" not in plan
    assert re.search(r"PartitionFilters: \[[^]]*paid_month#\d+ >= 2024-10-01", plan)


@pytest.mark.parametrize("job", [queries.refresh_balances_due, queries.rental_ledger])
def test_jobs_reading_reporting_copy_avoid_shuffle_on_bucket_key(
    spark, awkward_dir, copy_dir, as_if_large, job
):
    with logged_work(spark) as metrics:
        result_df = job(spark, str(copy_dir))
    assert metrics.shuffle_keys and "rental_id" not in metrics.shuffle_keys
    assert_matches_sql(job, result_df, awkward_dir)


def test_reporting_copy_rejects_resume_with_different_bucket_count(
    spark, awkward_dir, copy_dir
):
    with pytest.raises(SourceConflict, match="other buckets"):
        plans.reporting_copy(spark, awkward_dir, str(copy_dir), buckets=4)


def test_ledger_read_prunes_partitions_outside_period(
    spark, tmp_path, awkward_dir, awkward_rows, scalable_plans
):
    assert queries.rental_ledger(spark, awkward_dir, str(tmp_path)).count() == len(
        awkward_rows[RENTALS]
    )
    corrupt_files(files_outside_period(tmp_path, date(2025, 1, 1), date(2025, 3, 1)))
    summary_df = queries.ledger_period_summary(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(queries.ledger_period_summary, summary_df, awkward_dir)

    for start, end in [
        (datetime(2025, 1, 15), datetime(2025, 3, 1, 0, 0, 1)),
        (datetime(2025, 2, 28),) * 2,
    ]:
        expected = [
            row
            for row in awkward_rows[RENTALS]
            if row["rented_at"] and start <= row["rented_at"] < end
        ]
        assert to_multiset(
            ledger.read_ledger(Warehouse(spark, tmp_path), start, end), "rental_id"
        ) == to_multiset(expected, "rental_id")


def test_interrupted_rebuild_preserves_previous_ledger(spark, tmp_path, awkward_rows):
    def build_ledger():
        return to_multiset(
            queries.rental_ledger(spark, data_dir, str(tmp_path / "out")), "rental_id"
        )

    data_dir = write_tables(tmp_path / "in", awkward_rows | {RENTALS: []})
    assert build_ledger() == {}
    write_tables(data_dir, {RENTALS: awkward_rows[RENTALS][:5]})
    previous_ids = build_ledger()
    write_tables(data_dir, {RENTALS: awkward_rows[RENTALS][5:9]})
    with stopped():
        build_ledger()
    assert (
        to_multiset(ledger.read_ledger(Warehouse(spark, tmp_path / "out")), "rental_id")
        == previous_ids
    )
    assert build_ledger() == to_multiset(awkward_rows[RENTALS][:9], "rental_id")
