from datetime import datetime

import pytest

from tallyhouse.rental import load, periodic, queries, tables
from tallyhouse.rental.tables import (
    FILMS,
    INVENTORY,
    MONTHLY_REPORTS,
    PAYMENTS,
    RENTALS,
    RENTER_AUDIT,
    RENTERS,
)
from tallyhouse.sources.tables import SchemaMismatch, Table
from tallyhouse.sources.warehouse import Warehouse
from tests.support import assert_matches_sql, to_multiset, money, stopped, write_tables


def make_rental_warehouse(spark, root_dir, source_tables):
    return Warehouse(spark, root_dir / "out", write_tables(root_dir, source_tables))


def test_empty_month_reports_zeros_across_year_boundary(spark, tmp_path):
    warehouse = make_rental_warehouse(spark, tmp_path, {RENTALS: [], PAYMENTS: []})
    new_year = datetime(2025, 1, 1)
    periodic.report_last_month(warehouse, new_year)
    periodic.report_last_month(warehouse, new_year)
    periodic.backfill_monthly_reports(warehouse, datetime(2025, 3, 1))
    assert to_multiset(
        warehouse.read(MONTHLY_REPORTS).drop("report_id")
    ) == to_multiset([(2024, 12, 0, 0, money("0"), new_year)])


def test_monthly_runs_and_backfills_produce_one_row_per_month(spark, tmp_path):
    rentals = [
        {"rental_id": key, "rented_at": datetime(2025, 1, 31, 23, 59)} for key in (1, 2)
    ]
    payments = [
        {"payment_id": key, "rental_id": 1, "amount": money(key)} for key in (2, 3)
    ]
    warehouse = make_rental_warehouse(
        spark, tmp_path, {RENTALS: rentals, PAYMENTS: payments}
    )
    periodic.report_last_month(warehouse, datetime(2025, 2, 1))
    periodic.report_last_month(warehouse, datetime(2025, 4, 1))
    periodic.backfill_monthly_reports(warehouse, datetime(2025, 3, 15))
    reports = warehouse.read(MONTHLY_REPORTS).toArrow().to_pylist()
    metrics = to_multiset(reports, "report_month", "n_rentals", "n_lines", "revenue")
    assert metrics == to_multiset([(1, 2, 3, 5), (2, 0, 0, 0), (3, 0, 0, 0)])
    assert len(to_multiset(reports, "report_id")) == 3


def test_balances_are_overwritten_and_audited_once_per_run(spark, tmp_path):
    renters_with_balance = Table(
        "renters", f"{RENTERS.ddl}, balance_due decimal(10,2), note string"
    )
    source_tables = {
        # This customer is synthetic test data.
        renters_with_balance: [
            dict(
                customer_id=1,
                first_name="A",
                last_name="B",
                email="c",
                balance_due=money("9"),
                note="x",
            )
        ],
        RENTALS: [
            {"rental_id": key, "customer_id": 1, "inventory_id": 1} for key in (1, 2, 3)
        ],
        PAYMENTS: [{"payment_id": 1, "rental_id": 3}],
        INVENTORY: [(1, 1, None)],
        FILMS: [{"film_id": 1, "rental_rate": money("2.5")}],
    }
    warehouse = make_rental_warehouse(spark, tmp_path, source_tables)
    april = datetime(2025, 4, 1, 1)
    may = datetime(2025, 5, 1, 1)
    for run_at in (april, april, may):
        periodic.refresh_balances(warehouse, run_at)
    assert to_multiset(warehouse.read(RENTERS), "balance_due", "note") == to_multiset(
        [(money("5"), "x")]
    )
    row_image = "nombre:A, apellidos:B, email:c"
    audit_df = warehouse.read(RENTER_AUDIT).drop("audit_id", "change_id")
    assert to_multiset(audit_df) == to_multiset(
        [(1, run_at, "UPDATE", row_image, row_image) for run_at in (april, may)]
    )

    # The retention cutoff is midnight, not the time of the run.
    retained_df = queries.renter_audit_retention(
        spark, str(tmp_path), warehouse.root, datetime(2025, 11, 1, 3)
    )
    assert to_multiset(retained_df, "logged_at") == to_multiset([(may,)])


def test_idle_film_alerts_repeat_daily_without_duplicates_on_retry(spark, tmp_path):
    warehouse = make_rental_warehouse(
        spark,
        tmp_path,
        {FILMS: [{"film_id": 1, "title": "T"}], INVENTORY: [], RENTALS: []},
    )
    for day in (1, 1, 2):
        periodic.alert_idle_films(warehouse, datetime(2025, 4, day, 2))
    alerts = warehouse.read(tables.FILM_ALERTS).toArrow().to_pylist()
    assert to_multiset(alerts, "alerted_at") == to_multiset(
        [(datetime(2025, 4, day, 2),) for day in (1, 2)]
    )
    assert len(to_multiset(alerts, "alert_id")) == 2


def test_interrupted_load_resumes_without_data_loss(
    spark, tmp_path, awkward_dir, awkward_rows
):
    with stopped(at_publish=3):
        queries.rental_tables_load(spark, awkward_dir, str(tmp_path))
    summary_df = queries.rental_tables_load(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(queries.rental_tables_load, summary_df, awkward_dir)

    warehouse = Warehouse(spark, tmp_path)
    for table in load.INPUTS:
        columns = table.schema.names
        stored_rows = to_multiset(warehouse.read(table), *columns) + to_multiset(
            warehouse.read(table.quarantine), *columns
        )
        assert stored_rows == to_multiset(awkward_rows[table], *columns)
    assert set(to_multiset(warehouse.read(RENTALS.quarantine), "violation")) == {
        ("unknown_customer",),
        ("unknown_inventory",),
    }
    assert set(to_multiset(warehouse.read(RENTERS), "balance_due")) == {(0,)}
    for table in load.OUTPUTS:
        assert warehouse.pointer().tables[table.name].schema == table.schema.jsonValue()
        assert warehouse.read(table).isEmpty()


def test_load_writes_nothing_on_schema_mismatch(spark, tmp_path):
    invalid_payments = Table(
        "payments", PAYMENTS.ddl.replace("decimal(10,2)", "double")
    )
    data_dir = write_tables(
        tmp_path, {table: [] for table in (*load.INPUTS[:-1], invalid_payments)}
    )
    with pytest.raises(SchemaMismatch, match="payments: amount"):
        queries.rental_tables_load(spark, data_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
