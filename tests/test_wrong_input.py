"""Tests that jobs either handle unexpected input correctly or reject it, and never silently misread it."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.budget import queries as budget
from tallyhouse.budget.tables import BUDGETS, EXPENSES
from tallyhouse.fleet.cars import CARS
from tallyhouse.fleet.queries import car_load
from tallyhouse.sources.feed import CHANGE_FEED
from tallyhouse.sources.tables import FolderSource, SchemaMismatch, Table
from tallyhouse.sources.warehouse import SourceConflict, Warehouse
from tallyhouse.streaming.budget import validate_calls, read_validated_calls
from tallyhouse.streaming.queries import stream_budget_remaining
from tallyhouse.university.queries import enrolment_load
from tallyhouse.university.tables import ENROLMENTS
from tests.event_log import logged_work
from tests.support import to_multiset, calls, money, settings, to_arrow, write_tables


def with_column_renamed(table, column):
    return Table(table.name, table.ddl.replace(f"{column} ", "renamed "))


@pytest.mark.parametrize(
    ("job", "table", "column"),
    [
        (budget.expense_posting, CHANGE_FEED, "amount"),
        (budget.expense_posting, BUDGETS, "amount"),
        (stream_budget_remaining, EXPENSES, "amount"),
        (enrolment_load, ENROLMENTS, "start_year"),
        (car_load, CARS, "km"),
    ],
)
def test_missing_column_fails_job_before_writing(
    spark, tmp_path, awkward_rows, job, table, column
):
    other_tables = {
        other: rows for other, rows in awkward_rows.items() if other is not table
    }
    data_dir = write_tables(
        tmp_path,
        other_tables
        | {with_column_renamed(table, column): awkward_rows.get(table, [{}])},
    )
    with pytest.raises(SchemaMismatch, match=column):
        job(spark, data_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_column_missing_from_one_file_fails_report(spark, tmp_path):
    for table in (
        BUDGETS,
        EXPENSES,
        EXPENSES,
        with_column_renamed(EXPENSES, "amount"),
        EXPENSES,
    ):
        data_dir = write_tables(tmp_path, {table: []})
    with pytest.raises(SchemaMismatch, match="lacks amount"):
        budget.budget_balances(spark, data_dir)


def write_expenses(root, n_files, bad=None, column="amount"):
    """Write budgets, a change feed and single-row expense files, omitting ``column`` from the file at index ``bad``."""
    table_dir = root / "expenses.parquet"
    expense = to_arrow(EXPENSES, [{"budget_id": 1, "amount": money("1")}])
    table_dir.mkdir(parents=True)
    for index in range(n_files):
        pq.write_table(
            expense.drop_columns(column) if index == bad else expense,
            table_dir / f"{index:04d}.parquet",
        )
    return write_tables(
        root,
        {
            BUDGETS: [{"budget_id": 1}],
            CHANGE_FEED: calls(("budget_delete", {"budget_id": 1})),
        },
    )


@pytest.mark.parametrize(
    ("job", "bad", "column"),
    [
        (budget.budget_balances, 517, "amount"),
        (budget.budget_balances, 0, "budget_id"),
        (budget.budget_delete_guarded, 998, "spent_at"),
        (budget.daily_budget_summary, 0, "amount"),
        (stream_budget_remaining, 3, "amount"),
    ],
)
def test_one_invalid_file_among_many_fails_job_before_table_scan(
    spark, tmp_path, job, bad, column
):
    data_dir = write_expenses(tmp_path / "it's here", 1000, bad, column)
    output_args = [] if job is budget.budget_balances else [str(tmp_path / "out")]
    with logged_work(spark) as metrics, pytest.raises(
        SchemaMismatch, match=f"{bad:04d}.parquet lacks {column}"
    ):
        job(spark, data_dir, *output_args)
    assert metrics.rows_read == 0 or job is budget.budget_delete_guarded
    assert not (tmp_path / "out").exists()


def test_schema_validation_of_many_files_reads_no_rows_and_ignores_reader_config(
    spark, tmp_path
):
    lenient_conf = {
        "spark.sql.files.ignoreCorruptFiles": "true",
        "spark.sql.parquet.enableVectorizedReader": "false",
    }
    with settings(spark, lenient_conf):
        with logged_work(spark) as metrics:
            expenses_df = FolderSource(
                spark, write_expenses(tmp_path / "sound", 40)
            ).read(EXPENSES)
        with pytest.raises(SchemaMismatch):
            FolderSource(spark, write_expenses(tmp_path / "unsound", 40, bad=7)).read(
                EXPENSES
            )
        assert {key: spark.conf.get(key) for key in lenient_conf} == lenient_conf
    assert metrics.steps and metrics.rows_read == 0
    assert expenses_df.count() == 40


def test_executors_validate_schema_of_table_without_numeric_columns(spark, tmp_path):
    names_table = Table("names", "first string, last string")
    for _ in range(20):
        source = FolderSource(
            spark, write_tables(tmp_path, {names_table: [("", "a"), ("b", None)]})
        )
    with logged_work(spark) as metrics:
        source.read(names_table)
    assert metrics.steps and metrics.rows_read == 0
    write_tables(tmp_path, {with_column_renamed(names_table, "last"): [("c", "d")]})
    with pytest.raises(SchemaMismatch, match="part-20.parquet lacks last"):
        source.read(names_table)


def test_detects_invalid_file_added_after_first_append(spark, tmp_path):
    feed = calls(("expense_insert", {"budget_id": 1, "amount": money("2")}), first_id=2)
    data_dir = write_tables(write_expenses(tmp_path / "in", 2), {CHANGE_FEED: feed})
    budget.expense_posting(spark, data_dir, str(tmp_path / "out"))
    write_tables(data_dir, {with_column_renamed(EXPENSES, "amount"): [{}]})
    with pytest.raises(SchemaMismatch, match="lacks amount"):
        budget.budget_balances(spark, str(tmp_path / "out"))


@pytest.mark.parametrize("n_files", [1, 30])
def test_stream_fails_on_invalid_file_and_resumes_after_fix(spark, tmp_path, n_files):
    def start_query(trigger_interval):
        return validate_calls(
            warehouse,
            FolderSource(spark, data_dir).stream(CHANGE_FEED),
            trigger_interval,
        )

    def write_feed_file(directory, change_id, omit_columns=()):
        directory.mkdir(parents=True, exist_ok=True)
        call = to_arrow(CHANGE_FEED, calls(("budget_insert", {}), first_id=change_id))
        pq.write_table(
            call.drop_columns(list(omit_columns)), directory / f"{change_id}.parquet"
        )

    data_dir = write_tables(tmp_path / "in", {BUDGETS: [], EXPENSES: []})
    feed_dir = tmp_path / "in" / "change_feed.parquet"
    warehouse = Warehouse(spark, tmp_path / "out", data_dir)
    write_feed_file(feed_dir / "delivery=1", 100)
    for change_id in range(n_files):
        write_feed_file(
            tmp_path / "next",
            change_id,
            omit_columns=["change_type"] * (change_id == 0),
        )
    query = start_query("200 milliseconds")
    try:
        query.processAllAvailable()
        (tmp_path / "next").rename(feed_dir / "delivery=2")
        with pytest.raises(
            StreamingQueryException, match="0.parquet lacks change_type"
        ):
            query.awaitTermination(60)
    finally:
        query.stop()
    assert read_validated_calls(warehouse).count() == 1

    write_feed_file(feed_dir / "delivery=2", 0)
    start_query(None).awaitTermination()
    assert read_validated_calls(warehouse).count() == 1 + n_files


def test_rejects_cars_with_ids_in_only_some_files(spark, tmp_path):
    write_tables(
        tmp_path,
        {Table("cars", "make string, model string, km bigint"): [("Seat", "", 1)]},
    )
    with pytest.raises(SchemaMismatch, match="lacks car_id"):
        car_load(spark, write_tables(tmp_path, {CARS: [(40, "Volvo", "V40", 7)]}))


def test_uses_latest_export(spark, tmp_path):
    for day in (1, 2):
        export = {
            BUDGETS: [{"budget_id": key} for key in range(10 * day)],
            EXPENSES: [],
        }
        data_dir = write_tables(tmp_path / f"day {day}", export)
        summary_df = budget.daily_budget_summary(
            spark, data_dir, str(tmp_path / "out"), date(2025, 4, day)
        )
        assert summary_df.first().n_budgets == 10 * day


def test_rejects_new_export_of_table_modified_in_warehouse(spark, tmp_path):
    def run_update(dir_name, change_id, tables):
        feed = calls(
            ("budget_update", {"budget_id": 1, "amount": money(change_id)}),
            first_id=change_id,
        )
        data_dir = write_tables(tmp_path / dir_name, tables | {CHANGE_FEED: feed})
        return (
            budget.budget_update_merge(spark, data_dir, str(tmp_path / "out"))
            .first()
            .amount
        )

    assert run_update("first", 1, {BUDGETS: [{"budget_id": 1}]}) == 1
    with pytest.raises(SourceConflict, match="budgets"):
        run_update("with other budgets", 2, {BUDGETS: [{"budget_id": 2}]})
    assert run_update("only calls", 3, {}) == 3


def test_car_id_assignment_is_idempotent(spark, tmp_path):
    cars_without_ids = Table("cars", "make string, model string, km bigint")
    first_dir = write_tables(tmp_path / "first", {CARS: [(40, "Volvo", "V40", 7)]})
    second_dir = write_tables(
        tmp_path / "second",
        {cars_without_ids: [("Seat", "", 1), ("Seat", "", 1), ("Seat", None, 1)]},
    )
    car_load(spark, first_dir, str(tmp_path / "out"), "first")
    cars = to_multiset(car_load(spark, second_dir, str(tmp_path / "out"), "second"))
    assert [make for _, make, *_ in sorted(cars)] == ["Volvo", "Seat", "Seat"]
    assert (
        to_multiset(car_load(spark, second_dir, str(tmp_path / "out"), "second"))
        == cars
    )
