"""Test that files whose column types differ from the schema are read losslessly or rejected, at any file count."""

import os
from datetime import date, datetime
from decimal import Decimal
from uuid import UUID

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.budget import queries as budget
from tallyhouse.budget.tables import BUDGETS, EXPENSES
from tallyhouse.sources.tables import FolderSource, SchemaMismatch, Table, read_period
from tallyhouse.streaming.queries import stream_budget_remaining
from tests.event_log import logged_work
from tests.support import to_multiset, money, settings, to_arrow, write_tables

SALES = Table(
    "sales",
    """sale_id bigint, amount decimal(10,2), due date, sold_at timestamp_ntz, is_open tinyint, note string,
    weights array<double>""",
    dated_by="sold_at",
    month="sold_month",
)
SALE = (7, money("1.5"), date(2025, 4, 1), datetime(2025, 4, 1), 1, "a", (0.5,))
INCOMPATIBLE_COLUMNS = {
    "sale_id": pa.array([Decimal("7.00")], pa.decimal128(12, 2)),
    "amount": pa.array([Decimal("1.505")], pa.decimal128(10, 3)),
    "due": pa.array([20250401], pa.int32()),
    "sold_at": pa.array(
        [datetime(2025, 3, 31, 22)], pa.timestamp("us", "Europe/Madrid")
    ),
    "is_open": pa.array([257], pa.int32()),
    "note": pa.array([UUID(int=1).bytes], pa.uuid()),
    "weights": pa.array([["0.5"]]),
}
NARROWER_COLUMNS = {
    "sale_id": pa.array([7], pa.int16()),
    "amount": pa.array([Decimal("1.5")], pa.decimal128(4, 1)),
    "sold_at": pa.array([date(2025, 4, 1)]),
    "note": pa.array([b"a"]),
    "weights": pa.array([[0.5]], pa.list_(pa.float32())),
}


def write_files(directory, n_files, overrides, table=SALES, row=SALE):
    """Write single-row Parquet files. ``overrides`` maps a file index to the columns to replace or add in that file."""
    directory.mkdir(parents=True)
    base_table = to_arrow(table, [row])
    for file_index in range(n_files):
        columns = dict(
            zip(base_table.column_names, base_table.columns)
        ) | overrides.get(file_index, {})
        pq.write_table(
            pa.table(columns),
            directory / f"{file_index:04d}.parquet",
            store_decimal_as_integer=True,
        )


@pytest.mark.parametrize("n_files", [2, 40])
@pytest.mark.parametrize("column", INCOMPATIBLE_COLUMNS)
def test_incompatible_column_type_is_rejected(spark, tmp_path, column, n_files):
    write_files(
        tmp_path / "sales.parquet", n_files, {1: {column: INCOMPATIBLE_COLUMNS[column]}}
    )
    with pytest.raises(SchemaMismatch, match=f"0001.parquet holds {column} as "):
        FolderSource(spark, str(tmp_path)).read(SALES)


@pytest.mark.parametrize("n_files", [3, 40])
def test_narrower_types_are_widened_and_undeclared_columns_are_ignored(
    spark, tmp_path, n_files
):
    nanosecond_timestamps = pa.array([1], pa.timestamp("ns"))
    overrides = {
        0: {"extra": INCOMPATIBLE_COLUMNS["note"]},
        1: NARROWER_COLUMNS | {"extra": nanosecond_timestamps},
        2: {"EXTRA": pa.array(["a"])},
    }
    write_files(tmp_path / "sales.parquet", n_files, overrides)
    with settings(spark, {"spark.sql.parquet.inferTimestampNTZ.enabled": "false"}):
        assert to_multiset(FolderSource(spark, str(tmp_path)).read(SALES)) == {
            SALE: n_files
        }


@pytest.mark.parametrize("n_files", [2, 40])
def test_column_names_are_case_insensitive(spark, tmp_path, n_files):
    write_files(tmp_path / "sales.parquet", n_files - 1, {})
    write_tables(tmp_path, {Table(SALES.name, SALES.ddl.upper()): [SALE]})
    assert to_multiset(FolderSource(spark, str(tmp_path)).read(SALES)) == {
        SALE: n_files
    }


@pytest.mark.parametrize("n_files", [2, 40])
@pytest.mark.parametrize("size", [0, 100])
def test_truncated_file_is_rejected(spark, tmp_path, n_files, size):
    write_files(tmp_path / "sales.parquet", n_files, {})
    # Simulate a corrupt file.
    os.truncate(tmp_path / "sales.parquet" / "0001.parquet", size)
    with pytest.raises(
        SchemaMismatch, match="0001.parquet is not a whole Parquet file"
    ):
        FolderSource(spark, str(tmp_path)).read(SALES)


@pytest.mark.parametrize("n_files", [2, 20])
def test_read_period_validates_only_matching_month_partitions(spark, tmp_path, n_files):
    db = FolderSource(spark, str(tmp_path / "100% it's"))
    directory = tmp_path / "100% it's" / "sales.parquet"
    write_files(directory / "sold_month=2025-04-01", n_files, {})
    write_files(
        directory / "sold_month=2025-03-01",
        n_files,
        {1: {"due": INCOMPATIBLE_COLUMNS["due"]}},
    )
    pq.write_table(
        to_arrow(SALES, [SALE]),
        directory / "sold_month=2025-04-01" / "copy [1].parquet",
    )
    assert read_period(db, SALES, date(2025, 4, 1)).count() == n_files + 1
    with pytest.raises(
        SchemaMismatch, match="2025-03-01/0001.parquet holds due as int, not date"
    ):
        read_period(db, SALES, date(2025, 3, 31))


def test_valid_files_pass_schema_validation_without_reading_rows(spark, tmp_path):
    write_files(tmp_path / "sales.parquet", 200, {})
    with logged_work(spark) as metrics:
        FolderSource(spark, str(tmp_path)).read(SALES)
    assert metrics.rows_read == metrics.rows_shuffled == 0


@pytest.mark.parametrize("job", [budget.daily_budget_summary, stream_budget_remaining])
def test_type_mismatch_in_one_of_many_files_fails_job_before_writing(
    spark, tmp_path, job
):
    write_files(
        tmp_path / "expenses.parquet",
        1000,
        {617: {"spent_at": INCOMPATIBLE_COLUMNS["sold_at"]}},
        EXPENSES,
        {},
    )
    with pytest.raises(
        SchemaMismatch,
        match="0617.parquet holds spent_at as timestamp, not timestamp_ntz",
    ):
        job(spark, write_tables(tmp_path, {BUDGETS: []}), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
