"""Test helpers for building small tables and comparing results."""

from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.crosscheck import load_expected_sql
from tallyhouse.operators.skew import MIN_HOT_ROWS_CONF
from tallyhouse.sources import files
from tallyhouse.sources.tables import DataFrameSource, Table

# Force large-table query plans: disable broadcast joins and partition coalescing, and split hot keys.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
    MIN_HOT_ROWS_CONF: "3",
}


def money(text):
    return None if text is None else Decimal(text).quantize(Decimal("0.01"))


def schema_of(table):
    return table.schema if isinstance(table, Table) else StructType.fromDDL(table)


def to_arrow(table, rows):
    """Build an Arrow table from dicts (missing columns are null) or tuples (all columns required)."""
    schema = to_arrow_schema(schema_of(table))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_dataframe(spark, table, rows):
    return spark.createDataFrame(to_arrow(table, rows), schema_of(table))


def make_dataframe_source(spark, tables):
    return DataFrameSource(
        **{
            table.name: make_dataframe(spark, table, rows)
            for table, rows in tables.items()
        }
    )


def write_tables(data_dir, tables):
    """Append one Parquet file to each table's directory and return `data_dir` as a string."""
    for table, rows in tables.items():
        table_dir = Path(data_dir) / f"{table.name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            to_arrow(table, rows),
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(data_dir)


def calls(*requests, first_id=1):
    """Build change feed rows, one minute apart, from (change type, arguments) pairs."""
    return [
        {
            "change_id": change_id,
            "changed_at": datetime(2025, 5, 1) + timedelta(minutes=change_id),
            "change_type": kind,
        }
        | arguments
        for change_id, (kind, arguments) in enumerate(requests, start=first_id)
    ]


def to_multiset(rows, *columns):
    """Convert a DataFrame, an Arrow table, or a list of dicts or tuples to a multiset of tuples."""
    if hasattr(rows, "toArrow"):
        rows = (rows.select(*columns) if columns else rows).toArrow()
    if isinstance(rows, pa.Table):
        rows = rows.to_pylist()
    return Counter(
        (
            _to_hashable([row[name] for name in columns or row])
            if isinstance(row, dict)
            else row
        )
        for row in rows
    )


def _to_hashable(value):
    return tuple(map(_to_hashable, value)) if isinstance(value, list) else value


def connect_duckdb(data_dir):
    """Return a DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def assert_matches_sql(entry_point, result, data_dir, check_types=True):
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    expected = (
        connect_duckdb(data_dir).sql(load_expected_sql(entry_point)).to_arrow_table()
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types or not check_types
    assert to_multiset(actual) == to_multiset(expected)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, values):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stopped(at_publish=1, after=False):
    """Simulate a job crash just before or after publish number `at_publish`, and expect the block to raise."""
    original_move, move_counter = files.move, count(1)

    def failing_move(*args):
        if next(move_counter) < at_publish:
            return original_move(*args)
        if after:
            original_move(*args)
        raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(files, "move", failing_move)
        yield


def list_file_mtimes(root_dir):
    """Map every path under `root_dir` to its modification time, or to False if it is not a file."""
    return {
        path: path.is_file() and path.stat().st_mtime_ns
        for path in Path(root_dir).rglob("*")
    }


def corrupt_files(paths):
    """Overwrite Parquet files with invalid bytes so that any attempt to read them fails."""
    paths = list(paths)
    assert paths
    for path in paths:
        path.write_bytes(b"?" * path.stat().st_size)
