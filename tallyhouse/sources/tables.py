"""Table definitions and read-only table sources."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import cached_property
from itertools import groupby
from operator import itemgetter
from typing import Protocol, runtime_checkable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.dates import between, month_overlaps_period
from tallyhouse.sources import files
from tallyhouse.sources.buckets import with_bucket_metadata
from tallyhouse.sources.footers import find_incompatible_file

# Metadata column that identifies the source file. Only set on the first row of each streamed file.
ORIGIN = "_origin"


class SchemaMismatch(ValueError):
    """A stored table is missing a declared column or stores it with a different type."""


class MissingTable(LookupError):
    """A required input table does not exist."""


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, schema and constraints.

    Attributes:
        ddl: Column definitions, as in ``CREATE TABLE``.
        key: Primary key columns, which are non-null and unique in combination.
        serial: A column that is filled with generated unique ids when rows are written without it.
        required: Additional columns that must not be null.
        max_lengths: The maximum length of each string column, in code points.
        parents: Maps each foreign key column to the table it references.
        is_input: Whether the table must be supplied or loaded. All other warehouse tables start empty.
        append_only: Whether rows are never updated or deleted by key. Implied if there is no key.
        dated_by: The timestamp column used for date range filters.
        month: The date column, declared or not, by which the table may be partitioned. It must contain the first
            day of the month of ``dated_by``.
    """

    name: str
    ddl: str
    key: tuple[str, ...] = ()
    serial: str | None = None
    required: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    parents: Mapping[str, "Table"] = field(default_factory=dict)
    is_input: bool = False
    append_only: bool = False
    dated_by: str | None = None
    month: str | None = None

    @cached_property
    def schema(self) -> StructType:
        """The declared schema."""
        return StructType.fromDDL(self.ddl)

    @cached_property
    def quarantine(self) -> "Table":
        """The quarantine table for rows that violate this table's constraints during a load."""
        return Table(f"{self.name}_quarantine", f"{self.ddl}, violation string")

    def verify(self, df: DataFrame, needs_serial: bool = True) -> DataFrame:
        """Validate the declared columns and their types, and return ``df``. Extra columns are allowed."""
        actual_types = ({} if needs_serial else {self.serial: "bigint"}) | dict(
            df.dtypes
        )
        mismatches = [
            f"{column.name} should be {column.dataType.simpleString()}, is {actual_types.get(column.name, 'missing')}"
            for column in self.schema
            if actual_types.get(column.name) != column.dataType.simpleString()
        ]
        if mismatches:
            raise SchemaMismatch(f"{self.name}: {'; '.join(mismatches)}")
        return df

    def verify_files(
        self,
        scan: DataFrame,
        file_paths: Sequence[str] | None = None,
        partitions: Column | None = None,
    ) -> DataFrame:
        """Validate each Parquet file against the schema and return ``scan``. See ``find_incompatible_file``."""
        if mismatch := find_incompatible_file(
            scan, self.schema.names, file_paths, partitions
        ):
            raise SchemaMismatch(f"{self.name}: {' '.join(mismatch)}")
        return scan

    def month_of(self, df: DataFrame) -> list[str]:
        """Return a list with the name of the ``month`` column if ``df`` has it, or an empty list otherwise."""
        return [self.month] if (self.month, "date") in df.dtypes else []

    def period(
        self, df: DataFrame, start: date | None = None, end: date | None = None
    ) -> DataFrame:
        """Filter ``df`` to rows dated from ``start`` (inclusive) to ``end`` (exclusive). None means unbounded.

        Spark cannot prune partitions from a filter on the timestamp. If the data is partitioned by month,
        a matching partition filter is added so that files of other months are never opened.
        """
        df = df.filter(between(self.dated_by, start, end))
        return (
            df.filter(month_overlaps_period(self.month, start, end))
            if self.month_of(df)
            else df
        )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can eliminate from joins and unions."""
    null_exprs = [
        f"CAST(NULL AS {column.dataType.simpleString()}) AS `{column.name}`"
        for column in schema
    ]
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def is_partitioned_by_month(spark: SparkSession, location: str, table: Table) -> bool:
    """Return whether ``table`` is partitioned by month at ``location``, without opening any files."""
    names = files.list_folder(spark, location) if files.exists(spark, location) else []
    return any(re.fullmatch(rf"{table.month}=\d{{4}}-\d\d-01", name) for name in names)


class Tables(Protocol):
    """A source that reports can read tables from."""

    def read(self, table: Table) -> DataFrame:
        """Read all rows of ``table``."""


@runtime_checkable
class MonthlyTableSource(Protocol):
    """A source that validates files before reading them, and therefore needs the month filter up front."""

    def read_months(self, table: Table, month_filter: Column) -> DataFrame:
        """Read at least the rows matching ``month_filter``, a predicate on the table's month column."""


@dataclass(frozen=True)
class FolderSource:
    """A folder with one Parquet file or directory per table, named ``<table>.parquet``."""

    spark: SparkSession
    path: str

    def location(self, table: Table) -> str:
        """Return the path of ``table``."""
        return f"{self.path}/{table.name}.parquet"

    def holds(self, table: Table) -> bool:
        """Return whether ``table`` exists in this folder."""
        return files.exists(self.spark, self.location(table))

    def read(self, table: Table) -> DataFrame:
        """Read the declared columns of ``table``, plus its month column if it is partitioned by month.

        Raises ``SchemaMismatch`` if any file is missing a column or stores it with an incompatible type.
        """
        return self.read_months(table, None)

    def read_months(self, table: Table, month_filter: Column | None) -> DataFrame:
        """Like ``read``, but if partitioned by month, only validate and read partitions matching ``month_filter``."""
        scan = self.spark.read.schema(table.ddl).parquet(self._existing(table))
        partition_cols = [
            name for name in table.month_of(scan) if name not in table.schema.names
        ]
        month_filter = month_filter if partition_cols else None
        df = with_bucket_metadata(
            table.verify_files(scan, partitions=month_filter), self.location(table)
        )
        df = df if month_filter is None else df.filter(month_filter)
        return (
            df
            if df.columns == table.schema.names
            else df.select(*table.schema.names, *partition_cols)
        )

    def read_stored(self, table: Table) -> DataFrame:
        """Read ``table`` with its stored schema. Each declared column must be in all files or in none."""
        df = self.spark.read.parquet(self._existing(table))
        if not set(table.schema.names) <= set(map(str.lower, df.columns)):
            df = self.spark.read.parquet(self.location(table), mergeSchema=True)
        return table.verify_files(df)

    def read_verified(self, table: Table) -> DataFrame:
        """Read all stored columns of ``table``. Raises ``SchemaMismatch`` if they conflict with the declared schema."""
        df = self.read_stored(table)
        # Spark infers partition column types from directory names, so the declared types take precedence.
        partition_cols = re.findall(
            "/([^/=]+)=", df._jdf.inputFiles()[0].partition(f"/{table.name}.parquet")[2]
        )
        casts = {
            name: F.col(name).cast(table.schema[name].dataType)
            for name in {*partition_cols} & {*table.schema.names}
        }
        return table.verify(df.withColumns(casts) if casts else df)

    def stream(self, table: Table, files_per_batch: int | None = None) -> DataFrame:
        """Read ``table`` as a stream that picks up files added to its directory.

        Existing files are validated immediately. ``validate_batch_schema`` needs the ``ORIGIN`` column for later ones.
        """
        reader = self.spark.readStream.schema(self.read(table).schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # By default Spark skips files last modified more than a week before the newest one.
        reader = reader.option("maxFileAge", "36500d")
        # Partition discovery requires a plain path, while a single file is only accepted as a glob.
        location = self.location(table)
        path = (
            location
            if files.is_folder(self.spark, location)
            else f"{self.path}/{{{table.name}.parquet}}"
        )
        source = F.lit([location, table.name, table.ddl]).alias("source")
        origin = F.when(
            F.col("_metadata.row_index") == 0, F.struct(source, "_metadata.file_path")
        )
        return reader.parquet(path).select(*table.schema.names, origin.alias(ORIGIN))

    def _existing(self, table: Table) -> str:
        if not self.holds(table):
            raise MissingTable(f"there is no {self.location(table)}")
        return self.location(table)


def read_period(
    source: Tables, table: Table, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Read a date range of a table. If it is partitioned by month, even the footers of other months are skipped."""
    df = (
        source.read_months(table, month_overlaps_period(table.month, start, end))
        if isinstance(source, MonthlyTableSource)
        else source.read(table)
    )
    return table.period(df, start, end)


def validate_batch_schema(batch: DataFrame) -> DataFrame:
    """Validate a micro-batch's files and drop ``ORIGIN``. Raises ``SchemaMismatch`` if a file is incompatible."""
    if ORIGIN in batch.columns:
        # Collects only one row per file in the batch.
        origins = sorted(
            batch.filter(f"{ORIGIN} IS NOT NULL").select(f"{ORIGIN}.*").collect()
        )
        for (location, name, ddl), table_origins in groupby(origins, itemgetter(0)):
            scan = batch.sparkSession.read.schema(ddl).parquet(location)
            Table(name, ddl).verify_files(scan, [uri for _, uri in table_origins])
    return batch.drop(ORIGIN)


def read_optional_table(
    spark: SparkSession, folder: str | None, table: Table
) -> DataFrame | None:
    """Read ``table`` from ``folder``, or return None if no folder is given."""
    return FolderSource(spark, str(folder)).read(table) if folder else None


@dataclass(frozen=True)
class CatalogSource:
    """A table source backed by a namespace in any of the session's catalogs, such as a metastore or JDBC."""

    spark: SparkSession
    namespace: str

    def read(self, table: Table) -> DataFrame:
        """Read the declared columns of ``table``, cast to their declared types, plus its month column if present."""
        df = self.spark.table(f"{self.namespace}.{table.name}")
        partition_cols = [
            name for name in table.month_of(df) if name not in table.schema.names
        ]
        return df.select(
            *(F.col(column.name).cast(column.dataType) for column in table.schema),
            *partition_cols,
        )


class DataFrameSource:
    """A table source backed by existing DataFrames, keyed by table name."""

    def __init__(self, **frames: DataFrame):
        self._frames = frames

    def read(self, table: Table) -> DataFrame:
        """Return the DataFrame registered for ``table``."""
        return self._frames[table.name]
