"""Copy-on-write warehouse tables in plain Parquet. Each write creates a new numbered folder and modifies no other.

A mutable table is partitioned by key range or by month, and a change rewrites only the affected partitions. An
append-only table gets a new folder for each batch. In both cases, reading the table is an ordinary scan of its
current folders, and its metadata does not grow with the number of batches.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from itertools import count, groupby
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.dates import month_of
from tallyhouse.operators.sieve import KeyFilter
from tallyhouse.operators.sizes import has_small_inputs, input_bytes
from tallyhouse.session import clone_session
from tallyhouse.sources import files
from tallyhouse.sources.buckets import with_bucket_metadata
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import (
    SchemaMismatch,
    Table,
    is_partitioned_by_month,
    empty_dataframe,
)

# Session config for the width of a key range. It only applies when a table is first written.
IDS_PER_PARTITION = "spark.tallyhouse.idsPerPartition"
_DEFAULT_IDS_PER_PARTITION = str(2**20)
_DAYS_PER_PARTITION = 128
# Key ranges are assigned round-robin to this many partitions, which caps the partition count for sparse ids.
_MAX_PARTITIONS = 4096
_PARTITION = "key_range"
# A task that copies existing rows also sorts them. This much Parquet can be sorted without spilling.
_BYTES_PER_COPY = 2**24
# Each copy adds a file of changed rows to a month. At this many extra files per month, the partitions are compacted.
_SPARE_FILES = 8


@dataclass(frozen=True)
class TableMetadata:
    """The metadata that a warehouse's pointer stores for one table.

    Attributes:
        partitions: Maps each partition to the number of the folder that holds it.
        appends: Inclusive ranges of consecutive appended folder numbers. An interrupted run leaves a gap.
        source: The table that this one was initialized from, if any. ``in_place`` is set while it is still read directly.
        last_id: The high-water mark of the serial column, or None if it has not been looked up.
    """

    schema: dict
    partitions: dict[str, int] = field(default_factory=dict)
    appends: list[list[int]] = field(default_factory=list)
    source: str | None = None
    in_place: bool = False
    last_folder: int = 0
    last_id: int | None = None
    ids_per_partition: int | None = None


@dataclass(frozen=True)
class Snapshot:
    """An immutable version of a table. A change returns a new snapshot, or this one if there was nothing to write.

    Columns missing from written rows are null. Writes may add columns and widen decimals, but not change types.
    """

    spark: SparkSession
    root: str
    table: Table
    entry: TableMetadata

    def paths(self) -> list[str]:
        """Return the paths of the written partition folders that hold the table's rows."""
        partition_folders = [
            *self.entry.partitions.items(),
            *(("0", number) for number in _expand_ranges(self.entry.appends)),
        ]
        return [
            f"{self._folder(number)}/{_PARTITION}={partition}"
            for partition, number in partition_folders
        ]

    def files(self) -> DataFrame:
        """Return a listing of all of the table's data files."""
        return files.listing(
            self.spark, [self.entry.source] * self.entry.in_place + self.paths()
        )

    def rows(
        self, among: Sequence[str] | None = None, months: Column | None = None
    ) -> DataFrame:
        """Read the table, or only the files listed in ``among``. Source files must contain all columns.

        If the source is partitioned by month, the ``months`` predicate prunes its partitions.
        """
        return reduce(
            DataFrame.unionByName,
            self.scans(among, months) or [empty_dataframe(self.spark, self._schema)],
        )

    def scans(
        self, among: Sequence[str] | None = None, months: Column | None = None
    ) -> list[DataFrame]:
        """Return the individual scans that ``rows`` unions. Each still exposes its file metadata."""
        reader = self.spark.read.schema(self._schema)
        paths = self.paths()
        if self._months:
            # Spark discovers month partitions under only one base path at a time.
            paths_by_base = groupby(sorted(paths), lambda path: path.rpartition("/")[0])
            scans = [
                self.spark.read.load(
                    list(group), "parquet", self._schema, basePath=base
                )
                for base, group in paths_by_base
            ]
            scans = [scan.select(self._schema.names) for scan in scans]
        else:
            scans = [reader.parquet(*paths)] if paths else []
        if self.entry.in_place:
            source_df = reader.parquet(self.entry.source)
            months = (
                months
                if months is not None
                and is_partitioned_by_month(self.spark, self.entry.source, self.table)
                else None
            )
            source_df = with_bucket_metadata(
                self.table.verify_files(source_df, among, months), self.entry.source
            )
            scans.insert(0, source_df if months is None else source_df.filter(months))
        return (
            scans
            if among is None
            else [scan.filter(files.is_from_files(among)) for scan in scans]
        )

    def created(self) -> "Snapshot":
        """Return an empty snapshot. It needs no folder, since the schema is stored in its metadata."""
        return replace(self, entry=TableMetadata(self.entry.schema))

    def replaced(self, df: DataFrame) -> "Snapshot":
        """Overwrite the table with ``df`` and return the resulting snapshot."""
        snapshot, df = self._fitted(df)
        return snapshot._with(partitions={}, appends=[], in_place=False)._written(df)

    def appended(self, df: DataFrame) -> "Snapshot":
        """Append ``df`` and return the resulting snapshot. Its keys must not already exist in the table."""
        return self.merged(df, None) if self._is_partitioned else self._extended(df)

    def merged(
        self, upserts_df: DataFrame | None, deletes_df: DataFrame | None
    ) -> "Snapshot":
        """Upsert ``upserts_df``, delete the keys in ``deletes_df``, and return the resulting snapshot.

        The first change to a source table copies it into partitions. If the table is partitioned by month, deletes
        must include the month, and a row that moves to another month must be deleted from its old one.
        """
        if not self._is_partitioned:
            raise ValueError(f"{self.table.name} can only be appended to")
        upserts_df = (
            empty_dataframe(self.spark, self._schema)
            if upserts_df is None
            else upserts_df
        )
        if not (self.entry.in_place or self.entry.partitions):
            return self._extended(upserts_df)

        (snapshot, upserts_df), key_cols = self._fitted(upserts_df), list(
            self.table.key
        )
        changes_df = upserts_df.withColumn("_stays", F.lit(True))
        if deletes_df is not None:
            changes_df = changes_df.unionByName(
                deletes_df.select(*key_cols, *self._months), allowMissingColumns=True
            )
        changes_df = materialize(changes_df)
        (changed_partitions,) = changes_df.agg(
            F.collect_set(snapshot._partition(changes_df).cast("string"))
        ).first()
        if not changed_partitions:
            return self
        unchanged_partitions = {
            name: number
            for name, number in self.entry.partitions.items()
            if name not in changed_partitions
        }
        affected_snapshot = snapshot._with(
            partitions=dict(
                self.entry.partitions.items() - unchanged_partitions.items()
            )
        )
        return snapshot._with(partitions=unchanged_partitions, in_place=False)._stored(
            affected_snapshot._changed(changes_df)
        )

    def without(self, condition: Column) -> "Snapshot":
        """Return a snapshot without the rows matching ``condition``, rewriting only the folders that contain them."""
        deletes_df = self.rows().filter(condition)
        if self._is_partitioned:
            return self.merged(None, deletes_df)
        # The folder number is null for rows from the source table.
        folder_number = F.regexp_extract(
            F.input_file_name(), rf"/rows-(\d+)/{_PARTITION}=", 1
        ).try_cast("int")
        affected_folders = {
            number
            for (number,) in deletes_df.select(folder_number).distinct().collect()
        }
        if not affected_folders:
            return self
        affected_df = self._with(
            appends=_to_ranges(affected_folders - {None}),
            in_place=None in affected_folders,
        ).rows()
        unchanged_appends = _to_ranges(
            set(_expand_ranges(self.entry.appends)) - affected_folders
        )
        snapshot, remaining_df = self._fitted(
            affected_df.filter(~condition.eqNullSafe(True))
        )
        return snapshot._with(
            appends=unchanged_appends,
            in_place=self.entry.in_place and None not in affected_folders,
        )._written(remaining_df)

    @property
    def _schema(self) -> StructType:
        return StructType.fromJson(self.entry.schema)

    @property
    def _is_partitioned(self) -> bool:
        return bool(self.table.key) and not self.table.append_only

    @property
    def _months(self) -> list[str]:
        """The month partition column as a list, which is empty unless the table's schema declares that column."""
        return [self.table.month] if self.table.month in self.table.schema.names else []

    def _with(self, **changes) -> "Snapshot":
        return replace(self, entry=replace(self.entry, **changes))

    def _folder(self, number: int) -> str:
        return f"{self.root}/{self.table.name}/rows-{number:06d}"

    def _partition(self, df: DataFrame) -> Column:
        """Derive the partition from the month or a date key, as recent days change most, or else from the first id."""
        if self._is_partitioned and self._months:
            return F.zeroifnull(
                F.year(self.table.month) * 100 + F.month(self.table.month)
            )
        key_by_type = {
            df.schema[name].dataType.typeName(): name
            for name in reversed(self.table.key)
        }
        if self._is_partitioned and "date" in key_by_type:
            return F.expr(
                f"pmod(unix_date({key_by_type['date']}) div {_DAYS_PER_PARTITION}, {_MAX_PARTITIONS})"
            )
        if self._is_partitioned and "long" in key_by_type:
            return F.expr(
                f"pmod({key_by_type['long']} div {self.entry.ids_per_partition}, {_MAX_PARTITIONS})"
            )
        return F.lit(0)

    def _fitted(self, df: DataFrame) -> tuple["Snapshot", DataFrame]:
        """Return the snapshot and ``df`` with their schemas merged. Generate ids if the serial column is missing."""
        serial_col = self.table.serial
        last_id = serial_col and self._last_id()
        if serial_col and serial_col not in df.columns:
            # Allowing gaps in the ids avoids a sort. A retried task replaces its whole output, so they stay unique.
            df = df.withColumn(
                serial_col, F.monotonically_increasing_id() + last_id + 1
            )
        df = empty_dataframe(self.spark, self._schema).unionByName(
            df, allowMissingColumns=True
        )
        for month_col in self.table.month_of(df):
            df = df.withColumn(month_col, month_of(self.table.dated_by))
        for old_field, new_field in zip(self._schema, df.schema):
            if old_field.dataType.typeName() != new_field.dataType.typeName():
                raise SchemaMismatch(
                    f"{self.table.name}: cannot write {new_field.simpleString()} to {old_field.simpleString()}"
                )
        ids_per_partition = self.entry.ids_per_partition or int(
            self.spark.conf.get(IDS_PER_PARTITION, _DEFAULT_IDS_PER_PARTITION)
        )
        return (
            self._with(
                schema=df.schema.jsonValue(),
                last_id=last_id,
                ids_per_partition=ids_per_partition,
            ),
            df,
        )

    def _last_id(self) -> int:
        """Return the highest id so far. A source may have gained higher ids; its statistics narrow the scan for them."""
        serial_col = self.table.serial
        known_max_id = self.entry.last_id or 0
        if not self.entry.in_place:
            return known_max_id
        df = self.rows()
        if not known_max_id and not has_small_inputs(df):
            known_max_id = _max_or_zero(
                self.rows(
                    among=self.files().agg(F.max_by("file_path", "modified")).first()
                ),
                serial_col,
            )
        return max(
            known_max_id,
            _max_or_zero(df.filter(F.col(serial_col) > known_max_id), serial_col),
        )

    def _extended(self, df: DataFrame) -> "Snapshot":
        """Append ``df`` without rewriting existing data. Its columns are merged into the schema even if it is empty."""
        snapshot, df = self._fitted(df)
        new_snapshot = snapshot._written(df)
        return (
            self
            if new_snapshot is snapshot and df.columns == self._schema.names
            else new_snapshot
        )

    def _written(self, df: DataFrame) -> "Snapshot":
        """Partition ``df``, write it to a new folder, and return the resulting snapshot."""
        return self._stored(self._laid_out(df))

    def _stored(self, partitioned_df: DataFrame) -> "Snapshot":
        """Like ``_written``, for rows that are already partitioned. Skips folders left by interrupted runs."""
        folder_number = next(
            n
            for n in count(self.entry.last_folder + 1)
            if not files.exists(self.spark, self._folder(n))
        )
        folder = files.NewFolder(self.spark, self._folder(folder_number))
        partitioned_df.write.partitionBy(_PARTITION, *self._months).parquet(
            folder.path, mode="append", compression="zstd"
        )
        partitions = [
            name.partition("=")[2]
            for name in files.list_folder(self.spark, folder.path)
            if "=" in name
        ]
        if not partitions:
            folder.remove()
            return self

        snapshot = self._with(last_folder=folder_number)
        if self.table.serial:
            written_df = self.spark.read.schema(
                partitioned_df.drop(_PARTITION).schema
            ).parquet(folder.path)
            snapshot = snapshot._with(
                last_id=max(
                    self.entry.last_id, _max_or_zero(written_df, self.table.serial)
                )
            )
        if self._is_partitioned:
            return snapshot._with(
                partitions=self.entry.partitions
                | dict.fromkeys(partitions, folder_number)
            )
        return snapshot._with(
            appends=_to_ranges([*_expand_ranges(self.entry.appends), folder_number])
        )

    def _laid_out(self, df: DataFrame) -> DataFrame:
        """Arrange ``df`` to produce few files per partition, sorted by key to enable data skipping."""
        df = df.withColumn(_PARTITION, self._partition(df))
        if self._months:
            rebalanced_df = df.hint("rebalance", *self._months)
            return rebalanced_df.sortWithinPartitions(
                _PARTITION, *self._months, *self.table.key
            )
        if not self._is_partitioned:
            return df
        rebalanced_df = df if has_small_inputs(df) else df.hint("rebalance", _PARTITION)
        return rebalanced_df.sortWithinPartitions(_PARTITION, *self.table.key)

    def _changed(self, changes_df: DataFrame) -> DataFrame:
        """Return the table's rows with ``changes_df`` applied, partitioned and sorted for writing.

        In large month partitions, rows that cannot match any change are copied from file to file without a shuffle.
        """
        df = self.rows()
        sort_cols = [_PARTITION, *self._months, *self.table.key]
        if not self._is_worth_copying(df):
            return self._overlaid(df, changes_df, sort_cols).sortWithinPartitions(
                *sort_cols
            )
        copy_session = clone_session(
            self.spark, {"spark.sql.files.maxPartitionBytes": str(_BYTES_PER_COPY)}
        )
        key_filter = KeyFilter(changes_df, self.table.key[0])
        unchanged_df = key_filter.others(
            replace(self, spark=copy_session).rows()
        ).withColumn(_PARTITION, self._partition(df))
        return (
            self._overlaid(key_filter.passing(df), changes_df, sort_cols)
            .unionByName(unchanged_df)
            .sortWithinPartitions(*sort_cols)
        )

    def _is_worth_copying(self, df: DataFrame) -> bool:
        has_id_key = df.schema[self.table.key[0]].dataType.typeName() == "long"
        if (
            self.entry.in_place
            or not (self._months and self.entry.partitions and has_id_key)
            or has_small_inputs(df)
        ):
            return False
        return len(df.inputFiles()) < input_bytes(
            df
        ) // _BYTES_PER_COPY + _SPARE_FILES * len(self.entry.partitions)

    def _overlaid(
        self, df: DataFrame, changes_df: DataFrame, sort_cols: list[str]
    ) -> DataFrame:
        """Merge changes by key, reusing the shuffle and sort that the write needs anyway. Null keys never match."""
        combined_df = changes_df.fillna(False, "_stays").unionByName(
            df, allowMissingColumns=True
        )
        partitioned_df = combined_df.withColumn(
            _PARTITION, self._partition(combined_df)
        ).repartitionByRange(*sort_cols)
        has_key = reduce(and_, (F.col(name).isNotNull() for name in self.table.key))
        is_changed = has_key & (
            F.count("_stays").over(Window.partitionBy(*sort_cols)) > 0
        )
        return (
            partitioned_df.withColumn("_stays", F.coalesce("_stays", ~is_changed))
            .filter("_stays")
            .drop("_stays")
        )


def _to_ranges(numbers: Iterable[int]) -> list[list[int]]:
    """Collapse consecutive ``numbers`` into inclusive ``[first, last]`` ranges."""
    ranges = []
    for number in sorted(numbers):
        if ranges and ranges[-1][1] == number - 1:
            ranges[-1][1] = number
        else:
            ranges.append([number, number])
    return ranges


def _expand_ranges(ranges: list[list[int]]) -> list[int]:
    return [number for first, last in ranges for number in range(first, last + 1)]


def _max_or_zero(df: DataFrame, column_name: str) -> int:
    return max(df.agg(F.max(column_name)).first()[0] or 0, 0)
