"""Warehouse storage with atomic, exactly-once commits for job runs.

A run writes Parquet to new folders only, then commits by replacing a small manifest file that lists the current
folders of every table. Until then readers see the previous snapshot, and a restarted job treats its run as
incomplete. Only one job may write at a time.
"""

import json
import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from functools import partial
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.session import run_concurrently
from tallyhouse.sources import files
from tallyhouse.sources.scratch import (
    materialize,
    create_scratch_folder,
    short_lived_scratch,
)
from tallyhouse.sources.snapshot import TableMetadata, Snapshot
from tallyhouse.sources.tables import (
    FolderSource,
    MissingTable,
    Table,
    Tables,
    is_partitioned_by_month,
)

log = logging.getLogger(__name__)

MANIFEST_FILE = "_current.json"


class ConcurrentChange(RuntimeError):
    """Another run has published since this one began. Nothing was published; rerun the job."""


class SourceConflict(ValueError):
    """The source folder contains a table that the warehouse already sourced from another folder and modified."""


@dataclass(frozen=True)
class Manifest:
    """The published state of a warehouse: its tables, each stream's last batch id, and the run that published it.

    ``in_step`` maps each table to the derived tables in sync with it, and the source file version each reflects.
    """

    number: int = 0
    source_dir: str | None = None
    tables: dict[str, TableMetadata] = field(default_factory=dict)
    streams: dict[str, int] = field(default_factory=dict)
    last_run: str | None = None
    in_step: dict[str, dict[str, str]] = field(default_factory=dict)


class Warehouse:
    """A set of tables that jobs write to.

    Args:
        root: The output folder. It need not exist.
        source_dir: The ``FolderSource`` path for tables that no job has modified. Defaults to that of the
            last run. A table that jobs only append to is read in place, so its source files must be retained.
    """

    def __init__(self, spark: SparkSession, root: str, source_dir: str | None = None):
        self.spark = spark
        self.root = files.qualify_path(spark, str(root))
        self._source_dir = source_dir and files.qualify_path(spark, str(source_dir))
        self._unchanged: dict[str, TableMetadata] = {}

    def read(self, table: Table) -> DataFrame:
        """Read the latest published version of ``table``. Later runs do not affect the returned DataFrame."""
        return self.current().read(table)

    def current(self) -> Tables:
        """Return the latest published state, for consistent reads across multiple tables."""
        return self.begin()

    def folders(self, table: Table) -> list[str]:
        """Return the table's Parquet folders in the warehouse, for external tools to read."""
        return self.snapshot(self.pointer(), table).paths()

    def begin(self, job_name: str | None = None, label: date | str = "") -> "Run":
        """Start a run from the latest published state.

        A run with a ``job_name`` is recorded together with its ``label``, such as its run time. If it has already
        been published, ``done`` is set on the result.
        """
        manifest = self.pointer()
        run_name = job_name and f"{job_name} {label}".strip()
        done = bool(run_name) and (
            run_name == manifest.last_run
            or files.exists(self.spark, self._record(run_name))
        )
        if done:
            log.info("%s has finished before", run_name)
        return Run(
            self, replace(manifest, last_run=run_name), done, is_recorded=bool(run_name)
        )

    def begin_batch(self, stream: str, batch_id: int) -> "Run":
        """Start a run for a stream's micro-batch. It is ``done`` if this or a later batch was already published."""
        manifest = self.pointer()
        done = manifest.streams.get(stream, -1) >= batch_id
        return Run(
            self,
            replace(
                manifest, streams=manifest.streams | {stream: batch_id}, last_run=None
            ),
            done,
            True,
        )

    def pointer(self) -> Manifest:
        """Load the latest manifest, with the source folder that is currently in effect."""
        path = f"{self.root}/{MANIFEST_FILE}"
        if not files.exists(self.spark, path):
            return Manifest(source_dir=self._source_dir)
        data = json.loads(files.read_text(self.spark, path))
        data["tables"] = {
            name: TableMetadata(**entry) for name, entry in data["tables"].items()
        }
        if self._source_dir not in (None, self.root):
            data["source_dir"] = self._source_dir
        return Manifest(**data)

    def advance(self, manifest: Manifest) -> None:
        """Publish an updated copy of the current manifest.

        The previous run is first recorded in its own marker file, so the manifest need not list every run.
        """
        current = self.pointer()
        if current.number != manifest.number:
            raise ConcurrentChange(f"another run has written to {self.root} meanwhile")
        if current.last_run:
            files.write_text(
                self.spark, self._record(current.last_run), current.last_run
            )
        temp_path = f"{self.root}/{MANIFEST_FILE}.draft"
        files.write_text(
            self.spark,
            temp_path,
            json.dumps(asdict(replace(manifest, number=manifest.number + 1))),
        )
        files.move(self.spark, temp_path, f"{self.root}/{MANIFEST_FILE}")

    def snapshot(self, manifest: Manifest, table: Table) -> Snapshot:
        """Return ``table`` as of ``manifest``. Raises ``SchemaMismatch`` if its source does not match its schema."""
        source = FolderSource(self.spark, manifest.source_dir)
        entry = manifest.tables.get(table.name)
        if entry is None:
            entry = self._unchanged_entry(source, table)
        elif entry.source not in (None, source.location(table)) and source.holds(table):
            raise SourceConflict(
                f"{table.name} in {self.root} was taken from {entry.source} and has changed since, so "
                f"{source.location(table)} cannot be used; leave it out, or write to a new warehouse"
            )
        return Snapshot(self.spark, self.root, table, entry)

    def _unchanged_entry(self, source: FolderSource, table: Table) -> TableMetadata:
        location = source.location(table)
        if location not in self._unchanged and source.path and source.holds(table):
            schema = source.read_verified(table).schema.jsonValue()
            self._unchanged[location] = TableMetadata(
                schema, source=location, in_place=True
            )
        return self._unchanged.get(location) or TableMetadata(table.schema.jsonValue())

    def _record(self, run_name: str) -> str:
        return f"{self.root}/_runs/{quote(run_name, safe='')}"


class Run:
    """A transaction covering the reads and writes of one job run.

    Reads see a snapshot from the start of the run. Writes are deferred until ``publish``, which writes
    different tables concurrently. Only an append may follow another write to the same table.
    """

    def __init__(
        self, warehouse: Warehouse, manifest: Manifest, done: bool, is_recorded: bool
    ):
        self.done = done
        self.spark = warehouse.spark
        self._warehouse = warehouse
        self._pointer = manifest
        self._is_recorded = is_recorded
        self._writes: dict[Table, list[Callable[[Snapshot], Snapshot]]] = {}
        self._in_step: dict[str, dict[str, str]] = {}
        self._scans: dict[Table, DataFrame] = {}

    def snapshot(self, table: Table, or_empty: bool = False) -> Snapshot:
        """Return ``table`` as of the start of the run. A missing input raises ``MissingTable`` unless ``or_empty``."""
        snapshot = self._warehouse.snapshot(self._pointer, table)
        if table.is_input and not (
            or_empty or snapshot.entry.source or table.name in self._pointer.tables
        ):
            raise MissingTable(
                f"{table.name} is neither in the warehouse nor in {self._pointer.source_dir}"
            )
        return snapshot

    def read(self, table: Table, or_empty: bool = False) -> DataFrame:
        """Read the table's ``snapshot``. Its files are listed and validated once per run."""
        snapshot = self.snapshot(table, or_empty)
        if table not in self._scans:
            self._scans[table] = snapshot.rows()
        return self._scans[table]

    def read_months(self, table: Table, month_filter: Column) -> DataFrame:
        """Read at least the rows matching ``month_filter``, pruning partitions of a month-partitioned source."""
        if table.name in self._pointer.tables:
            return self.snapshot(table).rows(months=month_filter)
        source = FolderSource(self.spark, self._pointer.source_dir)
        if source.path and is_partitioned_by_month(
            self.spark, source.location(table), table
        ):
            return source.read_months(table, month_filter)
        return self.read(table)

    def keep_in_step(self, derived_name: str, table: Table) -> bool:
        """Record that this run syncs ``derived_name`` with ``table``, and return whether it was already in sync."""
        entry = self.snapshot(table).entry
        versions = self._in_step.setdefault(table.name, {})
        previous_version = self._pointer.in_step.get(table.name, {}).get(derived_name)
        if not entry.in_place:
            versions[derived_name] = ""
            return previous_version is not None
        versions[derived_name] = next(iter(versions.values()), None) or files.version(
            files.listing(self.spark, [entry.source])
        )
        return previous_version == versions[derived_name]

    def create(self, table: Table) -> None:
        """Create an empty table if it does not exist."""
        is_new = table.name not in self._pointer.tables
        self._first_write(
            table,
            lambda snapshot: (
                snapshot.created() if is_new and not snapshot.entry.source else snapshot
            ),
        )

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self._first_write(table, lambda snapshot: snapshot.replaced(df))

    def append(self, table: Table, df: DataFrame) -> None:
        """Append ``df``, whose keys must not exist in the table. Ids are generated if the serial column is missing."""
        self._writes.setdefault(table, []).append(
            lambda snapshot: snapshot.appended(df)
        )

    def merge(
        self,
        table: Table,
        upserts: DataFrame | None = None,
        deletes: DataFrame | None = None,
    ) -> None:
        """Upsert the rows in ``upserts`` and delete the keys in ``deletes``. Keys must be unique."""
        self._first_write(table, lambda snapshot: snapshot.merged(upserts, deletes))

    def delete_where(self, table: Table, condition: Column) -> None:
        """Delete rows where ``condition`` is true. Rows where it is null are kept."""
        self._first_write(table, lambda snapshot: snapshot.without(condition))

    def append_split(
        self,
        df: DataFrame,
        error_col: str,
        accepted_table: Table,
        rejected_table: Table,
    ) -> None:
        """Append rows with a null ``error_col`` to ``accepted_table`` and the rest to ``rejected_table``.

        ``accepted_table`` is created if it does not exist.
        """
        df = materialize(df)
        self.create(accepted_table)
        self.append(
            accepted_table, df.filter(F.col(error_col).isNull()).drop(error_col)
        )
        self.append(rejected_table, df.filter(F.col(error_col).isNotNull()))

    @short_lived_scratch()
    def publish(self) -> None:
        """Execute the pending writes and commit them atomically. Nothing is written if there is nothing to record."""
        entries = run_concurrently(
            self._warehouse.spark,
            [partial(self._write, table) for table in self._writes],
        )
        changed = {
            table.name: entry for table, entry in zip(self._writes, entries) if entry
        }
        sync_state = {
            name: versions
            for name, versions in self._pointer.in_step.items()
            if name not in changed
        }
        sync_state |= {
            name: sync_state.get(name, {}) | versions
            for name, versions in self._in_step.items()
        }
        if changed or self._is_recorded:
            self._warehouse.advance(
                replace(
                    self._pointer,
                    tables=self._pointer.tables | changed,
                    in_step=sync_state,
                )
            )
            log.info("published %s", ", ".join(changed) or "a run without changes")

    def _first_write(self, table: Table, write: Callable[[Snapshot], Snapshot]) -> None:
        if table in self._writes:
            raise ValueError(f"{table.name} is written twice in one run")
        self._writes[table] = [write]

    def _write(self, table: Table) -> TableMetadata | None:
        original = updated = self._warehouse.snapshot(self._pointer, table)
        for write in self._writes[table]:
            updated = write(updated)
        return None if updated is original else updated.entry


def open_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Open ``data_dir`` as a consistent warehouse snapshot, or as a ``FolderSource`` if it has no manifest."""
    if files.exists(spark, f"{data_dir}/{MANIFEST_FILE}"):
        return Warehouse(spark, data_dir).current()
    return FolderSource(spark, str(data_dir))


def open_warehouse(
    spark: SparkSession, out_dir: str | None, source_dir: str | None = None
) -> Warehouse:
    """Open the warehouse in ``out_dir``. If none is given, create one in scratch space for a dry run."""
    return Warehouse(spark, out_dir or create_scratch_folder(spark), source_dir)
