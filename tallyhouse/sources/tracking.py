"""Incremental maintenance of derived tables, without rescanning their inputs.

A job that maintains a derived table, such as customer debts, applies its own changes to it in the same run.
That leaves external changes to detect: runs of other jobs, or files added, replaced or removed in the source
folder. Files are identified by path, size and modification time, so detection needs only a listing, not a scan.
"""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.changes import increment_totals
from tallyhouse.operators.grouping import union_by_name
from tallyhouse.operators.sizes import build_covering_predicate
from tallyhouse.operators.skew import prune_to_batch
from tallyhouse.session import run_concurrently
from tallyhouse.sources import files
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import Run

log = logging.getLogger(__name__)


class ChangeTracker:
    """Detects changes to the inputs of the derived table ``name`` since the last run that checked them.

    Checking a table marks it as synced: by the time ``run`` is published, the derived table must fully reflect it,
    including the run's own writes. Check before reading, so that a file arriving in between is
    treated as new by the next run.
    """

    def __init__(self, run: Run, name: str):
        self._run = run
        self._name = name

    def is_current(self, *tables: Table) -> bool:
        """Return whether all ``tables`` are unchanged, ignoring runs that kept the derived table in sync."""
        checks = [
            partial(self._run.keep_in_step, self._name, table) for table in tables
        ]
        return all(run_concurrently(self._run.spark, checks))

    def added_rows(self, table: Table) -> DataFrame | None:
        """Return the rows in new files of an append-only table, or None if a full scan is required.

        A full scan is required on the first run, or if a processed file was modified or removed. Rows appended by
        the job itself may be returned again, so processing must be idempotent.
        """
        run = self._run
        listing_table = Table(
            f"{self._name}_files_of_{table.name}", files.LISTING_SCHEMA
        )
        if self.is_current(table):
            return run.read(table).limit(0)

        current_files = run.snapshot(table).files()
        known_files = run.read(listing_table)
        run.replace(listing_table, current_files)
        if (
            not run.snapshot(listing_table).paths()
            or (new_paths := _added_files(known_files, current_files)) is None
        ):
            log.info("deriving %s from all of %s", self._name, table.name)
            return None
        return run.snapshot(table).rows(among=new_paths)

    def touched_ids(self, table: Table, derived_ids: DataFrame) -> DataFrame | None:
        """Return the ids that may have been inserted, updated or deleted in ``table``, or None on the first run.

        The result may contain duplicates. ``derived_ids`` has one column: the ids in the derived table. The min and
        max id of each file are stored, so the affected ids can be found even after it is rewritten or removed.
        """
        run, (key,) = self._run, derived_ids.columns
        if self.is_current(table):
            return derived_ids.limit(0)

        ranges_table = Table(
            f"{self._name}_spans_of_{table.name}",
            f"{files.LISTING_SCHEMA}, low bigint, high bigint",
        )
        current_files = run.snapshot(table).files()
        known_files = run.read(ranges_table)
        is_first_run = not run.snapshot(ranges_table).paths()
        new_files = current_files.join(known_files, current_files.columns, "left_anti")
        # Safe to collect: Spark holds at least as many paths on the driver to plan any scan of the table.
        new_paths = (
            None if is_first_run else [file.file_path for file in new_files.collect()]
        )
        scans = (
            scan.select(key, "_metadata.file_path")
            for scan in run.snapshot(table).scans(among=new_paths)
        )
        new_ids = union_by_name(
            derived_ids.limit(0).withColumn("file_path", F.lit("")), *scans
        )
        new_ranges = new_ids.groupBy("file_path").agg(
            F.min(key).alias("low"), F.max(key).alias("high")
        )
        unchanged_files = known_files.join(
            current_files, current_files.columns, "left_semi"
        )
        run.replace(
            ranges_table,
            unchanged_files.unionByName(
                new_files.join(new_ranges, "file_path", "left")
            ),
        )
        if is_first_run:
            return None
        stale_ranges = (
            known_files.join(current_files, current_files.columns, "left_anti")
            .select("low", "high")
            .dropna()
            .collect()
        )
        return new_ids.select(key).union(
            derived_ids.filter(build_covering_predicate(key, stale_ranges))
        )


class DerivedTable:
    """A keyed table's ``rows`` at the start of a run: the stored rows, or ``rebuilt_df`` if those are stale."""

    def __init__(self, run: Run, table: Table, rebuilt_df: DataFrame | None = None):
        self.rows = run.read(table) if rebuilt_df is None else rebuilt_df
        self._run = run
        self._table = table
        self._is_stored = rebuilt_df is None

    def update(self, changes: DataFrame, stays: Column | None = None) -> None:
        """Upsert ``changes``, which has one row per key. Keys whose row does not satisfy ``stays`` are deleted."""
        stays = F.lit(True) if stays is None else stays.eqNullSafe(True)
        upserts = changes.filter(stays).select(self._table.schema.names)
        if self._is_stored:
            self._run.merge(self._table, upserts, deletes=changes.filter(~stays))
        else:
            unchanged = self.rows.join(changes, list(self._table.key), "left_anti")
            self._run.replace(self._table, upserts.unionByName(unchanged))

    def add(self, deltas: DataFrame) -> None:
        """Add ``deltas`` to a table of totals keyed by a single id. Keys whose first total is 0 are deleted."""
        (key,), (_, *measures) = self._table.key, self._table.schema.names
        if self._is_stored:
            self.update(
                increment_totals(prune_to_batch(self.rows, deltas, key), deltas, [key]),
                F.col(measures[0]) != 0,
            )
        else:
            totals = (
                self.rows.unionByName(deltas)
                .groupBy(key)
                .agg(*(F.sum(name).alias(name) for name in measures))
            )
            self._run.replace(self._table, totals.filter(F.col(measures[0]) != 0))


def _added_files(known_files: DataFrame, current_files: DataFrame) -> list[str] | None:
    """Return the paths of new files, or None if a known file was modified or removed.

    The paths are safe to collect: Spark holds at least as many on the driver to plan any scan of the table.
    """
    combined = known_files.selectExpr("*", "1 AS side").union(
        current_files.selectExpr("*", "-1")
    )
    file_diff = combined.groupBy(known_files.columns).agg(
        F.sum("side").alias("balance")
    )
    balance = F.col("balance")
    new_path = F.when(balance < 0, F.col("file_path"))
    has_missing_files, new_paths = file_diff.agg(
        F.bool_or(balance > 0), F.collect_list(new_path)
    ).first()
    return None if has_missing_files else new_paths
