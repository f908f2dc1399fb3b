"""Write-once results for resumable jobs, each stored in a plain Parquet folder."""

import json
from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import run_concurrently
from tallyhouse.sources import files
from tallyhouse.sources.scratch import short_lived_scratch
from tallyhouse.sources.tables import Table, Tables
from tallyhouse.sources.warehouse import SourceConflict

Reports = Mapping[str, Callable[[], DataFrame]]


def reserve_output_folder(
    spark: SparkSession,
    folder: str,
    inputs: Mapping[str, DataFrame | None],
    **parameters: object,
) -> None:
    """Reserve ``folder`` for these inputs and parameters. Call this before reusing any results stored there.

    Raises ``SourceConflict`` if it was reserved for different ones, or if an input file has changed since.
    """
    provided_inputs = {name: df for name, df in inputs.items() if df is not None}
    versions = run_concurrently(
        spark,
        [
            partial(files.version, files.list_input_files(df))
            for df in provided_inputs.values()
        ],
    )
    manifest = dict(zip(provided_inputs, versions)) | {
        name: repr(value) for name, value in parameters.items()
    }
    path = f"{folder}/_inputs.json"
    if not (
        stored_manifest := files.exists(spark, path) and files.read_text(spark, path)
    ):
        files.write_text(spark, path, json.dumps(manifest))
    elif changed_names := sorted(
        {name for name, _ in manifest.items() ^ json.loads(stored_manifest).items()}
    ):
        raise SourceConflict(
            f"{folder} holds results for other {', '.join(changed_names)}; write to a new folder"
        )


def read_tables(db: Tables, tables: Iterable[Table]) -> dict[str, DataFrame]:
    """Read each table and return the DataFrames keyed by table name."""
    return {table.name: db.read(table) for table in tables}


def written_once(
    spark: SparkSession, path: str, result: Callable[[], DataFrame]
) -> DataFrame:
    """Read the rows stored at ``path``, first computing and writing ``result`` if the path does not exist.

    The output is staged and renamed when complete, so the folder itself serves as the success marker.
    """
    if files.exists(spark, path):
        return spark.read.parquet(path)
    df = result()
    staging_folder = files.TemporaryFolder(spark, f"{path.rpartition('/')[0]}/_drafts")
    df.write.parquet(staging_folder.path, mode="append")
    files.move(spark, staging_folder.path, path)
    return spark.read.schema(df.schema).parquet(path)


@short_lived_scratch()
def write_reports(
    spark: SparkSession, folder: str, reports: Reports, at_once: int = 6
) -> dict[str, DataFrame]:
    """Write the reports missing from ``folder``, up to ``at_once`` concurrently, and return all reports as stored.

    A failed report does not block the others.
    """
    write_tasks = [
        partial(written_once, spark, f"{folder}/{name}", report)
        for name, report in reports.items()
    ]
    return dict(zip(reports, run_concurrently(spark, write_tasks, at_once)))
