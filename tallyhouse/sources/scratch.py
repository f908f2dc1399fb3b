"""Intermediate results, stored in the cluster's shared checkpoint directory so that they survive executor loss."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.files import TemporaryFolder

_scoped_temp_folders: ContextVar[list[TemporaryFolder]] = ContextVar("short_lived")


def create_scratch_folder(spark: SparkSession) -> str:
    """A new folder under ``spark.checkpoint.dir``, which lasts until the application ends."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.gettempdir()
    folder = TemporaryFolder(spark, checkpoint_dir)
    _scoped_temp_folders.get([]).append(folder)
    return folder.path


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete the block's scratch folders on exit, so that they do not accumulate in long-running jobs."""
    folders = []
    token = _scoped_temp_folders.set(folders)
    try:
        yield
    finally:
        _scoped_temp_folders.reset(token)
        for folder in folders:
            folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch folder and read them back, truncating the lineage.

    Unlike ``checkpoint()``, Parquet allows downstream column pruning and gives the planner accurate size statistics.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
