"""Checkpoint the output of steps whose shuffle is about as large as the corpus."""

from pyspark.sql import DataFrame

from tallyhouse.llm.settings import releasing_shuffles
from tallyhouse.sources.scratch import create_scratch_folder


def staged(
    df: DataFrame, folder: str | None = None, **writer_options: object
) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder, release its upstream shuffle files, and read it back.

    Spark would otherwise keep those files until its next garbage collection. Releasing them limits disk usage to
    the largest step rather than the sum of all steps, and losing an executor still only affects the current step.
    Pass a ``folder`` from ``create_scratch_folder`` to keep the data beyond the enclosing ``short_lived_scratch`` block.
    """
    spark = df.sparkSession
    path = f"{folder or create_scratch_folder(spark)}/rows"
    with releasing_shuffles(spark):
        df.write.options(**writer_options).parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
