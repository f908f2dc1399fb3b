"""A partitioned and bucketed copy of the rental tables, optimised for reporting.

Report cost is dominated by scanning years of data to select a few months, and by shuffling rentals and payments
for their join. Writing the copy incurs both costs once: the two tables are partitioned by month and bucketed
identically on ``rental_id`` within each partition. Each bucket is read by one task, which aggregates payments
before the join, so a rental with very many payments increases that task's runtime but not its memory use.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_of
from tallyhouse.operators.grouping import union_by_name
from tallyhouse.operators.sizes import input_bytes, get_shuffle_partitions
from tallyhouse.rental.load import INPUTS
from tallyhouse.rental.tables import PAYMENTS, RENTALS
from tallyhouse.session import run_concurrently
from tallyhouse.sources.buckets import write_bucketed
from tallyhouse.sources.results import reserve_output_folder, read_tables, written_once
from tallyhouse.sources.tables import CatalogSource, FolderSource, Table, Tables

_BYTES_PER_BUCKET = 2**26


def write_reporting_copy(
    spark: SparkSession, db: Tables, out_dir: str, buckets: int | None = None
) -> FolderSource:
    """Write any tables missing from ``out_dir`` and return the folder as a source that every report can read.

    ``buckets`` defaults to one per 64 MB of input, capped at the shuffle partition count, with a minimum of two.
    Raises ``SourceConflict`` if the folder holds a copy of different tables or of an older version of these.
    """
    target = FolderSource(spark, str(out_dir))
    inputs = read_tables(db, INPUTS)
    total_bytes = input_bytes(inputs[RENTALS.name]) + input_bytes(inputs[PAYMENTS.name])
    buckets = buckets or max(
        min(
            total_bytes // _BYTES_PER_BUCKET,
            get_shuffle_partitions(inputs[RENTALS.name]),
        ),
        2,
    )
    reserve_output_folder(spark, target.path, inputs, buckets=buckets)

    def write_table(table: Table) -> None:
        df = inputs[table.name].select(table.schema.names)
        if table in (RENTALS, PAYMENTS):
            with_month = df.withColumn(table.month, month_of(table.dated_by))
            write_bucketed(
                with_month, target.location(table), "rental_id", buckets, [table.month]
            )
        else:
            written_once(spark, target.location(table), lambda: df)

    run_concurrently(
        spark,
        [partial(write_table, table) for table in INPUTS if not target.holds(table)],
    )
    return target


def rows_per_month(reporting_copy: Tables) -> DataFrame:
    """Count the rows in each month partition of rentals and payments. Undated rows have a null month."""
    month_dfs = (
        reporting_copy.read(table).select(
            F.lit(table.name).alias("table_name"),
            F.col(table.month).alias("month_start"),
        )
        for table in (RENTALS, PAYMENTS)
    )
    return (
        union_by_name(*month_dfs)
        .groupBy("table_name", "month_start")
        .agg(F.count("*").alias("n_rows"))
    )


def save_bucketed(
    spark: SparkSession, db: Tables, namespace: str, buckets: int
) -> CatalogSource:
    """Save the tables to a catalog namespace, with rentals and payments bucketed identically on ``rental_id``.

    Their join is the largest shuffle in every revenue, balance and VIP report. Bucketing eliminates that
    shuffle, which is worthwhile when more than one such report reads the same data. Existing tables are not
    overwritten.
    """
    spark.sql("CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(?)", [namespace])
    for table in INPUTS:
        df = db.read(table)
        if table in (RENTALS, PAYMENTS):
            # Unlike a repartition, a rebalance splits a skewed bucket across several tasks.
            writer = df.hint("rebalance", buckets, "rental_id").write.bucketBy(
                buckets, "rental_id"
            )
        else:
            writer = df.write
        writer.saveAsTable(f"{namespace}.{table.name}", format="parquet")
    return CatalogSource(spark, namespace)
