"""Tables bucketed by a join key, so that joins on that key need no shuffle.

Spark only uses bucketing for tables registered in a catalog. Each bucketed folder therefore has a small metadata
file from which any session can register it as an external table. Other tools can read the folder as plain Parquet.
"""

import json
from collections.abc import Sequence
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import clone_session
from tallyhouse.sources import files

_BUCKET_METADATA_FILE = "_buckets.json"


def write_bucketed(
    df: DataFrame,
    path: str,
    key: str,
    num_buckets: int,
    partition_cols: Sequence[str] = (),
) -> None:
    """Write ``df`` to a staging folder, bucketed by ``key`` within each partition, then rename it to ``path``."""
    spark = df.sparkSession
    table_name = f"tallyhouse_{uuid4().hex}"
    staging_path = f"{files.TemporaryFolder(spark, path.rpartition('/')[0] + '/_drafts').path}/rows"
    # Unlike a repartition, a rebalance splits a skewed bucket across several tasks.
    rebalanced_df = df.withColumn(
        "_bucket", F.pmod(F.hash(key), F.lit(num_buckets))
    ).hint("rebalance", *partition_cols, "_bucket")
    writer = (
        rebalanced_df.drop("_bucket")
        .write.partitionBy(*partition_cols)
        .bucketBy(num_buckets, key)
        .sortBy(key)
    )
    writer.saveAsTable(
        table_name, format="parquet", path=files.qualify_path(spark, staging_path)
    )
    # The table is external, so dropping it removes the catalog entry but keeps the files.
    spark.sql(f"DROP TABLE {table_name}")
    metadata = {
        "id": table_name,
        "key": key,
        "buckets": num_buckets,
        "partitions": list(partition_cols),
    }
    files.write_text(
        spark, f"{staging_path}/{_BUCKET_METADATA_FILE}", json.dumps(metadata)
    )
    files.move(spark, staging_path, path)


def with_bucket_metadata(scan: DataFrame, path: str) -> DataFrame:
    """Read ``path`` as a bucketed table if it has bucket metadata that applies to ``scan``; otherwise return ``scan``."""
    spark = scan.sparkSession
    if not (
        files.is_folder(spark, path)
        and files.exists(spark, f"{path}/{_BUCKET_METADATA_FILE}")
    ):
        return scan
    metadata = json.loads(files.read_text(spark, f"{path}/{_BUCKET_METADATA_FILE}"))
    location = files.qualify_path(spark, path)
    if not {metadata["key"], *metadata["partitions"]} <= set(scan.columns):
        return scan

    schema_ddl = scan.schema.toDDL()
    table_name = (
        "tallyhouse_"
        + sha256(f"{metadata['id']} {location} {schema_ddl}".encode()).hexdigest()[:32]
    )
    partition_clause = (
        f"PARTITIONED BY ({', '.join(metadata['partitions'])})"
        if metadata["partitions"]
        else ""
    )
    # With this setting, partitions are discovered by listing the folder and need not be registered individually.
    clone_session(spark, {"spark.sql.hive.manageFilesourcePartitions": "false"}).sql(
        f"""CREATE TABLE IF NOT EXISTS {table_name} ({schema_ddl}) USING parquet {partition_clause}
        CLUSTERED BY ({metadata["key"]}) INTO {int(metadata["buckets"])} BUCKETS LOCATION {files.in_quotes(location)}"""
    )
    return spark.table(table_name)
