"""Schema validation that finds Parquet files Spark would silently misread or fail on mid-job.

A column missing from a file is read as null, so totals come out too low. A column of another type may be read as its
raw value: the id 7.00 becomes 700, the day 20250401 a date in the year 57413, and a Madrid time the London time.

Validation reads every file's footer, but no rows. A small number of footers is read on the driver, which is faster
than launching a job. Larger numbers are distributed across the executors and opened by Spark's own reader, so the
check supports every storage system that the scan does. The executors only narrow down the suspect files: the same
schema check decides on each file, regardless of the file count.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tallyhouse.session import clone_session
from tallyhouse.sources import files
from tallyhouse.sources.stored_types import (
    TYPE_SETTINGS,
    read_merged_schema,
    is_read_compatible,
    read_file_schema,
)

_SchemaCheck = Callable[[StructType | None], str]

_MAX_FILES_READ_ON_DRIVER = 16
# The minimum value of each type. Numeric types come first, since writers omit statistics for long strings.
_MIN_VALUE_BY_TYPE = {"bigint": -(2**63), "int": -(2**31), "string": ""}
_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_PROBE_SETTINGS = {
    # Only the vectorized reader fails on a file that is missing a required column.
    "spark.sql.parquet.enableVectorizedReader": "true",
    "spark.sql.parquet.enableNestedColumnVectorizedReader": "true",
    "spark.sql.files.ignoreCorruptFiles": "false",
    # Give every file the same cost regardless of its size, and never split one.
    "spark.sql.files.openCostInBytes": str(2**36),
    "spark.sql.files.maxPartitionBytes": str(2**46),
}


def find_incompatible_file(
    scan: DataFrame,
    column_names: Sequence[str],
    uris: Sequence[str] | None = None,
    partition_filter: Column | None = None,
) -> tuple[str, str] | None:
    """Return ``(uri, reason)`` for a file whose ``column_names`` are incompatible with the scan's schema, or None.

    A file may store a column in a narrower type, such as ``int`` for ``bigint``. Its other columns are ignored.

    Args:
        scan: An untransformed Parquet scan. Its partition columns need not be in the files.
        uris: The URIs of the files to check. Defaults to all files.
        partition_filter: A predicate on the partition columns, if only the matching partitions will be read.
    """
    spark = scan.sparkSession
    relation = scan._jdf.queryExecution().analyzed().relation()
    normalize_case = str if spark._jconf.caseSensitiveAnalysis() else str.lower
    required_names = set(map(normalize_case, column_names)) - set(
        map(normalize_case, relation.partitionSchema().fieldNames())
    )
    columns = [
        column
        for column in scan.schema
        if normalize_case(column.name) in required_names
    ]

    def get_schema_error(file_schema: StructType | None) -> str:
        if file_schema is None:
            return "is not a whole Parquet file"
        stored_types = {
            normalize_case(column.name): column.dataType for column in file_schema
        }
        if missing := [
            column.name
            for column in columns
            if normalize_case(column.name) not in stored_types
        ]:
            return f"lacks {', '.join(missing)}"
        return "; ".join(
            f"holds {column.name} as {stored_type.simpleString()}, not {column.dataType.simpleString()}"
            for column in columns
            if not is_read_compatible(
                stored_type := stored_types[normalize_case(column.name)],
                column.dataType,
            )
        )

    suspect_uris = scan._jdf.inputFiles() if uris is None else uris
    can_probe = any(
        column.dataType.simpleString() in _MIN_VALUE_BY_TYPE for column in columns
    )
    if can_probe and (
        len(suspect_uris) > _MAX_FILES_READ_ON_DRIVER or partition_filter is not None
    ):
        suspect_uris = _find_suspect_files(
            _build_probe_scan(scan, columns), uris, partition_filter, get_schema_error
        )
    return next(
        (
            (uri, error)
            for uri in suspect_uris
            if (error := get_schema_error(read_file_schema(spark, uri)))
        ),
        None,
    )


def _find_suspect_files(
    probe_df: DataFrame,
    uris: Sequence[str] | None,
    partition_filter: Column | None,
    get_schema_error: _SchemaCheck,
) -> Iterator[str]:
    """Yield the files that need a driver-side check. Types are checked first, as a mismatch would break the probe."""
    spark = probe_df.sparkSession
    root_paths = [files.escape_glob(path) for path in files.get_root_paths(probe_df)]
    file_filter = F.lit(True) if uris is None else files.is_from_files(uris)
    if partition_filter is not None:
        file_filter &= partition_filter
        uris = files.list_files_oldest_first(spark, root_paths, file_filter)
    if uris is not None:
        yield from _bisect_suspect_files(spark, uris, get_schema_error)
    elif get_schema_error(read_merged_schema(spark, root_paths)):
        yield from _bisect_faulty_files(
            spark, files.list_files_oldest_first(spark, root_paths), get_schema_error
        )
    if uris is None or len(uris) > _MAX_FILES_READ_ON_DRIVER:
        yield from _find_unreadable_files(probe_df.filter(file_filter))


def _bisect_suspect_files(
    spark: SparkSession, uris: Sequence[str], get_schema_error: _SchemaCheck
) -> Iterator[str]:
    """Yield all files if few enough to check on the driver; otherwise bisect them if their merged schema is invalid."""
    if len(uris) <= _MAX_FILES_READ_ON_DRIVER:
        yield from uris
    elif get_schema_error(
        read_merged_schema(spark, [files.escape_glob(unquote(uri)) for uri in uris])
    ):
        yield from _bisect_faulty_files(spark, uris, get_schema_error)


def _bisect_faulty_files(
    spark: SparkSession, uris: Sequence[str], get_schema_error: _SchemaCheck
) -> Iterator[str]:
    """Search both halves. Schemas change at a point in time, so files sorted by age take a few jobs per change."""
    for half in (uris[: len(uris) // 2], uris[len(uris) // 2 :]):
        yield from _bisect_suspect_files(spark, half, get_schema_error)


def _build_probe_scan(scan: DataFrame, columns: list[StructField]) -> DataFrame:
    """Build a scan that requires ``columns``, with a filter that lets min/max statistics skip every row group."""
    # Given a list of files, Spark would otherwise launch a task per file just to get its size.
    listing_conf = {
        _LISTING_PARALLELISM_CONF: str(
            scan.sparkSession.sparkContext.defaultParallelism
        )
    }
    spark = clone_session(
        scan.sparkSession, _PROBE_SETTINGS | TYPE_SETTINGS | listing_conf
    )
    jvm_session = spark._jsparkSession
    relation = scan._jdf.queryExecution().analyzed().relation()
    # The reader's own ``schema`` method would make every column nullable again.
    required_schema = jvm_session.parseDataType(
        StructType([StructField(c.name, c.dataType, False) for c in columns]).json()
    )
    storage_args = relation.bucketSpec(), relation.fileFormat(), relation.options()
    strict_relation = relation.copy(
        relation.location(),
        relation.partitionSchema(),
        required_schema,
        *storage_args,
        jvm_session,
    )

    column_name, type_name = next(
        (c.name, type_name)
        for type_name in _MIN_VALUE_BY_TYPE
        for c in columns
        if c.dataType.simpleString() == type_name
    )
    return DataFrame(
        jvm_session.baseRelationToDataFrame(strict_relation), spark
    ).filter(F.col(column_name) < _MIN_VALUE_BY_TYPE[type_name])


def _find_unreadable_files(probe_df: DataFrame) -> list[str]:
    try:
        probe_df.collect()
    except Py4JJavaError as error:
        error_match = re.search(
            r"reading file (\S+)\.\s.*Required column is missing", str(error), re.DOTALL
        )
        if not error_match:
            raise
        return [error_match.group(1)]
    return []
