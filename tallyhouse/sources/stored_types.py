"""Read the schemas of Parquet files and check which types their columns can be read as without loss."""

import json
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    MapType,
    NullType,
    StructField,
    StructType,
)

# These settings report a footer's types as stored, regardless of the caller's session config.
TYPE_SETTINGS = {
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.parquet.respectSummaryFiles": "false",
    "spark.sql.parquet.reader.respectUnknownTypeAnnotation.enabled": "true",
    # Spark has no nanosecond timestamp type and would otherwise fail on the whole footer.
    "spark.sql.legacy.parquet.nanosAsLong": "true",
}

# The lossless conversions that Spark's reader supports for each stored type.
_WIDENING_CONVERSIONS = {
    "byte": {"short", "integer", "long", "double"},
    "short": {"integer", "long", "double"},
    "integer": {"long", "double"},
    "float": {"double"},
    "date": {"timestamp_ntz"},
    "binary": {"string"},
    "char": {"string"},
    "varchar": {"string"},
}
# The minimum precision that the reader requires to read each integer type as a decimal.
_INTEGER_PRECISION = {"byte": 10, "short": 10, "integer": 10, "long": 20}
# Spark error classes for conflicting schemas and unreadable footers.
_SCHEMA_MERGE_ERRORS = ("CANNOT_MERGE_", "CANNOT_READ_FILE_FOOTER", "PARQUET_TYPE_")


class UnsupportedType(DataType):
    """Placeholder for a Parquet type that Spark cannot read, such as a UUID."""


def is_read_compatible(stored_type: DataType, read_type: DataType) -> bool:
    """Return whether every value of ``stored_type`` can be read as ``read_type`` without changing."""
    match stored_type, read_type:
        case NullType(), _:
            return True
        case ArrayType(), ArrayType():
            return is_read_compatible(stored_type.elementType, read_type.elementType)
        case MapType(), MapType():
            return is_read_compatible(
                stored_type.keyType, read_type.keyType
            ) and is_read_compatible(stored_type.valueType, read_type.valueType)
        case StructType(), StructType():
            return all(
                f.name in stored_type.names
                and is_read_compatible(stored_type[f.name].dataType, f.dataType)
                for f in read_type
            )
        case DecimalType(), DecimalType():
            return (
                0
                <= read_type.scale - stored_type.scale
                <= read_type.precision - stored_type.precision
            )
        case _, DecimalType():
            return stored_type.typeName() in _INTEGER_PRECISION and is_read_compatible(
                DecimalType(_INTEGER_PRECISION[stored_type.typeName()], 0), read_type
            )
    return read_type.typeName() in {
        stored_type.typeName(),
        *_WIDENING_CONVERSIONS.get(stored_type.typeName(), ()),
    }


def read_file_schema(spark: SparkSession, uri: str) -> StructType | None:
    """Return a file's schema, or None if it has no Parquet footer. Unlike schema inference, this launches no job."""
    jvm = spark._jvm
    hadoop_path = getattr(jvm, "org.apache.hadoop.fs.Path")(
        getattr(jvm, "java.net.URI")(uri)
    )
    reader = getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    try:
        parquet_schema = (
            reader.readFooter(spark._jsc.hadoopConfiguration(), hadoop_path)
            .getFileMetaData()
            .getSchema()
        )
    except Py4JJavaError as error:
        if "is not a Parquet file" not in str(error):
            raise
        return None

    conf = getattr(jvm, "org.apache.spark.sql.internal.SQLConf")()
    for setting in TYPE_SETTINGS.items():
        conf.setConfString(*setting)
    converter = getattr(
        jvm,
        "org.apache.spark.sql.execution.datasources.parquet.ParquetToSparkSchemaConverter",
    )(conf)

    def convert_fields(group) -> list[StructField]:
        try:
            return StructType.fromJson(
                json.loads(converter.convert(group).json())
            ).fields
        except AnalysisException:
            if group.getFieldCount() == 1:
                return [StructField(group.getFieldName(0), UnsupportedType())]
            message_type_cls = getattr(jvm, "org.apache.parquet.schema.MessageType")
            return [
                column
                for field in group.getFields()
                for column in convert_fields(message_type_cls("file", [field]))
            ]

    return StructType(convert_fields(parquet_schema))


def read_merged_schema(spark: SparkSession, paths: Sequence[str]) -> StructType | None:
    """Return the merged schema of all files under ``paths``, read on the executors, or None if merging fails."""
    try:
        return spark.read.parquet(*paths, mergeSchema=True).schema
    except (Py4JJavaError, AnalysisException) as error:
        if not any(error_class in str(error) for error_class in _SCHEMA_MERGE_ERRORS):
            raise
        return None
