"""Utilities for small files and folders on any file system that Spark is configured for."""

import re
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The metadata that identifies a file. The modification time is in microseconds since the Unix epoch.
LISTING_SCHEMA = "file_path string, file_size bigint, modified bigint"


def _get_jvm_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, with its scheme and independent of the working directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """List the names of the files and folders directly within ``folder``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def listing(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Recursively list the data files currently under ``paths`` as ``LISTING_SCHEMA`` rows, without opening them."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    modified = F.unix_micros("_metadata.file_modification_time").alias("modified")
    return files_df.select("_metadata.file_path", "_metadata.file_size", modified)


def list_files_oldest_first(
    spark: SparkSession, paths: Sequence[str], chosen: Column | None = None
) -> list[str]:
    """Collect a table's file URIs, optionally filtered by ``chosen``. Planning a scan holds as many on the driver."""
    files_df = spark.read.format("binaryFile").load(list(paths))
    listed = (files_df if chosen is None else files_df.filter(chosen)).select(
        "modificationTime", "_metadata.file_path"
    )
    uris = [uri for _, uri in sorted(listed.collect())]
    # A scan skips zero-byte files, so add them back when there is no filter.
    return (
        uris
        if chosen is not None
        else sorted(set(files_df.inputFiles()) - set(uris)) + uris
    )


def list_input_files(df: DataFrame) -> DataFrame:
    """Return a ``listing`` of the input files of ``df``."""
    return listing(df.sparkSession, get_root_paths(df))


def get_root_paths(df: DataFrame) -> list[str]:
    """Return the root paths of the file sources that ``df`` reads."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    paths = []
    for leaf in map(leaves.apply, range(leaves.size())):
        if (
            leaf.nodeName() == "LogicalRelation"
            and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation"
        ):
            paths += leaf.relation().location().rootPaths().mkString("\n").split("\n")
    return paths


def escape_glob(path: str) -> str:
    """Escape glob characters so that readers treat ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def version(listed: DataFrame) -> str:
    """Return a fingerprint of a ``listing`` that changes whenever a file is added, removed or rewritten."""
    num_files, digest = listed.agg(
        F.count("*"), F.bit_xor(F.xxhash64(*listed.columns))
    ).first()
    return f"{num_files} files, {(digest or 0) % 2**64:016x}"


def is_from_files(uris: Sequence[str]) -> Column:
    """Return a predicate matching rows from the given ``listing`` URIs. The scan prunes all other files."""
    return (
        F.expr(f"_metadata.file_path IN ({', '.join(map(in_quotes, uris))})")
        if uris
        else F.lit(False)
    )


def in_quotes(path: str) -> str:
    """Quote and escape ``path`` as a SQL string literal."""
    return "'" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file. On a local disk, skip the checksum file, since the two could not be renamed atomically."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = (fs.getRaw() if fs.getUri().getScheme() == "file" else fs).create(
        hadoop_path, True
    )
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def move(spark: SparkSession, draft: str, path: str) -> None:
    """Atomically rename a staged file or folder to ``path``. A file overwrites an existing one."""
    (fs, source), (_, target) = _get_filesystem_and_path(
        spark, draft
    ), _get_filesystem_and_path(spark, path)
    if not fs.rename(source, target):
        # HDFS only replaces a file when given the OVERWRITE option.
        options = spark.sparkContext._gateway.new_array(
            _get_jvm_class(spark, "org.apache.hadoop.fs.Options$Rename"), 1
        )
        options[0] = _get_jvm_class(
            spark, "org.apache.hadoop.fs.Options$Rename"
        ).OVERWRITE
        file_context = _get_jvm_class(
            spark, "org.apache.hadoop.fs.FileContext"
        ).getFileContext(fs.getUri(), fs.getConf())
        file_context.rename(source, target, options)


class NewFolder:
    """A newly created folder whose path must not already exist. The library never deletes any other kind."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._system, self._location = _get_filesystem_and_path(spark, path)
        if self._system.exists(self._location):
            raise FileExistsError(path)
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        """Recursively delete the folder that this object created."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


class TemporaryFolder(NewFolder):
    """A temporary folder inside ``parent``, deleted by ``remove`` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/tallyhouse-{uuid4().hex}")
        self._system.deleteOnExit(self._location)
