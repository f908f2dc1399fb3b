"""Utilities for estimating DataFrame sizes without running a job and for pruning join inputs.

Nothing here forces a broadcast. Spark still decides that based on ``spark.sql.autoBroadcastJoinThreshold``.
"""

from collections.abc import Iterable
from heapq import nlargest
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from tallyhouse.sources.scratch import materialize

# The size Spark reports for an input without statistics, and the fallback used instead.
_UNKNOWN_BYTES = 2**63 - 1
_ASSUMED_BYTES = 4 * 2**30
# Limits on the key blocks collected to the driver and on the key ranges pushed down to a scan.
_MAX_BLOCKS = 4096
_MAX_RANGES = 32
# Roughly a few hundred thousand narrow rows of Parquet.
_BYTES_PER_TASK = 8 * 2**20


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session of ``rows``."""
    return rows.sparkSession._jconf.numShufflePartitions()


def input_bytes(rows: DataFrame) -> int:
    """Return the estimated total size in bytes of the source tables of ``rows``."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(leaves.apply(index).computeStats().sizeInBytes())
        for index in range(leaves.size())
    )
    return sum(size if size < _UNKNOWN_BYTES else _ASSUMED_BYTES for size in sizes)


def estimate_task_count(*inputs: DataFrame) -> int:
    """Return a task count that scales with the size of ``inputs``, keeping the data per task small."""
    cores = inputs[0].sparkSession.sparkContext.defaultParallelism
    return max(
        -(-sum(map(input_bytes, inputs)) // _BYTES_PER_TASK),
        min(cores, get_shuffle_partitions(inputs[0])),
    )


def has_small_inputs(rows: DataFrame) -> bool:
    """Return whether the total input size of ``rows`` is within the broadcast threshold."""
    return input_bytes(rows) <= _get_broadcast_threshold(rows)


def will_be_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark estimates ``rows`` to fit the broadcast threshold. It greatly overestimates joins."""
    return int(
        rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    ) <= _get_broadcast_threshold(rows)


def materialize_for_join(rows: DataFrame, for_join_with: DataFrame) -> DataFrame:
    """Materialize a likely overestimated DataFrame if accurate size statistics could enable a broadcast join.

    If it turns out to be small, the other side of the join avoids a shuffle entirely. Adaptive query execution
    would detect this too, but only after shuffling that side.
    """
    skip_materialize = (
        _get_broadcast_threshold(rows) < 0
        or has_small_inputs(for_join_with)
        or will_be_broadcast(rows)
    )
    return rows if skip_materialize else materialize(rows)


def prune_by_key_ranges(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter a large ``table`` to a few ranges of ``key`` (an id or a date) that cover all keys in ``batch``.

    Every row that could join the batch is retained. The ranges exclude the widest gaps between batch keys, so
    the scan can still skip most of the table using Parquet statistics when a few rows arrive late.
    """
    if has_small_inputs(table):
        return table
    return (
        table.filter(predicate)
        if (predicate := build_key_range_predicate(batch, key)) != "false"
        else table.limit(0)
    )


def build_key_range_predicate(batch: DataFrame, key: str) -> str:
    """Build the SQL predicate that ``prune_by_key_ranges`` uses to filter a table."""
    is_date = isinstance(batch.schema[key].dataType, DateType)
    numeric_key, literal_format = (
        (F.unix_date(key).cast("bigint"), "date_from_unix_date({})")
        if is_date
        else (F.col(key), "{}L")
    )
    for bits in range(6, 64, 6):
        blocks = batch.groupBy(F.shiftright(numeric_key, bits)).agg(
            F.min(numeric_key).alias("low"), F.max(numeric_key).alias("high")
        )
        blocks = blocks.dropna().select("low", "high").take(_MAX_BLOCKS + 1)
        if len(blocks) <= _MAX_BLOCKS:
            break
    return build_covering_predicate(key, blocks, literal_format)


def build_covering_predicate(
    key: str, intervals: Iterable[tuple[int, int]], literal_format: str = "{}L"
) -> str:
    """Build a SQL predicate with a few ranges of ``key`` that cover all ``intervals``, which may overlap."""
    if not (intervals := sorted(intervals)):
        return "false"
    lows = [low for low, _ in intervals]
    highs = list(accumulate((high for _, high in intervals), max))
    split_indices = nlargest(
        _MAX_RANGES - 1, range(1, len(intervals)), key=lambda i: lows[i] - highs[i - 1]
    )
    ranges = (
        (lows[start], highs[end - 1])
        for start, end in pairwise([0, *sorted(split_indices), len(intervals)])
    )
    return " OR ".join(
        f"{key} >= {literal_format} AND {key} <= {literal_format}".format(*bounds)
        for bounds in ranges
    )


def _get_broadcast_threshold(rows: DataFrame) -> int:
    return rows.sparkSession._jconf.autoBroadcastJoinThreshold()
