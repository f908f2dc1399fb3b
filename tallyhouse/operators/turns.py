"""Greedy selection of non-overlapping requests per key: an admitted request excludes all others until it ends.

Each decision depends on the earlier ones, so this cannot be expressed as a window function. A normal key is
resolved in a single fold over its sorted requests. A hot key is split into blocks, and each block computes the
exit position of the greedy scan for every possible entry position. Pointer doubling over these jumps finds
each block's actual entry in a logarithmic number of iterations, after which all blocks are resolved in
parallel. The result is exact regardless of the length of the dependency chain.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.ranking import number_rows
from tallyhouse.operators.skew import skew_aware_join
from tallyhouse.sources.scratch import materialize

# Maximum number of requests processed in a single fold.
BLOCK_SIZE = 2**12


def select_non_overlapping(
    requests: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the ``id`` of each request that starts after all earlier admitted requests for its key have ended.

    Args:
        requests: A DataFrame with a unique ``id`` and a ``key`` (both non-null bigint), and ``start`` and ``end``
            (structs of integers or timestamps). ``start`` must be unique within a key. ``end`` must not precede
            ``start``, and is null for an open-ended request. The DataFrame is evaluated more than once.
    """
    hot_keys = (
        requests.groupBy("key")
        .count()
        .filter(F.col("count") > block_size)
        .select("key")
    )
    if hot_keys.isEmpty():
        return _admit_greedily(requests)
    hot_keys = materialize(hot_keys)
    normal_requests, hot_requests = (
        skew_aware_join(requests, hot_keys, "key", how)
        for how in ("left_anti", "left_semi")
    )
    return _admit_greedily(normal_requests).union(
        _admit_greedily(_split_into_blocks(hot_requests, block_size))
    )


def _admit_greedily(requests: DataFrame) -> DataFrame:
    """Scan each key's requests in start order and return the admitted ids. The first is always admitted."""

    def build_state(request: Column, ids: Column) -> Column:
        return F.struct(request["end"].alias("busy_until"), ids.alias("ids"))

    def update_state(state: Column, request: Column) -> Column:
        admitted_state = build_state(
            request, F.concat(state["ids"], F.array(request["id"]))
        )
        return F.when(request["start"] > state["busy_until"], admitted_state).otherwise(
            state
        )

    queues = requests.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("start", "end", "id"))).alias("queue")
    )
    first_request = F.col("queue")[0]
    final_state = F.aggregate(
        "queue", build_state(first_request, F.array(first_request["id"])), update_state
    )
    return queues.select(F.explode(final_state["ids"]).alias("id"))


def _split_into_blocks(requests: DataFrame, block_size: int) -> DataFrame:
    """Re-key requests into blocks that can be resolved independently without changing the result."""
    intervals = _to_global_ranks(requests).withColumn(
        "key", F.expr(f"start div {block_size}")
    )
    num_blocks = math.ceil(2 * requests.count() / block_size)
    if num_blocks > 1:
        intervals = materialize(intervals)
        entries = _find_block_entries(
            _compute_block_jumps(intervals, block_size, num_blocks), num_blocks
        )
        entries = entries.withColumn("key", F.expr(f"entry div {block_size}"))
        intervals = intervals.join(entries, "key").filter(
            F.col("start") >= F.col("entry")
        )
    return intervals.select(
        "id", "key", F.struct("start").alias("start"), F.struct("end").alias("end")
    )


def _to_global_ranks(requests: DataFrame) -> DataFrame:
    """Replace starts and ends with zero-based global ranks, ordered by key first so that keys never overlap."""
    endpoints = requests.select(
        "id", "key", F.posexplode(F.array("start", "end")).alias("is_end", "at")
    )
    ranked = number_rows(
        endpoints,
        ["key", F.asc_nulls_last("at"), "is_end", "id"],
        drop=["key", "at", "is_end"],
    )
    return ranked.groupBy("id").agg(
        (F.min("place") - 1).alias("start"), (F.max("place") - 1).alias("end")
    )


def _compute_block_jumps(
    intervals: DataFrame, block_size: int, num_blocks: int
) -> DataFrame:
    """Map each ``entry`` rank to its ``exit``: the first free rank past its block for a scan starting there."""

    def compute_exits(key, block):
        block_start = key[0].as_py() * block_size
        entries = np.arange(block_start, block_start + block_size)
        exits = entries + 1
        block = block.drop_null()
        exits[block["start"].to_numpy() - block_start] = block["end"].to_numpy() + 1
        while (in_block := exits < block_start + block_size).any():
            exits[in_block] = exits[exits[in_block] - block_start]
        return pa.table({"entry": entries, "exit": exits})

    # Blocks in which no request starts must also be traversed.
    all_blocks = intervals.sparkSession.range(num_blocks).toDF("key")
    blocks = intervals.drop("id").unionByName(all_blocks, allowMissingColumns=True)
    jumps = materialize(
        blocks.groupBy("key").applyInArrow(compute_exits, "entry bigint, exit bigint")
    )
    candidate_entries = (
        jumps.select(F.col("exit").alias("entry"))
        .union(intervals.sparkSession.range(1))
        .distinct()
    )
    return jumps.join(candidate_entries, "entry", "left_semi")


def _find_block_entries(jumps: DataFrame, num_blocks: int) -> DataFrame:
    """Find the entries reachable from rank 0. Each iteration doubles the jump length and the known path."""
    jumps = materialize(jumps.withColumn("on_path", F.col("entry") == 0))
    for _ in range(math.ceil(math.log2(num_blocks))):
        reached = jumps.filter("on_path").select(
            F.col("exit").alias("entry"), F.lit(True).alias("reached")
        )
        next_jumps = jumps.select(
            F.col("entry").alias("exit"), F.col("exit").alias("onward")
        )
        doubled = skew_aware_join(jumps, next_jumps, "exit", "left").join(
            reached, "entry", "left"
        )
        on_path = F.coalesce("reached", "on_path").alias("on_path")
        jumps = materialize(
            doubled.select("entry", F.col("onward").alias("exit"), on_path)
        )
    return jumps.filter("on_path").select("entry")
