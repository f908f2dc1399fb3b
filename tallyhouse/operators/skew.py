"""Hot key detection and skew-aware joins.

Where possible, jobs aggregate on the join key first, which removes the skew. ``skew_aware_join`` is for joins
that must keep every row. Adaptive query execution alone is not enough: it cannot split a skewed partition when
the other side is an aggregate on the same key.
"""

import logging
import math
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegralType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tallyhouse.operators.sizes import (
    has_small_inputs,
    input_bytes,
    materialize_for_join,
    prune_by_key_ranges,
    get_shuffle_partitions,
    will_be_broadcast,
)
from tallyhouse.sources.scratch import materialize

log = logging.getLogger(__name__)

# Session config: keys with fewer rows than this are not worth salting.
MIN_HOT_ROWS_CONF = "spark.tallyhouse.minHotRows"
_DEFAULT_MIN_HOT_ROWS = "1000"

# Target sample size for counting keys (a few hundred thousand rows), regardless of input size.
_SAMPLE_BYTES = 4 * 2**20
# Resample with a larger fraction if the sample falls below either minimum.
_SAMPLE_ROWS_PER_TASK = 10
_MIN_SAMPLE_ROWS = 1000
# Key counts at or below this threshold may be sampling noise.
_SAMPLE_NOISE_THRESHOLD = 3
_SALT = "_salt"


def hash_keys(*keys: Column | str) -> Column:
    """Hash key columns of any type to one non-null value. A collision only makes a normal key look hot."""
    return F.xxhash64(*keys)


def find_hot_keys(df: DataFrame, *keys: str) -> dict[int, int]:
    """Map the hash of each key with more rows than an average shuffle partition to its number of salt buckets.

    There are fewer hot keys than shuffle partitions. They are estimated from a sample, which only affects how
    work is distributed, never the query result.
    """
    num_partitions = get_shuffle_partitions(df)
    min_rows = int(df.sparkSession.conf.get(MIN_HOT_ROWS_CONF, _DEFAULT_MIN_HOT_ROWS))
    fraction = _SAMPLE_BYTES / max(input_bytes(df), _SAMPLE_BYTES)
    min_sample_size = max(_SAMPLE_ROWS_PER_TASK * num_partitions, _MIN_SAMPLE_ROWS)
    while True:
        counts = (
            df.select(hash_keys(*keys).alias("key"))
            .sample(fraction, seed=0)
            .rollup("key")
            .count()
        )
        top_counts = dict(counts.orderBy(F.desc("count")).take(num_partitions + 1))
        sample_size = top_counts.pop(None, 0)
        if sample_size >= min_sample_size or fraction == 1:
            break
        # A filter or anti join left far fewer rows than the input size suggests.
        fraction = min(fraction * 4 * min_sample_size / max(sample_size, 1), 1.0)
    rows_per_partition = sample_size / num_partitions
    threshold = max(rows_per_partition, min_rows * fraction, _SAMPLE_NOISE_THRESHOLD)
    # Buckets can hash to the same partition, so each holds at most a quarter of an average partition.
    # Rounding to powers of two limits the number of distinct bucket counts.
    hot_keys = {
        key: 4 * 2 ** math.ceil(math.log2(n / rows_per_partition))
        for key, n in top_counts.items()
        if n > threshold
    }
    if hot_keys:
        log.info("splitting %d hot value(s) of %s", len(hot_keys), ", ".join(keys))
    return hot_keys


def deterministic_salt(df: DataFrame, num_buckets: Column | int) -> Column:
    """Return a salt in ``[0, num_buckets)`` that is stable for each row across task retries.

    A random or position-based salt is not stable: after an executor failure, some rows would be joined twice and
    others dropped. Instead, the salt is the partition id, which also spreads duplicate rows, plus a hash of the
    id and time columns if they are deterministic. String, array, map and fractional columns are never hashed.
    """
    hash_cols = (
        list(_iter_id_and_time_columns(df.schema)) if _is_deterministic(df) else []
    )
    return F.pmod(
        F.hash(F.lit(0), *hash_cols).cast("bigint") + F.spark_partition_id(),
        num_buckets,
    ).cast("int")


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
    selective: bool = False,
    inflates: bool = False,
) -> DataFrame:
    """Join a potentially skewed ``df`` to a ``lookup_df`` that has few rows per key.

    Uses a plain join if ``df`` is small or ``lookup_df`` can be broadcast. Otherwise each hot key, including
    null, is salted across several tasks, and only the lookup rows for those keys are replicated.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        like: A DataFrame with the same keys as ``df`` that is cheaper to sample.
        selective: Whether ``lookup_df`` is a small subset of its inputs, making it worth checking for a broadcast.
        inflates: Whether ``lookup_df`` may need far more memory than its compressed size. Disables broadcasting.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot keep unmatched rows of the table: {how}")
    keys = [on] if isinstance(on, str) else list(on)
    if inflates:
        lookup_df = lookup_df.hint("merge")
    if has_small_inputs(df):
        return df.join(lookup_df, keys, how)
    if not inflates and (selective or has_small_inputs(lookup_df)):
        lookup_df = materialize_for_join(lookup_df, for_join_with=df)
    hot_keys = (
        {}
        if not inflates and will_be_broadcast(lookup_df)
        else find_hot_keys(df if like is None else like, *keys)
    )
    return (
        _salted_join(df, lookup_df, keys, how, hot_keys)
        if hot_keys
        else df.join(lookup_df, keys, how)
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter ``df`` to the keys in ``keys_df``. Avoids shuffling ``df`` if the keys can be broadcast."""
    return skew_aware_join(df, keys_df, keys_df.columns, "left_semi", selective=True)


def prune_to_batch(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter a large ``table`` to the rows matching ``batch``, so downstream cost scales with the batch size."""
    if has_small_inputs(table):
        return table
    keys_df = materialize_for_join(batch.select(key).distinct(), for_join_with=table)
    return materialize(
        prune_by_key_ranges(table, keys_df, key).join(keys_df, key, "left_semi")
    )


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    how: str,
    hot_keys: dict[int, int],
) -> DataFrame:
    key_hash = hash_keys(
        *(
            F.col(name).try_cast(df.schema[name].dataType.simpleString())
            for name in keys
        )
    )
    num_buckets = F.lit(1)
    for n in set(hot_keys.values()):
        num_buckets = F.when(
            key_hash.isin([value for value in hot_keys if hot_keys[value] == n]), n
        ).otherwise(num_buckets)
    existing_cols = {name.lower() for name in (*df.columns, *lookup_df.columns)}
    salt_col = next(
        salt_col for n in count() if (salt_col := _SALT + "_" * n) not in existing_cols
    )
    salted_df = df.withColumn(salt_col, deterministic_salt(df, num_buckets))
    replicated_df = lookup_df.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_df, [*keys, salt_col], how).drop(salt_col)


def _is_deterministic(df: DataFrame) -> bool:
    """Return whether task retries always yield the same values. Aggregates and windows may break ties differently."""
    plan = df._jdf.queryExecution().optimizedPlan()
    tree_pattern = getattr(
        df.sparkSession._jvm, "org.apache.spark.sql.catalyst.trees.TreePattern"
    )
    return plan.deterministic() and not any(
        map(plan.containsPattern, (tree_pattern.AGGREGATE(), tree_pattern.WINDOW()))
    )


def _iter_id_and_time_columns(schema: StructType, prefix: str = "") -> Iterator[str]:
    name_counts = Counter(field.name.lower() for field in schema)
    for field in (field for field in schema if name_counts[field.name.lower()] == 1):
        path = f"{prefix}`{field.name.replace('`', '``')}`"
        if isinstance(field.dataType, StructType):
            yield from _iter_id_and_time_columns(field.dataType, f"{path}.")
        elif isinstance(
            field.dataType, (IntegralType, DateType, TimestampType, TimestampNTZType)
        ):
            yield path
