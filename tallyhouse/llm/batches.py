"""Utilities for processing a task's Arrow batches in bounded-size chunks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.columns import unpack_row
from tallyhouse.llm.settings import limit_arrow_batch_size

Batches = Iterable[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` with a limited batch size and the system memory pool to reduce memory usage."""
    limit_arrow_batch_size(df.sparkSession)

    def run_with_system_pool(batches):
        # Arrow's default memory pool would retain its allocations for the lifetime of the worker.
        pa.set_memory_pool(pa.system_memory_pool())
        return func(batches)

    return df.mapInArrow(run_with_system_pool, schema)


def split_batches(
    batches: Batches, col_name: str, target_size: int = 2**20
) -> Iterator[pa.RecordBatch]:
    """Split batches to about ``target_size`` bytes or list elements of ``col_name``. Larger values are kept whole."""
    for batch in filter(len, batches):
        length_func = (
            pc.list_value_length
            if pa.types.is_list(batch[col_name].type)
            else pc.binary_length
        )
        end_offsets = np.cumsum(
            length_func(batch[col_name]).fill_null(0).to_numpy(), dtype=np.int64
        )
        boundaries = np.flatnonzero(np.diff(end_offsets // target_size)) + 1
        for start, end in pairwise([0, *boundaries, len(batch)]):
            yield batch.slice(start, end - start)


def rebatch_by_key(
    batches: Batches, key: str, target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch to about ``target_rows`` rows, keeping equal keys together. Input must be sorted by a numeric ``key``."""
    remainder = None
    for batch in filter(len, batches):
        batch = batch if remainder is None else pa.concat_batches([remainder, batch])
        keys = batch[key].to_numpy()
        group_starts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        boundaries = [
            0,
            *group_starts[np.diff(group_starts // target_rows, prepend=0) > 0],
        ]
        for start, end in pairwise(boundaries):
            yield batch.slice(start, end - start)
        remainder = batch.slice(boundaries[-1])
    if remainder is not None:
        yield remainder


def group_batches_by_key(
    batches: Batches, *keys: str
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Group consecutive rows by ``keys``, yielding each group's key values and batches. Keys must be non-null."""

    def split_on_key_change():
        for batch in filter(len, batches):
            change_indices = (
                pc.indices_nonzero(
                    pc.not_equal(batch[key][1:], batch[key][:-1])
                ).to_pylist()
                for key in keys
            )
            boundaries = sorted(
                {index + 1 for indices in change_indices for index in indices}
            )
            for start, end in pairwise([0, *boundaries, len(batch)]):
                yield tuple(batch[key][start].as_py() for key in keys), batch.slice(
                    start, end - start
                )

    return (
        (key_values, map(itemgetter(1), group))
        for key_values, group in groupby(split_on_key_change(), itemgetter(0))
    )


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all pairs ``(i, j)`` with ``j`` in ``range(counts[i])``, in order, as two arrays."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - (np.cumsum(counts) - counts)[group_indices],
    )


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    func: Callable[..., tuple],
    ddl: str,
    keep: Sequence[Column | str] = ("*",),
) -> DataFrame:
    """Apply ``func`` to a binary or array column, returning ``keep`` plus the output columns defined by ``ddl``."""
    computed_schema = StructType.fromDDL(ddl)
    types = to_arrow_schema(computed_schema).types
    names = ["row", *computed_schema.names]

    def process_batches(batches):
        for batch in split_batches(batches, "value"):
            columns = zip(*map(func, batch["value"].to_pylist()))
            yield pa.record_batch([batch["row"], *map(pa.array, columns, types)], names)

    inputs = df.select(F.struct(*keep).alias("row"), input_col.alias("value"))
    return unpack_row(
        map_batches(
            inputs,
            process_batches,
            StructType([inputs.schema["row"], *computed_schema]),
        ),
        *computed_schema.names
    )
