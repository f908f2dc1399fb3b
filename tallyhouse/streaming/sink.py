"""Streaming sink that writes each micro-batch to a warehouse exactly once."""

from collections.abc import Callable, Sequence
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.sources.scratch import short_lived_scratch
from tallyhouse.sources.tables import ORIGIN, validate_batch_schema
from tallyhouse.sources.warehouse import Run, Warehouse

# A warehouse supports one writer at a time, so a per-warehouse lock serializes the streams within an application.
_write_locks: dict[str, Lock] = {}


def start_warehouse_sink(
    warehouse: Warehouse,
    stream_name: str,
    stream: DataFrame,
    columns: Sequence[str],
    process_batch: Callable[[Run, DataFrame], None],
    every: str | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on the ``columns`` of each micro-batch and publishes its writes.

    After a failure, Spark replays the last batch with the same batch id. The warehouse commits that id together
    with the batch's writes, so an already published batch is skipped. The query's checkpoint is stored in the
    warehouse to keep the two in sync.

    Args:
        stream: The unfiltered input stream. Apply filters in ``process_batch``: filtering earlier could hide a
            file with a missing column, which should fail the query before its batch is processed.
        every: The trigger interval, such as ``"1 minute"``. If ``None``, the query processes all available data
            and stops.
    """
    write_lock = _write_locks.setdefault(warehouse.root, Lock())

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        with write_lock, short_lived_scratch():
            run = warehouse.begin_batch(stream_name, batch_id)
            if not run.done:
                process_batch(run, validate_batch_schema(batch))
                run.publish()

    projected = stream.select(
        [name for name in stream.columns if name in (*columns, ORIGIN)]
    )
    writer = projected.writeStream.foreachBatch(publish_batch).option(
        "checkpointLocation", f"{warehouse.root}/_streams/{stream_name}"
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()
