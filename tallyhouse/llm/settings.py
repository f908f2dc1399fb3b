"""Two session settings that limit the corpus operators' memory and disk usage. Neither affects results.

A session started with ``SESSION_SETTINGS``, or with its own values for both, is never modified. Operators only fill
in unset values, and do so on the session because Spark cannot scope either setting to a single query.
"""

import logging
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Each batch is copied several times off-heap between the JVM and Python, so Spark's default of 64 MB
# costs a few hundred MB per task.
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
SESSION_SETTINGS = {BATCH_BYTES_CONF: str(2**21), SHUFFLE_CLEANUP_CONF: "true"}

_lock = Lock()
_active_contexts: Counter[str] = Counter()


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set a low Arrow batch size limit if the session has none. It must stay set, since results are evaluated lazily."""
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        log.warning(
            "the session has no %s; setting it to %s",
            BATCH_BYTES_CONF,
            SESSION_SETTINGS[BATCH_BYTES_CONF],
        )
        spark.conf.set(BATCH_BYTES_CONF, SESSION_SETTINGS[BATCH_BYTES_CONF])


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup while any thread is in this context, unless the session already configures it."""
    session_id = spark._jsparkSession.sessionUUID()
    with _lock:
        if (
            is_managed := session_id in _active_contexts
            or spark.conf.get(SHUFFLE_CLEANUP_CONF, None) is None
        ):
            spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
            _active_contexts[session_id] += 1
    try:
        yield
    finally:
        if is_managed:
            with _lock:
                _active_contexts[session_id] -= 1
                if not _active_contexts[session_id]:
                    del _active_contexts[session_id]
                    spark.conf.unset(SHUFFLE_CLEANUP_CONF)
