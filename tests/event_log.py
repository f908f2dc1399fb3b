"""Collect execution metrics for a block of test code from the Spark event log."""

import json
import re
import tempfile
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

UNSCALABLE_OPERATORS = {
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
}


@dataclass
class ExecutionMetrics:
    """Input and shuffle-write row counts, peak task memory, physical plan operators and shuffle keys."""

    rows_read: int = 0
    rows_shuffled: int = 0
    task_memory: int = 0
    steps: set[str] = field(default_factory=set)
    shuffle_keys: set[str] = field(default_factory=set)


@contextmanager
def logged_work(spark):
    """Yield an ``ExecutionMetrics`` that is populated when the block exits."""
    spark_context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = ExecutionMetrics()
    with tempfile.TemporaryDirectory() as log_dir:
        conf = (
            spark_context.getConf()
            .set("spark.eventLog.compress", "false")
            .set("spark.eventLog.rolling.enabled", "false")
        )
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            log_uri,
            conf,
            spark_context.hadoopConfiguration(),
        )
        listener.start()
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.addSparkListener(listener)
        try:
            yield metrics
        finally:
            spark_context.listenerBus().waitUntilEmpty(120_000)
            spark_context.removeSparkListener(listener)
            listener.stop()
        with open(Path(log_dir) / "events") as log_file:
            for event in map(json.loads, log_file):
                if task_metrics := event.get("Task Metrics"):
                    metrics.rows_read += task_metrics["Input Metrics"]["Records Read"]
                    metrics.rows_shuffled += task_metrics["Shuffle Write Metrics"][
                        "Shuffle Records Written"
                    ]
                    metrics.task_memory = max(
                        metrics.task_memory, task_metrics["Peak Execution Memory"]
                    )
                for node in (
                    _walk_plan(event["sparkPlanInfo"])
                    if "sparkPlanInfo" in event
                    else ()
                ):
                    metrics.steps.add(node["nodeName"])
                    if node["nodeName"] == "Exchange":
                        metrics.shuffle_keys.update(
                            re.findall(r"(\w+)#\d", node["simpleString"])
                        )


def _walk_plan(node):
    yield node
    for child in node["children"]:
        yield from _walk_plan(child)
