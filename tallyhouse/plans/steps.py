"""Sequential runner for periodic jobs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import TOTAL_TYPE
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Step:
    """A periodic job with its scheduled time, output table and optional control total column."""

    name: str
    job: Callable[[Warehouse, date], None]
    run_at: date
    table: Table
    total: str | None = None


def run_steps(warehouse: Warehouse, steps: Sequence[Step]) -> DataFrame:
    """Run the steps in order and return the row count and control total of each output table.

    A job that has already completed for its scheduled time is a no-op, so an interrupted run can be resumed.
    """
    for step in steps:
        step.job(warehouse, step.run_at)
    db = warehouse.current()
    summaries = [
        db.read(step.table).agg(
            F.lit(step_number).alias("step"),
            F.lit(step.name).alias("job"),
            F.count("*").alias("n_rows"),
            (F.zeroifnull(F.sum(step.total)) if step.total else F.lit(None))
            .cast(TOTAL_TYPE)
            .alias("total"),
        )
        for step_number, step in enumerate(steps, start=1)
    ]
    return reduce(DataFrame.union, summaries)
