"""Load a batch of rows into a table, enforcing all of its declared constraints."""

from pyspark.sql import DataFrame

from tallyhouse.operators.constraints import (
    check_columns,
    check_unique_key,
    check_foreign_keys,
)
from tallyhouse.sources.scratch import short_lived_scratch
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import Warehouse


@short_lived_scratch()
def load_rows(
    warehouse: Warehouse, table: Table, rows: DataFrame, delivery: str
) -> None:
    """Append valid rows to ``table`` and quarantine the rest, along with the constraint they violate.

    The table is created if needed, and valid rows without its serial column get new ids. ``delivery`` is the
    idempotency key: a second load with the same value is a no-op. Raises ``SchemaMismatch``, before anything is
    written, if any other declared column is missing or has the wrong type.
    """
    run = warehouse.begin(f"load_{table.name}", delivery)
    if run.done:
        return
    checked_df = check_foreign_keys(
        check_columns(table.verify(rows, needs_serial=False), table), table, run
    )
    if set(table.key) <= set(rows.columns):
        checked_df = check_unique_key(checked_df, table, run.read(table, or_empty=True))
    run.append_split(checked_df, "violation", table, table.quarantine)
    run.publish()
