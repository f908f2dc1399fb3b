"""Initial load of the rental chain's tables into a warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import TOTAL_TYPE
from tallyhouse.operators.changes import add_column_if_missing
from tallyhouse.operators.constraints import check_foreign_keys
from tallyhouse.operators.grouping import count_rows_per_frame
from tallyhouse.rental import tables
from tallyhouse.sources.scratch import short_lived_scratch
from tallyhouse.sources.tables import FolderSource, Tables
from tallyhouse.sources.warehouse import Warehouse

# Parent tables load before their child tables. Tables within a stage are independent of each other.
STAGES = (
    (tables.RENTERS, tables.FILMS),
    (tables.FILM_CATEGORIES, tables.INVENTORY),
    (tables.RENTALS,),
    (tables.PAYMENTS,),
)
INPUTS = tuple(table for stage in STAGES for table in stage)
OUTPUTS = (
    tables.RENTER_AUDIT,
    tables.RATE_HISTORY,
    tables.NOTIFICATIONS,
    tables.MONTHLY_REPORTS,
    tables.FILM_ALERTS,
)


@short_lived_scratch()
def load_tables(warehouse: Warehouse, source: FolderSource) -> None:
    """Load the six input tables, quarantining foreign key violations, and create the jobs' output tables.

    Quarantining cascades from inventory to rentals to payments. All schemas are validated before anything is
    written. Each stage is published separately, so a restart resumes from the first unpublished stage.
    """
    inputs = {table: source.read_verified(table) for table in INPUTS}
    inputs[tables.RENTERS] = add_column_if_missing(
        inputs[tables.RENTERS], "balance_due", F.lit(0).cast(TOTAL_TYPE)
    )
    for stage in STAGES:
        run = warehouse.begin(
            "load_rental_tables", "+".join(table.name for table in stage)
        )
        if run.done:
            continue
        for table in stage:
            checked = check_foreign_keys(inputs[table], table, run)
            run.append_split(checked, "violation", table, table.quarantine)
        if stage is STAGES[-1]:
            for table in OUTPUTS:
                run.create(table)
        run.publish()


def load_summary(target: Tables, source: Tables) -> DataFrame:
    """Return read, loaded and quarantined row counts per table, each counted directly from the stored data."""
    dfs = {}
    for table in INPUTS:
        dfs[table.name, "n_read"] = source.read(table)
        dfs[table.name, "n_loaded"] = target.read(table)
        dfs[table.name, "n_quarantined"] = target.read(table.quarantine)
    counts = count_rows_per_frame(dfs, "table_name", "kind")
    return (
        counts.groupBy("table_name")
        .pivot("kind", ["n_read", "n_loaded", "n_quarantined"])
        .sum("n_rows")
    )
