"""The change feed of calls, and the journal that ensures each call is applied exactly once.

Calls are delivered at least once, and duplicates are identical. A job processes the calls that are not yet in
the journal, ordered by ``CALL_ORDER``, and journals them in the same run that applies them. Jobs are therefore
idempotent: they can be restarted, or given a feed that overlaps an earlier one. A late-arriving call, whose
batch has already been applied, is processed in the next batch.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.sizes import prune_by_key_ranges
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import Table, Tables
from tallyhouse.sources.warehouse import Run, open_tables

_CALL_DDL = """change_id bigint, changed_at timestamp_ntz, change_type string, budget_id bigint, income_id bigint,
    customer_id bigint, film_id bigint, rental_id bigint, inventory_id bigint, staff_id bigint,
    amount decimal(10,2), budget_name string, budget_date date"""
_PERSONAL_DATA_DDL = "first_name string, last_name string, email string"

CHANGE_FEED = Table("change_feed", f"{_CALL_DDL}, {_PERSONAL_DATA_DDL}", is_input=True)
CALL_JOURNAL = Table(
    "call_journal",
    f"{_CALL_DDL}, outcome string, error string",
    key=("change_id",),
    append_only=True,
)
CALL_QUARANTINE = Table(
    "call_quarantine",
    f"{CHANGE_FEED.ddl}, error string",
    key=("change_id",),
    append_only=True,
)

CALL_ORDER = ("changed_at", "change_id")

# The feed columns that each call type populates.
ARGUMENTS_BY_CALL_TYPE = {
    "budget_insert": ("budget_name", "amount", "budget_date"),
    "budget_update": ("budget_id", "budget_name", "amount"),
    "budget_delete": ("budget_id",),
    "budget_get": ("budget_id",),
    "expense_insert": ("budget_id", "amount"),
    "income_insert": ("income_id", "amount"),
    "income_update": ("income_id", "amount"),
    "renter_update": ("customer_id", "first_name", "last_name", "email"),
    "film_update": ("film_id", "amount"),
    "rental_insert": ("rental_id", "customer_id", "inventory_id", "staff_id"),
    "payment_insert": ("rental_id", "customer_id", "amount"),
    "rental_delete": ("rental_id",),
}


class RejectedCall(ValueError):
    """Raised in strict mode when a call in the batch fails validation. Nothing is written."""


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the change feed in ``data_dir``, including duplicate deliveries."""
    return open_tables(spark, data_dir).read(CHANGE_FEED)


def call_order_key() -> Column:
    """Return a call's sort key as a single struct that can be compared and aggregated."""
    return F.struct(*CALL_ORDER)


def is_type(*types: str) -> Column:
    """Return a predicate matching calls of the given types."""
    return F.col("change_type").isin(*types)


def has_outcome(*outcomes: str) -> Column:
    """Return a predicate matching processed calls with one of the given outcomes."""
    return F.col("outcome").isin(*outcomes)


def get_distinct_calls(feed: DataFrame, *types: str) -> DataFrame:
    """Return the deduplicated calls of the given types, with the argument columns that those types use."""
    argument_cols = dict.fromkeys(
        name for change_type in types for name in ARGUMENTS_BY_CALL_TYPE[change_type]
    )
    return (
        feed.filter(is_type(*types))
        .select("change_id", "changed_at", "change_type", *argument_cols)
        .distinct()
    )


def read_journal(db: Tables, *types: str) -> DataFrame:
    """Read the processed calls of the given types, with their ``outcome`` and ``error``."""
    return db.read(CALL_JOURNAL).filter(is_type(*types))


def new_calls(db: Tables, feed: DataFrame, *types: str) -> DataFrame:
    """Return the deduplicated calls of the given types that have not been processed yet.

    The result is materialized so that downstream steps are planned for the size of the batch, not of the journal.
    """
    processed_ids_df = prune_by_key_ranges(
        read_journal(db, *types).select("change_id"),
        feed.filter(is_type(*types)),
        "change_id",
    )
    return materialize(
        get_distinct_calls(feed, *types).join(
            processed_ids_df, "change_id", "left_anti"
        )
    )


def record_outcomes(
    run: Run, outcomes_df: DataFrame, strict: bool = False
) -> DataFrame:
    """Journal processed calls, quarantine those with an ``error``, and return all of them, materialized.

    With ``strict``, any error raises ``RejectedCall`` instead.
    """
    outcomes_df = materialize(outcomes_df)
    rejected_df = outcomes_df.filter(F.col("error").isNotNull())
    if strict and (
        first_rejected := rejected_df.orderBy(*CALL_ORDER)
        .select("change_id", "error")
        .first()
    ):
        raise RejectedCall(f"call {first_rejected.change_id}: {first_rejected.error}")
    for table, df in ((CALL_JOURNAL, outcomes_df), (CALL_QUARANTINE, rejected_df)):
        run.append(
            table,
            df.select(
                [name for name in table.schema.names if name in outcomes_df.columns]
            ),
        )
    return outcomes_df


def with_call_counts(
    df: DataFrame, calls_df: DataFrame, key: str, **conditions: Column
) -> DataFrame:
    """Add a column for each named condition, counting the matching calls for the row's ``key``."""
    counts_df = calls_df.groupBy(key).agg(
        *(F.count_if(condition).alias(name) for name, condition in conditions.items())
    )
    return df.join(counts_df, key, "left").fillna(0, list(conditions))
