"""Apply customer and film updates and write their audit trails."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse import messages
from tallyhouse.functions.text import format_template
from tallyhouse.operators.changes import apply_latest_updates
from tallyhouse.operators.history import previous_value
from tallyhouse.operators.sizes import prune_by_key_ranges
from tallyhouse.operators.skew import skew_aware_join
from tallyhouse.rental.tables import (
    FILMS,
    INVENTORY,
    RATE_HISTORY,
    RENTER_AUDIT,
    RENTERS,
)
from tallyhouse.sources.feed import (
    CALL_ORDER,
    get_distinct_calls,
    has_outcome,
    new_calls,
    record_outcomes,
)
from tallyhouse.sources.scratch import materialize, short_lived_scratch
from tallyhouse.sources.tables import Tables
from tallyhouse.sources.warehouse import Run, Warehouse

CONTACT_COLUMNS = ("first_name", "last_name", "email")
_RATE_TYPE = "decimal(4,2)"


def renter_snapshot() -> Column:
    """Format a customer's contact details for the audit trail. Returns null if any field is null."""
    return format_template(messages.RENTER_SNAPSHOT, *CONTACT_COLUMNS)


@short_lived_scratch()
def update_renters(warehouse: Warehouse, feed: DataFrame) -> None:
    """Overwrite customer names and emails, and audit every call for an existing customer, including no-op updates."""
    run = warehouse.begin()
    updates = record_renter_updates(run, feed)
    run.merge(
        RENTERS,
        apply_latest_updates(
            run.read(RENTERS), updates, "customer_id", CALL_ORDER, CONTACT_COLUMNS
        ),
    )
    run.append(RENTER_AUDIT, build_audit_entries(updates))
    run.publish()


def record_renter_updates(run: Run, feed: DataFrame) -> DataFrame:
    """Record the outcomes of new customer updates, and return the updates that match an existing customer."""
    calls = new_calls(run, feed, "renter_update")
    stored_snapshots = prune_by_key_ranges(
        run.read(RENTERS), calls, "customer_id"
    ).select("customer_id", _wrap_in_struct(renter_snapshot()).alias("stored"))
    outcomes = _with_update_outcomes(
        skew_aware_join(calls, stored_snapshots, "customer_id", "left"),
        error=F.lit(None).cast("string"),
    )
    return record_outcomes(run, outcomes).filter(has_outcome("updated"))


def build_audit_entries(updates: DataFrame) -> DataFrame:
    """Build audit entries from the output of ``record_renter_updates``."""
    return _with_before_and_after(updates, "customer_id", renter_snapshot()).select(
        "change_id",
        "customer_id",
        F.col("changed_at").alias("logged_at"),
        F.lit(messages.RENTER_UPDATED).alias("action"),
        F.col("before").alias("old_data"),
        F.col("after").alias("new_data"),
    )


@short_lived_scratch()
def update_film_rates(
    warehouse: Warehouse, feed: DataFrame, strict: bool = False
) -> None:
    """Update film rental rates, and record each rate change in the rate history.

    Changes to or from null are applied but not recorded. Amounts out of range for the rate type are rejected.
    """
    run = warehouse.begin()
    apply_film_rates(run, feed, strict)
    run.publish()


def apply_film_rates(run: Run, feed: DataFrame, strict: bool = False) -> DataFrame:
    """Perform ``update_film_rates`` within an existing run. Returns the applied calls with their ``rental_rate``."""
    calls = new_calls(run, feed, "film_update")
    films = prune_by_key_ranges(run.read(FILMS), calls, "film_id")
    calls = skew_aware_join(
        calls,
        films.select("film_id", _wrap_in_struct(F.col("rental_rate")).alias("stored")),
        "film_id",
        "left",
    )
    outcomes = record_outcomes(
        run,
        _with_update_outcomes(
            calls, error=F.when(~_is_rate_in_range(), messages.RATE_TOO_LARGE)
        ),
        strict,
    )
    updates = outcomes.filter(has_outcome("updated")).withColumn(
        "rental_rate", F.col("amount").try_cast(_RATE_TYPE)
    )

    run.merge(
        FILMS,
        apply_latest_updates(films, updates, "film_id", CALL_ORDER, ["rental_rate"]),
    )
    rate_changes = _with_before_and_after(
        updates, "film_id", F.col("rental_rate")
    ).filter(F.col("before") != F.col("after"))
    run.append(
        RATE_HISTORY,
        rate_changes.withColumnsRenamed({"before": "old_rate", "after": "new_rate"}),
    )
    return updates


def rate_in_force(db: Tables, feed: DataFrame) -> DataFrame:
    """Return the film's rate as of each rental request, and the id of the update that set it, if any.

    This is an as-of join: requests and updates are unioned and ordered by film and time, so each request is
    matched only to the latest preceding update.
    """
    inventory = db.read(INVENTORY).select("inventory_id", "film_id")
    requests = skew_aware_join(
        get_distinct_calls(feed, "rental_insert").select(*CALL_ORDER, "inventory_id"),
        inventory,
        "inventory_id",
    )
    update_struct = F.struct(
        F.col("amount").try_cast(_RATE_TYPE).alias("rate"), "change_id"
    ).alias("update")
    updates = (
        get_distinct_calls(feed, "film_update")
        .filter(_is_rate_in_range())
        .select(*CALL_ORDER, "film_id", update_struct)
    )
    events = requests.drop("inventory_id").unionByName(
        updates, allowMissingColumns=True
    )
    events = materialize(events.filter(F.col("film_id").isNotNull()))

    requests_with_last_update = previous_value(
        events, "film_id", CALL_ORDER, F.col("update"), "last"
    ).filter(F.col("update").isNull())
    films = db.read(FILMS).select("film_id", "rental_rate")
    return skew_aware_join(
        requests_with_last_update, films, "film_id", like=events
    ).select(
        "change_id",
        "film_id",
        F.when(F.col("last").isNull(), F.col("rental_rate"))
        .otherwise(F.col("last.rate"))
        .alias("rate"),
        F.col("last.change_id").alias("rate_change_id"),
    )


def _is_rate_in_range() -> Column:
    return F.col("amount").isNull() | (F.abs("amount") < 100)


def _wrap_in_struct(value: Column) -> Column:
    """Wrap ``value`` in a struct to distinguish a null value from a missing row."""
    return F.struct(value.alias("value"))


def _with_update_outcomes(calls: DataFrame, error: Column) -> DataFrame:
    """Add ``outcome`` and ``error`` to ``calls``, whose ``stored`` column is null if the target row does not exist."""
    row_exists = F.col("stored").isNotNull()
    outcome = (
        F.when(~row_exists, "not_found")
        .when(error.isNotNull(), "rejected")
        .otherwise("updated")
    )
    return calls.withColumns({"outcome": outcome, "error": F.when(row_exists, error)})


def _with_before_and_after(updates: DataFrame, key: str, value: Column) -> DataFrame:
    """Return each update's ``before`` and ``after`` values. ``before`` comes from the previous update, else ``stored``."""
    changes = updates.select(key, *CALL_ORDER, "stored", value.alias("after"))
    changes = previous_value(
        changes, key, CALL_ORDER, _wrap_in_struct(F.col("after")), "previous"
    )
    return changes.select(
        key,
        *CALL_ORDER,
        F.coalesce("previous", "stored")["value"].alias("before"),
        "after"
    )
