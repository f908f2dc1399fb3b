"""Jobs that insert and delete rentals.

Accepted rentals increment the staff counters, and rejected rentals are quarantined. Deleting a rental writes a
notification but leaves its payments and the staff counter unchanged. Jobs that run the debt check also maintain
customer debts incrementally, so the next batch avoids a full scan of rentals and payments; see ``debts``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse import messages
from tallyhouse.functions.text import format_template
from tallyhouse.operators.changes import increment_totals
from tallyhouse.operators.history import running_total
from tallyhouse.operators.skew import prune_to_batch
from tallyhouse.rental import facts, guard
from tallyhouse.rental.debts import DebtContext
from tallyhouse.rental.tables import (
    NOTIFICATIONS,
    PAYMENTS,
    RENTAL_MARKS,
    RENTALS,
    STAFF_COUNTERS,
)
from tallyhouse.sources.feed import (
    CALL_ORDER,
    has_outcome,
    read_journal,
    call_order_key,
    new_calls,
    record_outcomes,
)
from tallyhouse.sources.scratch import materialize, short_lived_scratch
from tallyhouse.sources.tables import Tables
from tallyhouse.sources.warehouse import Run, Warehouse


@short_lived_scratch()
def take_in_rentals(
    warehouse: Warehouse, feed: DataFrame, strict: bool = False
) -> None:
    """Process a batch of rental inserts, ignoring payment calls, so at most one is accepted per customer."""
    run = warehouse.begin()
    debts = DebtContext(run, feed, "rental_insert")
    calls = debts.calls
    open_items = guard.get_open_items(debts)
    outcomes = record_outcomes(
        run,
        guard.with_outcomes(
            calls, open_items, guard.accept_without_settlements(open_items)
        ),
        strict,
    )
    debts.settle(outcomes)
    run.append(RENTALS, new_rentals(outcomes))
    count_for_staff(run, new_rentals(outcomes))
    run.publish()


@short_lived_scratch()
def replay_rentals(warehouse: Warehouse, feed: DataFrame, strict: bool = False) -> None:
    """Process rental and payment inserts in call order, so a payment can unblock a customer mid-batch.

    Payments are also persisted so that the next batch starts from the correct debts.
    """
    run = warehouse.begin()
    debts = DebtContext(run, feed, "rental_insert", "payment_insert")
    calls = debts.calls
    open_items = guard.get_open_items(debts)
    outcomes = record_outcomes(
        run,
        guard.with_outcomes(calls, open_items, guard.accept_sequentially(open_items)),
        strict,
    )
    debts.settle(outcomes)
    run.append(RENTALS, new_rentals(outcomes))
    run.append(PAYMENTS, new_payments(outcomes))
    count_for_staff(run, new_rentals(outcomes))
    run.publish()


@short_lived_scratch()
def delete_rentals(warehouse: Warehouse, feed: DataFrame) -> None:
    """Delete stored rentals, paid or unpaid. Only the first delete call for each rental takes effect."""
    run = warehouse.begin()
    # Deletes do not depend on debts, but any existing debt state must be kept up to date.
    debts = (
        None
        if run.read(RENTAL_MARKS).isEmpty()
        else DebtContext(run, feed, "rental_delete")
    )
    calls = debts.calls if debts else new_calls(run, feed, "rental_delete")
    first_deletes = calls.groupBy("rental_id").agg(
        F.min(call_order_key()).alias("removed")
    )
    stored_ids = prune_to_batch(
        run.read(RENTALS).select("rental_id"), calls, "rental_id"
    )
    effective_deletes = first_deletes.join(stored_ids, "rental_id").select(
        "removed.change_id", F.lit("deleted").alias("outcome")
    )
    outcomes = calls.join(effective_deletes, "change_id", "left").fillna(
        "not_found", "outcome"
    )
    outcomes = record_outcomes(
        run, outcomes.withColumn("error", F.lit(None).cast("string"))
    )
    if debts:
        debts.settle(outcomes)
    run.merge(RENTALS, deletes=outcomes.filter(has_outcome("deleted")))
    run.append(NOTIFICATIONS, _build_notifications(outcomes))
    run.publish()


@short_lived_scratch()
def replay_calls(warehouse: Warehouse, feed: DataFrame, strict: bool = False) -> None:
    """Apply new rentals, payments and deletes together. Deleting an unpaid rental also clears its debt."""
    run = warehouse.begin()
    apply_calls(run, feed, strict)
    run.publish()


def apply_calls(run: Run, feed: DataFrame, strict: bool = False) -> DataFrame:
    """Apply the ``replay_calls`` logic within an existing run and return the calls with their outcomes."""
    debts = DebtContext(run, feed, "rental_insert", "payment_insert", "rental_delete")
    calls = debts.calls
    open_items = guard.get_open_items(debts)
    deletes = materialize(guard.get_first_deletes(open_items, calls))
    accepted = materialize(
        guard.accept_sequentially(guard.settle_deleted_rentals(open_items, deletes))
    )
    inserted = open_items.sound.select("rental_id", "made.change_id").join(
        accepted, "change_id", "left_semi"
    )
    existing_ids = (
        debts.ids.filter("stored")
        .select("rental_id")
        .union(inserted.select("rental_id"))
    )
    effective_deletes = deletes.join(existing_ids, "rental_id").select(
        "removed.change_id"
    )
    outcomes = record_outcomes(
        run,
        guard.with_outcomes(calls, open_items, accepted.union(effective_deletes)),
        strict,
    )
    debts.settle(outcomes)

    deleted = outcomes.filter(has_outcome("deleted"))
    run.merge(
        RENTALS, new_rentals(outcomes).join(deleted, "rental_id", "left_anti"), deleted
    )
    run.append(PAYMENTS, new_payments(outcomes))
    run.append(NOTIFICATIONS, _build_notifications(outcomes))
    count_for_staff(run, new_rentals(outcomes))
    return outcomes


def count_for_staff(run: Run, rentals: DataFrame) -> None:
    """Increment the staff counters for new rentals. Counters start at 0 regardless of historical rentals."""
    staff_counts = facts.count_rentals(
        rentals.filter(F.col("staff_id").isNotNull()), "staff_id"
    )
    run.merge(
        STAFF_COUNTERS,
        increment_totals(run.read(STAFF_COUNTERS), staff_counts, STAFF_COUNTERS.key),
    )


def with_staff_count(db: Tables) -> DataFrame:
    """Return all processed rental inserts with ``staff_count``, each employee's running count of accepted calls."""
    calls = read_journal(db, "rental_insert").select(
        *CALL_ORDER, "rental_id", "customer_id", "staff_id", "error"
    )
    is_counted = F.col("error").isNull() & F.col("staff_id").isNotNull()
    numbered = running_total(
        calls.filter(is_counted), "staff_id", CALL_ORDER, F.lit(1), "staff_count"
    )
    return numbered.unionByName(calls.filter(~is_counted), allowMissingColumns=True)


def new_rentals(outcomes: DataFrame) -> DataFrame:
    """Build rental rows from the accepted calls."""
    rented_at = F.col("changed_at").alias("rented_at")
    accepted = outcomes.filter(has_outcome("accepted"))
    return accepted.select(
        "rental_id", "customer_id", "inventory_id", "staff_id", rented_at
    )


def new_payments(outcomes: DataFrame) -> DataFrame:
    """Build payment rows from the booked calls."""
    paid_at = F.col("changed_at").alias("paid_at")
    return outcomes.filter(has_outcome("booked")).select(
        "rental_id", "customer_id", "amount", paid_at
    )


def _build_notifications(outcomes: DataFrame) -> DataFrame:
    message = format_template(messages.RENTAL_DELETED, "rental_id").alias("message")
    return outcomes.filter(has_outcome("deleted")).select(
        "rental_id", message, F.col("changed_at").alias("notified_at")
    )
