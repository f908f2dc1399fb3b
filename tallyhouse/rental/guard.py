"""Accept or reject calls for new rentals. A customer with an unpaid rental may not rent again.

A call is valid (``sound``) if its rental id is unused. A debt is a stored rental with no stored payment. For both,
``settled`` is the order key of the first call that pays for or deletes the rental.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse import messages
from tallyhouse.operators.grouping import select_distinct_ids, union_by_name
from tallyhouse.operators.skew import skew_aware_join
from tallyhouse.operators.turns import select_non_overlapping
from tallyhouse.rental.debts import DebtContext
from tallyhouse.sources.feed import has_outcome, is_type, call_order_key
from tallyhouse.sources.scratch import materialize


class OpenItems(NamedTuple):
    """Inputs to the guard's checks. ``sound`` and ``debts`` both have ``rental_id``, ``customer_id`` and ``settled``.

    Attributes:
        sound: Valid calls, with their order key (``made``) and whether a stored payment exists (``prepaid``).
        debts: Debts referenced by a call in the batch.
        other_debts: The count of each customer's remaining debts, which the batch cannot settle.
    """

    sound: DataFrame
    debts: DataFrame
    other_debts: DataFrame


def get_open_items(context: DebtContext) -> OpenItems:
    """Return the batch's valid calls and the debts of the requesting customers."""
    valid_calls = context.ids.filter("call IS NOT NULL AND NOT taken").select(
        "rental_id", "call.*", "prepaid", "settled"
    )
    debts = context.ids.filter("stored AND NOT prepaid").select(
        "rental_id", "customer_id", "settled"
    )
    return OpenItems(valid_calls, debts, context.unnamed())


def get_first_deletes(items: OpenItems, calls: DataFrame) -> DataFrame:
    """Return the order key of each rental id's first delete as ``removed``.

    Deletes that precede the rental's insert are ignored. Does not check that the rental exists.
    """
    deletes = calls.filter(is_type("rental_delete")).select(
        "rental_id", call_order_key().alias("removed")
    )
    deletes = skew_aware_join(
        deletes, items.sound.select("rental_id", "made"), "rental_id", "left"
    )
    return (
        deletes.filter("made IS NULL OR removed > made")
        .groupBy("rental_id")
        .agg(F.min("removed").alias("removed"))
    )


def settle_deleted_rentals(items: OpenItems, deletes: DataFrame) -> OpenItems:
    """Update ``settled`` from the result of ``get_first_deletes``, since nothing is owed for a deleted rental."""
    settled = F.least("settled", "removed")
    valid_calls, debts = (
        df.join(deletes, "rental_id", "left").withColumn("settled", settled)
        for df in items[:2]
    )
    return items._replace(sound=valid_calls, debts=debts)


def accept_without_settlements(items: OpenItems) -> DataFrame:
    """Return the ``change_id`` of each accepted call, assuming nothing is settled during the batch.

    Accepts the first valid call of each debt-free customer, and all valid calls without a customer.
    """
    customer_calls = items.sound.filter("customer_id IS NOT NULL")
    first_calls = customer_calls.groupBy("customer_id").agg(F.min("made").alias("made"))
    debt_free_calls = first_calls.join(
        select_distinct_ids(_get_all_debts(items), "customer_id"),
        "customer_id",
        "left_anti",
    )
    return _get_anonymous_calls(items).union(debt_free_calls.select("made.change_id"))


def accept_sequentially(items: OpenItems) -> DataFrame:
    """Return the ``change_id`` of each valid call made while its customer has no outstanding debt."""
    debt_status = (
        _get_all_debts(items)
        .groupBy("customer_id")
        .agg(
            F.bool_or(F.col("settled").isNull()).alias("never_clear"),
            F.max("settled").alias("clear"),
        )
    )
    customer_calls = skew_aware_join(
        items.sound.filter("customer_id IS NOT NULL"),
        debt_status,
        "customer_id",
        "left",
    )
    eligible_calls = customer_calls.filter(
        "never_clear IS NULL OR (NOT never_clear AND made > clear)"
    )
    # A rental blocks its customer from the call until settlement. The interval is empty if it was already settled.
    interval_end = F.when(F.col("prepaid"), F.col("made")).when(
        F.col("settled").isNotNull(), F.greatest("made", "settled")
    )
    intervals = eligible_calls.select(
        "made.change_id", "customer_id", "made", interval_end
    ).toDF("id", "key", "start", "end")
    return _get_anonymous_calls(items).union(
        select_non_overlapping(materialize(intervals))
    )


def with_outcomes(
    calls: DataFrame, items: OpenItems, successful_ids: DataFrame
) -> DataFrame:
    """Add ``outcome`` and ``error`` to every call, given the ``change_id`` of each call that succeeded."""
    valid_ids = items.sound.select("made.change_id", F.lit(True).alias("_sound"))
    successful_ids = successful_ids.select("change_id", F.lit(True).alias("_success"))
    outcome = (
        F.when(is_type("payment_insert"), "booked")
        .when(
            is_type("rental_delete"),
            F.when(F.col("_success"), "deleted").otherwise("not_found"),
        )
        .when(F.col("_success"), "accepted")
        .when(F.col("_sound"), "owes")
        .otherwise("bad_key")
    )
    error = F.when(has_outcome("bad_key"), messages.BAD_KEY).when(
        has_outcome("owes"), messages.CUSTOMER_HAS_BALANCE_DUE
    )
    flagged_calls = calls.join(valid_ids, "change_id", "left").join(
        successful_ids, "change_id", "left"
    )
    return flagged_calls.select(*calls.columns, outcome.alias("outcome")).withColumn(
        "error", error
    )


def _get_all_debts(items: OpenItems) -> DataFrame:
    """Union ``debts`` with one unsettled placeholder row per customer in ``other_debts``."""
    return union_by_name(
        items.debts.select("customer_id", "settled"),
        items.other_debts.select("customer_id"),
    )


def _get_anonymous_calls(items: OpenItems) -> DataFrame:
    """Return valid calls with a null ``customer_id``, which are always accepted because they have no debtor."""
    return items.sound.filter("customer_id IS NULL").select("made.change_id")
