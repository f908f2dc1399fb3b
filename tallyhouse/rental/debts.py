"""State that the rental guard persists between batches, so each batch reads only the ids and customers it references.

Most rental ids need no state: they are either unused or belong to a stored, paid rental. The rest get a status in
``mark``: ``unpaid`` if the rental exists and has no payment, ``prepaid`` if a payment references an id that is still
unused, and ``retired`` if the rental was rejected or deleted. Unpaid rentals are also counted per customer, so
checking a call reads one row even for an account with millions of them.

Both tables are built once from all rentals and payments, then updated incrementally by the guard's runs. They are
rebuilt only if another writer has changed rentals or rewritten payments.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.grouping import select_distinct_ids, union_by_name
from tallyhouse.operators.skew import prune_to_batch
from tallyhouse.rental.tables import CUSTOMER_DEBTS, PAYMENTS, RENTAL_MARKS, RENTALS
from tallyhouse.session import run_concurrently
from tallyhouse.sources.feed import (
    has_outcome,
    is_type,
    read_journal,
    call_order_key,
    new_calls,
)
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import Tables
from tallyhouse.sources.tracking import DerivedTable, ChangeTracker
from tallyhouse.sources.warehouse import Run


class DebtContext:
    """A run's batch of new calls of the given types, with the state of their rental ids and customers.

    Attributes:
        calls: The result of ``new_calls``.
        ids: One row per ``rental_id`` in the batch. The ``stored``, ``taken`` and ``prepaid`` flags give its state
            before the batch; unpaid rentals also have a ``customer_id``. See also ``get_first_calls``.
    """

    def __init__(self, run: Run, feed: DataFrame, *call_types: str):
        tasks = partial(new_calls, run, feed, *call_types), partial(
            _load_debt_state, run
        )
        self.calls, (self._marks, self._counts, external_payments) = run_concurrently(
            run.spark, tasks
        )
        paid_ids = external_payments.selectExpr(
            "rental_id", "customer_id", "true AS prepaid"
        )
        batch_ids = get_first_calls(
            union_by_name(self.calls, paid_ids), F.max("prepaid").alias("prepaid")
        )
        stored_ids = prune_to_batch(
            run.read(RENTALS).select("rental_id"), batch_ids, "rental_id"
        ).withColumn("stored", F.lit(True))
        id_state = batch_ids.join(
            prune_to_batch(self._marks.rows, batch_ids, "rental_id"),
            "rental_id",
            "left",
        )
        id_state = id_state.join(stored_ids, "rental_id", "left").fillna(False)
        flags = {
            "taken": F.expr("stored OR mark <=> 'retired'"),
            "prepaid": F.expr(
                "prepaid OR mark <=> 'prepaid' OR (stored AND mark IS NULL)"
            ),
        }
        self.ids = materialize(id_state.withColumns(flags))

    def unnamed(self) -> DataFrame:
        """Count each requesting customer's unpaid rentals outside the batch as ``n_unpaid``, omitting zeros."""
        requesting_customers = select_distinct_ids(
            self.ids, "call.customer_id", "customer_id"
        )
        return get_unlisted_debt_counts(
            self._counts.rows,
            requesting_customers,
            count_debts(self.ids, _debtor_id("mark")),
        )

    def settle(self, call_outcomes: DataFrame) -> None:
        """Update both state tables based on the ``outcome`` of each call in the batch."""
        outcome_flags = (
            F.bool_or(has_outcome(outcome)).alias(outcome)
            for outcome in ("accepted", "deleted")
        )
        ids = self.ids.join(
            call_outcomes.groupBy("rental_id").agg(*outcome_flags), "rental_id", "left"
        ).fillna(False)
        is_paid = F.expr("prepaid OR settled IS NOT NULL")
        mark = (
            F.when(
                F.expr("(stored OR accepted) AND NOT deleted"),
                F.when(~is_paid, "unpaid"),
            )
            .when(F.expr("taken OR call IS NOT NULL"), "retired")
            .when(is_paid, "prepaid")
        )
        customer_id = F.expr(
            "if(accepted, call.customer_id, customer_id) AS customer_id"
        )
        changes = ids.select(
            "rental_id", customer_id, F.col("mark").alias("before"), mark.alias("mark")
        )
        changes = materialize(changes.filter("NOT mark <=> before"))
        self._marks.update(changes, stays=F.col("mark").isNotNull())
        update_debt_counts(
            self._counts, changes, _debtor_id("before"), _debtor_id("mark")
        )


def get_first_calls(calls: DataFrame, *aggregates: Column) -> DataFrame:
    """Return each ``rental_id`` with its first insert as ``call`` and its first payment's order key as ``settled``.

    Only the first insert for an id can succeed. ``call`` is a struct of its order key (``made``) and ``customer_id``.
    """
    call = F.struct(call_order_key().alias("made"), "customer_id")
    by_rental = calls.filter(F.col("rental_id").isNotNull()).groupBy("rental_id")
    return by_rental.agg(
        F.min(F.when(is_type("rental_insert"), call)).alias("call"),
        F.min(F.when(is_type("payment_insert"), call_order_key())).alias("settled"),
        *aggregates,
    )


def derive_marks(db: Tables, *used_ids: DataFrame) -> DataFrame:
    """Compute all marks in one pass over rentals and payments. ``used_ids`` lists additional ids already in use."""
    references = union_by_name(
        db.read(RENTALS).selectExpr(
            "rental_id", "customer_id", "true AS stored", "true AS used"
        ),
        db.read(PAYMENTS).selectExpr("rental_id", "true AS paid"),
        *(ids.selectExpr("rental_id", "true AS used") for ids in used_ids),
    )
    by_rental = references.filter(F.col("rental_id").isNotNull()).groupBy("rental_id")
    ids = by_rental.agg(
        *(F.max(name).alias(name) for name in references.columns[1:])
    ).fillna(False)
    mark = (
        F.when(F.col("stored"), F.when(~F.col("paid"), "unpaid"))
        .when(F.col("used"), "retired")
        .otherwise("prepaid")
    )
    return ids.select("rental_id", "customer_id", mark.alias("mark")).filter(
        F.col("mark").isNotNull()
    )


def count_debts(rentals: DataFrame, debtor_id: Column) -> DataFrame:
    """Count rentals per non-null ``debtor_id``, returning ``customer_id`` and ``n_unpaid``."""
    return (
        rentals.filter(debtor_id.isNotNull())
        .groupBy(debtor_id.alias("customer_id"))
        .agg(F.count("*").alias("n_unpaid"))
    )


def get_unlisted_debt_counts(
    counts: DataFrame, customers: DataFrame, listed_counts: DataFrame
) -> DataFrame:
    """Subtract ``listed_counts`` from ``counts`` for the distinct ``customers``, keeping only positive results."""
    customer_counts = prune_to_batch(counts, customers, "customer_id").join(
        customers, "customer_id", "left_semi"
    )
    joined = customer_counts.join(
        listed_counts.withColumnRenamed("n_unpaid", "n_listed"), "customer_id", "left"
    )
    return joined.selectExpr(
        "customer_id", "n_unpaid - zeroifnull(n_listed) AS n_unpaid"
    ).filter("n_unpaid > 0")


def update_debt_counts(
    counts: DerivedTable, rentals: DataFrame, before: Column, after: Column
) -> None:
    """Update ``counts`` for rentals whose debtor changed from ``before`` to ``after``. Either may be null."""
    deltas = rentals.select(
        F.stack(F.lit(2), before, F.lit(-1), after, F.lit(1)).alias("customer_id", "n")
    )
    counts.add(
        deltas.dropna()
        .groupBy("customer_id")
        .agg(F.sum("n").alias("n_unpaid"))
        .filter("n_unpaid != 0")
    )


def _load_debt_state(run: Run) -> tuple[DerivedTable, DerivedTable, DataFrame]:
    """Return the marks, the debt counts and any payments added since by other writers. Rebuild the state if stale."""
    tracker = ChangeTracker(run, CUSTOMER_DEBTS.name)
    checks = partial(tracker.is_current, RENTALS), partial(tracker.added_rows, PAYMENTS)
    is_current, external_payments = run_concurrently(run.spark, checks)
    if is_current and external_payments is not None:
        return (
            DerivedTable(run, RENTAL_MARKS),
            DerivedTable(run, CUSTOMER_DEBTS),
            external_payments,
        )

    used_by_calls = read_journal(run, "rental_insert", "rental_delete").filter(
        ~has_outcome("not_found")
    )
    marks = materialize(derive_marks(run, used_by_calls))
    counts = count_debts(marks, _debtor_id("mark"))
    return (
        DerivedTable(run, RENTAL_MARKS, marks),
        DerivedTable(run, CUSTOMER_DEBTS, counts),
        run.read(PAYMENTS).limit(0),
    )


def _debtor_id(mark_col: str) -> Column:
    return F.when(F.col(mark_col) == "unpaid", F.col("customer_id"))
