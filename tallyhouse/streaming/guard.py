"""Rental validation for a stream with late, out-of-order and duplicate calls.

Each rental is accepted or rejected as soon as its call arrives. A late call can reverse that decision and cascade to
any of the customer's later decisions, but never affects earlier decisions or other customers. Each micro-batch
therefore re-evaluates its customers' requests from the date of its earliest call. Its cost depends on how late
its calls are, not on the length of the history or how much an account owes.

Each relevant rental id has a *timeline*: when it was first requested (``made``; null for a stored rental), first
``paid`` and first ``removed`` after that. None of these depends on a decision. ``is_rented`` does: the rental was
stored or its call was accepted. If the stored rentals or payments change, all calls are re-evaluated.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.grouping import select_distinct_ids, union_by_name
from tallyhouse.operators.history import running_total
from tallyhouse.operators.sizes import prune_by_key_ranges
from tallyhouse.operators.skew import skew_aware_join, prune_to_batch
from tallyhouse.rental import debts, guard
from tallyhouse.rental.tables import CUSTOMER_DEBTS, PAYMENTS, RENTALS
from tallyhouse.sources.feed import CALL_ORDER, has_outcome, is_type, call_order_key
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import Table, Tables, empty_dataframe
from tallyhouse.sources.tracking import DerivedTable, ChangeTracker
from tallyhouse.sources.warehouse import Run, Warehouse
from tallyhouse.streaming.sink import start_warehouse_sink

_EVENT_POSITION_TYPE = "struct<changed_at timestamp_ntz, change_id bigint>"
_REQUEST_DDL = """change_id bigint, changed_at timestamp_ntz, rental_id bigint, customer_id bigint, inventory_id bigint,
    staff_id bigint"""

# Parquet statistics let scans skip old calls and timelines on a date column, but not on a timestamp_ntz column.
ARRIVED_CALLS = Table(
    "arrived_rental_calls",
    f"{_REQUEST_DDL}, change_type string, call_date date",
    key=("change_id",),
    append_only=True,
)
TIMELINES = Table(
    "rental_timelines",
    f"""rental_id bigint, customer_id bigint, made {_EVENT_POSITION_TYPE}, paid {_EVENT_POSITION_TYPE}, removed {_EVENT_POSITION_TYPE}, prepaid boolean,
    is_rented boolean, last_date date""",
    key=("rental_id",),
)
UNPAID_COUNTS = Table(
    "unpaid_rental_counts", CUSTOMER_DEBTS.ddl, key=CUSTOMER_DEBTS.key
)
ACCEPTED_RENTALS = Table(
    "accepted_rental_calls",
    f"{_REQUEST_DDL}, n_unpaid bigint, outcome string",
    key=("change_id",),
)
REFUSED_RENTALS = Table(
    "refused_rental_calls", f"{ACCEPTED_RENTALS.ddl}, error string", key=("change_id",)
)


def validate_rental_calls(
    warehouse: Warehouse, feed: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain the accepted and refused rental tables by evaluating all calls received so far in event order.

    The stored rentals and payments are the initial state before the first call, and are not modified.
    """
    return start_warehouse_sink(
        warehouse,
        "guard_rentals",
        feed,
        ARRIVED_CALLS.schema.names,
        _process_batch,
        trigger_interval,
    )


def read_rental_decisions(source: Tables) -> DataFrame:
    """Read all rental requests so far, each with its ``outcome`` and the customer's ``n_unpaid`` just before it."""
    return union_by_name(source.read(ACCEPTED_RENTALS), source.read(REFUSED_RENTALS))


def unpaid_rentals(source: Tables) -> DataFrame:
    """Return the ``customer_id`` and ``rental_id`` of each rental that is unpaid after all calls so far."""
    return (
        source.read(TIMELINES)
        .filter(_debtor_id().isNotNull())
        .select("customer_id", "rental_id")
    )


def _process_batch(run: Run, batch: DataFrame) -> None:
    batch = batch.filter(is_type("rental_insert", "payment_insert", "rental_delete"))
    previous_calls = run.read(ARRIVED_CALLS)
    calls = batch.distinct().join(
        prune_by_key_ranges(previous_calls, batch, "change_id").select("change_id"),
        "change_id",
        "left_anti",
    )
    calls = materialize(calls.withColumn("call_date", F.col("changed_at").cast("date")))
    run.append(ARRIVED_CALLS, calls)
    all_calls = previous_calls.unionByName(calls)

    tables = TIMELINES, UNPAID_COUNTS, ACCEPTED_RENTALS, REFUSED_RENTALS
    is_current = ChangeTracker(run, TIMELINES.name).is_current(RENTALS, PAYMENTS)
    calls, rebuilt_state = (
        (calls, {}) if is_current else (all_calls, _build_initial_state(run))
    )
    (start_date,) = calls.agg(F.min("call_date")).first()
    if start_date or not is_current:
        state = {
            table: DerivedTable(run, table, rebuilt_state.get(table))
            for table in tables
        }
        _update_decisions(
            state, run.read(RENTALS), calls, all_calls, start_date or date.max
        )


def _build_initial_state(run: Run) -> dict[Table, DataFrame]:
    empty_state = {
        table: empty_dataframe(run.spark, table.schema)
        for table in (TIMELINES, ACCEPTED_RENTALS, REFUSED_RENTALS)
    }
    marks = debts.derive_marks(run)
    stored_statuses = marks.selectExpr(
        "rental_id",
        "customer_id",
        "mark = 'prepaid' AS prepaid",
        "mark = 'unpaid' AS is_rented",
    )
    timelines = materialize(union_by_name(empty_state[TIMELINES], stored_statuses))
    return empty_state | {
        TIMELINES: timelines,
        UNPAID_COUNTS: debts.count_debts(timelines, _debtor_id()),
    }


def _update_decisions(
    state: dict[Table, DerivedTable],
    rentals: DataFrame,
    calls: DataFrame,
    all_calls: DataFrame,
    start_date: date,
) -> None:
    """Apply the new ``calls``, all dated on or after ``start_date``, and re-evaluate the affected decisions."""
    recent_calls = all_calls.filter(F.col("call_date") >= start_date)
    previous_timelines = state[TIMELINES].rows
    updated_timelines = materialize(
        _compute_updated_timelines(previous_timelines, rentals, calls, recent_calls)
    )
    requester_ids = calls.filter(is_type("rental_insert")).select("customer_id")
    affected_ids = requester_ids.union(
        updated_timelines.select(
            F.explode(F.array("customer_id", "former_customer_id"))
        )
    )
    customers = materialize(select_distinct_ids(affected_ids, "customer_id"))

    unchanged_timelines = _filter_by_customers(
        customers, previous_timelines.filter(F.col("last_date") >= start_date)
    ).join(updated_timelines, "rental_id", "left_anti")
    timelines = union_by_name(
        updated_timelines, unchanged_timelines.withColumn("former_debtor", _debtor_id())
    )
    timelines = materialize(timelines.withColumn("settled", F.least("paid", "removed")))
    needs_replay = (F.col("made.changed_at").cast("date") >= start_date).eqNullSafe(
        True
    )
    listed_debt_counts = debts.count_debts(timelines, F.col("former_debtor"))
    open_items = guard.OpenItems(
        sound=timelines.filter(needs_replay),
        debts=timelines.filter(~needs_replay & F.expr("is_rented AND NOT prepaid")),
        other_debts=debts.get_unlisted_debt_counts(
            state[UNPAID_COUNTS].rows, customers, listed_debt_counts
        ),
    )
    accepted = guard.accept_sequentially(open_items).withColumn(
        "is_rented", F.lit(True)
    )
    replayed = open_items.sound.drop("is_rented").withColumn(
        "change_id", F.col("made.change_id")
    )
    timelines = materialize(
        union_by_name(
            timelines.filter(~needs_replay),
            replayed.join(accepted, "change_id", "left").fillna(False),
        )
    )

    requests = _filter_by_customers(
        customers, recent_calls.filter(is_type("rental_insert"))
    )
    decisions = guard.with_outcomes(
        requests, open_items, timelines.filter("is_rented AND change_id IS NOT NULL")
    )
    decisions = decisions.join(
        _count_unpaid_before(requests, timelines, open_items.other_debts),
        "change_id",
        "left",
    )
    decisions = materialize(decisions.fillna(0, "n_unpaid"))

    last_date = F.greatest("made", "paid", "removed")["changed_at"].cast("date")
    state[TIMELINES].update(timelines.withColumn("last_date", last_date))
    debts.update_debt_counts(
        state[UNPAID_COUNTS], timelines, F.col("former_debtor"), _debtor_id()
    )
    state[ACCEPTED_RENTALS].update(decisions, stays=has_outcome("accepted"))
    state[REFUSED_RENTALS].update(decisions, stays=~has_outcome("accepted"))


def _compute_updated_timelines(
    timelines: DataFrame, rentals: DataFrame, calls: DataFrame, recent_calls: DataFrame
) -> DataFrame:
    """Return updated timelines for the rental ids in ``calls``, along with their previous customer and debtor."""
    existing_ids = prune_to_batch(
        rentals.select("rental_id"), calls.filter(is_type("rental_insert")), "rental_id"
    )
    joined = (
        debts.get_first_calls(calls)
        .join(existing_ids.withColumn("is_taken", F.lit(True)), "rental_id", "left")
        .join(prune_to_batch(timelines, calls, "rental_id"), "rental_id", "left")
        .fillna(False)
    )
    is_first_insert = F.expr(
        "NOT is_taken AND call IS NOT NULL AND (made IS NULL OR call.made < made)"
    )
    column_updates = {
        name: F.when(is_first_insert, F.col("call")[name]).otherwise(F.col(name))
        for name in ("made", "customer_id")
    }
    column_updates |= {
        "paid": F.least("paid", "settled"),
        "former_customer_id": F.col("customer_id"),
    }
    updated_timelines = materialize(
        joined.withColumns(column_updates | {"former_debtor": _debtor_id()}).drop(
            "call", "settled", "is_taken"
        )
    )

    # A late insert can make previously received deletes take effect. Those all follow it in event time,
    # so they are in recent_calls.
    deletes = recent_calls.filter(is_type("rental_delete")).select(
        "rental_id", call_order_key().alias("deleted")
    )
    deletes = skew_aware_join(
        deletes, updated_timelines.select("rental_id", "made", "is_rented"), "rental_id"
    )
    effective_deletes = deletes.filter("ifnull(deleted > made, is_rented)").groupBy(
        "rental_id"
    )
    updated_timelines = updated_timelines.join(
        effective_deletes.agg(F.min("deleted").alias("deleted")), "rental_id", "left"
    )
    return updated_timelines.withColumn("removed", F.least("removed", "deleted")).drop(
        "deleted"
    )


def _count_unpaid_before(
    requests: DataFrame, timelines: DataFrame, other_debts: DataFrame
) -> DataFrame:
    """Return ``change_id`` and ``n_unpaid`` (debts opened minus settled so far) for each request with a customer."""
    debt_timelines = timelines.filter(
        "is_rented AND NOT prepaid AND NOT (settled < made) <=> true"
    )
    deltas = union_by_name(
        requests.selectExpr("customer_id", "rental_id", *CALL_ORDER, "0L AS step"),
        debt_timelines.selectExpr("customer_id", "rental_id", "made.*", "1L AS step"),
        debt_timelines.filter("settled IS NOT NULL").selectExpr(
            "customer_id", "rental_id", "settled.*", "-1L AS step"
        ),
        other_debts.selectExpr("customer_id", "n_unpaid AS step"),
    ).filter("customer_id IS NOT NULL")
    # Debts that predate all calls have a null timestamp and sort first. A request sorts before the debt it creates.
    order_cols = *CALL_ORDER, "step", "rental_id"
    running_counts = running_total(
        materialize(deltas), "customer_id", order_cols, F.col("step"), "n_unpaid"
    )
    return running_counts.filter("step = 0").select("change_id", "n_unpaid")


def _filter_by_customers(customers: DataFrame, df: DataFrame) -> DataFrame:
    """Filter ``df`` to rows that match ``customers`` or have a null ``customer_id``."""
    matched = skew_aware_join(
        df.filter("customer_id IS NOT NULL"), customers, "customer_id", "left_semi"
    )
    return matched.unionByName(df.filter("customer_id IS NULL"))


def _debtor_id() -> Column:
    return F.when(
        F.expr("is_rented AND NOT prepaid AND paid IS NULL AND removed IS NULL"),
        F.col("customer_id"),
    )
