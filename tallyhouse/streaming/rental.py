"""Streaming jobs for the rental chain."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.money import from_cents
from tallyhouse.operators.changes import increment_totals, add_column_if_missing
from tallyhouse.operators.sizes import prune_by_key_ranges
from tallyhouse.operators.skew import prune_to_batch
from tallyhouse.rental import facts
from tallyhouse.rental.intake import count_for_staff
from tallyhouse.rental.tables import RENTALS, RENTERS
from tallyhouse.rental.updates import CONTACT_COLUMNS
from tallyhouse.sources.feed import CALL_ORDER, is_type
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import Table, Tables
from tallyhouse.sources.warehouse import Run, Warehouse
from tallyhouse.streaming.sink import start_warehouse_sink

STORE_DAY_REVENUE = Table(
    "store_day_revenue",
    "store_id bigint, paid_date date, n_payments bigint, revenue decimal(20,2)",
    key=("store_id", "paid_date"),
)
UNPAID_RENTALS = Table(
    "unpaid_rentals",
    "rental_id bigint, customer_id bigint, rented_at timestamp_ntz",
    key=("rental_id",),
)
# The ids of the rentals that have been paid but have not arrived yet.
UNMATCHED_PAYMENTS = Table("unmatched_payments", "rental_id bigint", key=("rental_id",))
# Bitmap of the rental ids seen so far. Each word covers 64 consecutive ids and is keyed by the first of them.
RENTALS_SEEN = Table("rentals_seen", "word bigint, bits bigint", key=("word",))


def maintain_staff_counters(
    warehouse: Warehouse, rentals: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Incrementally update each employee's rental count from the rentals stream."""
    return start_warehouse_sink(
        warehouse, "keep_staff_counters", rentals, ["staff_id"], count_for_staff, every
    )


def maintain_store_day_revenue(
    warehouse: Warehouse, payments: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Incrementally aggregate revenue by store and payment date, with no cutoff for late-arriving payments."""

    def update_revenue(run: Run, batch: DataFrame) -> None:
        batch = batch.filter(F.col("paid_at").isNotNull()).withColumn(
            "paid_date", F.col("paid_at").cast("date")
        )
        rentals = prune_to_batch(
            run.read(RENTALS).select("rental_id", "inventory_id"), batch, "rental_id"
        )
        inventory = prune_to_batch(
            facts.get_store_inventory(run).drop("film_id"), rentals, "inventory_id"
        )
        increments = (
            facts.join_payments_to_inventory(batch, rentals, inventory, "paid_date")
            .groupBy(*STORE_DAY_REVENUE.key)
            .agg(
                *facts.sum_measures("n_payments"),
                from_cents(F.sum("cents")).alias("revenue"),
            )
        )
        totals = prune_by_key_ranges(run.read(STORE_DAY_REVENUE), batch, "paid_date")
        run.merge(
            STORE_DAY_REVENUE,
            increment_totals(totals, increments, STORE_DAY_REVENUE.key),
        )

    return start_warehouse_sink(
        warehouse,
        "keep_store_day_revenue",
        payments,
        ["rental_id", "amount", "paid_at"],
        update_revenue,
        every,
    )


def maintain_unpaid_rentals(
    warehouse: Warehouse,
    rentals: DataFrame,
    payments: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the table of rentals with no matching payment, regardless of arrival order.

    A rental is reconciled with its first payment, so the state holds only unmatched records, plus one bit per rental
    to distinguish additional payments from early-arriving ones. A stream-stream join would retain every row forever.
    """
    value_columns = "is_rented", "is_paid", "customer_id", "rented_at"

    def reconcile_payments(run: Run, batch: DataFrame) -> None:
        keyed_rows = batch.filter(F.col("rental_id").isNotNull())
        incoming = keyed_rows.groupBy("rental_id").agg(
            *(F.max(name).alias(name) for name in value_columns)
        )
        incoming = materialize(incoming.withColumn("word", F.expr("rental_id & ~63")))
        seen_bitmap = prune_to_batch(run.read(RENTALS_SEEN), incoming, "word")
        bit_mask = F.expr("shiftleft(1L, int(rental_id & 63))")
        with_state = incoming.join(seen_bitmap, "word", "left").withColumn(
            "was_seen", F.col("bits").bitwiseAND(bit_mask) != 0
        )
        for table, flag in (
            (UNPAID_RENTALS, "was_unpaid"),
            (UNMATCHED_PAYMENTS, "was_paid"),
        ):
            stored_ids = prune_to_batch(
                run.read(table).select("rental_id"), incoming, "rental_id"
            )
            with_state = with_state.join(
                stored_ids.withColumn(flag, F.lit(True)), "rental_id", "left"
            )
        transition = (
            F.when(F.expr("was_unpaid AND is_paid"), "settled")
            .when(F.expr("was_paid AND is_rented"), "matched")
            .when(F.expr("NOT was_seen AND is_rented AND NOT is_paid"), "unpaid")
            .when(
                F.expr("NOT was_seen AND NOT is_rented AND NOT was_paid"), "unmatched"
            )
        )
        changes = materialize(
            with_state.fillna(False)
            .withColumn("step", transition)
            .filter("step IS NOT NULL")
        )
        unpaid = changes.filter("step = 'unpaid'").select(UNPAID_RENTALS.schema.names)
        unmatched = changes.filter("step = 'unmatched'").select("rental_id")
        run.merge(UNPAID_RENTALS, unpaid, deletes=changes.filter("step = 'settled'"))
        run.merge(
            UNMATCHED_PAYMENTS, unmatched, deletes=changes.filter("step = 'matched'")
        )
        bitmap_updates = (
            incoming.filter("is_rented")
            .groupBy("word")
            .agg(F.bit_or(bit_mask).alias("new"))
            .join(seen_bitmap, "word", "left")
        )
        run.merge(
            RENTALS_SEEN,
            bitmap_updates.selectExpr("word", "new | zeroifnull(bits) AS bits"),
        )

    payment_events = payments.drop("customer_id").withColumn("is_paid", F.lit(True))
    events = rentals.withColumn("is_rented", F.lit(True)).unionByName(
        payment_events, allowMissingColumns=True
    )
    return start_warehouse_sink(
        warehouse,
        "keep_unpaid_rentals",
        events,
        ["rental_id", *value_columns],
        reconcile_payments,
        every,
    )


def renters_with_last_update(db: Tables) -> DataFrame:
    """Return the renters table with the timestamp and id of each customer's latest streamed update, if any."""
    renters = add_column_if_missing(
        db.read(RENTERS), "last_changed_at", F.lit(None).cast("timestamp_ntz")
    )
    return add_column_if_missing(renters, "last_change_id", F.lit(None).cast("bigint"))


def merge_renter_updates(
    warehouse: Warehouse, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Merge streamed updates into the renters table. A late or duplicate update never overwrites a newer one."""

    def merge_batch(run: Run, batch: DataFrame) -> None:
        batch = batch.filter(is_type("renter_update"))
        renters = prune_by_key_ranges(
            renters_with_last_update(run), batch, "customer_id"
        )
        latest_updates = batch.groupBy("customer_id").agg(
            F.max(F.struct(*CALL_ORDER, *CONTACT_COLUMNS)).alias("call")
        )
        stored_version = F.struct(
            *(F.col(f"last_{name}").alias(name) for name in CALL_ORDER)
        )
        rows_to_update = renters.join(latest_updates, "customer_id").filter(
            F.col("call").dropFields(*CONTACT_COLUMNS) > stored_version
        )
        new_values = {name: F.col("call")[name] for name in CONTACT_COLUMNS}
        new_values |= {f"last_{name}": F.col("call")[name] for name in CALL_ORDER}
        run.merge(
            RENTERS, rows_to_update.withColumns(new_values).select(renters.columns)
        )

    columns = "change_type", "customer_id", *CALL_ORDER, *CONTACT_COLUMNS
    return start_warehouse_sink(
        warehouse, "keep_renters_current", feed, columns, merge_batch, every
    )
