"""The denormalised ledger: one row per rental with its film, store, categories and revenue, partitioned by month.

All joins run at build time, so a report only scans the partitions for its period. When rentals or payments change,
the rentals in the changed files are compared with their ledger rows, which retain ``inventory_id`` for that
purpose. Only rows that differ are rejoined to the film tables, and only their partitions are rewritten. A
late-arriving payment therefore rewrites a single month, regardless of how much history the ledger holds.
"""

import logging
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_of
from tallyhouse.functions.money import to_cents, total_or_zero
from tallyhouse.operators.grouping import union_by_name
from tallyhouse.operators.sieve import KeyFilter
from tallyhouse.operators.sizes import build_key_range_predicate
from tallyhouse.operators.skew import skew_aware_join, prune_to_batch
from tallyhouse.rental import facts
from tallyhouse.rental.tables import (
    FILM_CATEGORIES,
    FILMS,
    INVENTORY,
    LEDGER,
    PAYMENTS,
    RENTALS,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize, short_lived_scratch
from tallyhouse.sources.tables import DataFrameSource, Tables
from tallyhouse.sources.tracking import ChangeTracker
from tallyhouse.sources.warehouse import Run, Warehouse

log = logging.getLogger(__name__)

# These columns determine the rest of a ledger row, provided the inventory and film tables are unchanged.
_RENTAL_COLUMNS = [
    "customer_id",
    "inventory_id",
    "staff_id",
    "rented_at",
    "returned_at",
    "n_payments",
    "revenue",
]


@short_lived_scratch()
def build_ledger(warehouse: Warehouse) -> None:
    """Refresh the ledger. The previous version remains readable until the refresh is published.

    The ledger is fully rebuilt on the first run and after any change to inventory, films or film categories.
    """
    run = warehouse.begin()
    tracker = ChangeTracker(run, LEDGER.name)
    if tracker.is_current(RENTALS, PAYMENTS, INVENTORY, FILMS, FILM_CATEGORIES, LEDGER):
        return
    ledger_ids = run.read(LEDGER).select("rental_id")
    candidate_ids = run_concurrently(
        run.spark,
        [
            partial(tracker.touched_ids, table, ledger_ids)
            for table in (RENTALS, PAYMENTS)
        ],
    )
    can_compare = "inventory_id" in run.read(LEDGER).columns and all(
        ids is not None for ids in candidate_ids
    )
    if tracker.is_current(INVENTORY, FILMS, FILM_CATEGORIES, LEDGER) and can_compare:
        _refresh_ledger_rows(run, union_by_name(*candidate_ids))
    else:
        log.info("writing the whole ledger")
        run.replace(LEDGER, build_ledger_rows(run))
    run.publish()


def build_ledger_rows(db: Tables) -> DataFrame:
    """Build a row for every rental, dated or not. Unmatched inventory or films yield nulls and empty categories."""
    rentals = db.read(RENTALS)
    return _with_films(
        db, _with_payment_totals(rentals, db.read(PAYMENTS)), like=rentals
    )


def read_ledger(
    db: Tables, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Read the rentals that began in ``[start, end)``. Undated rentals are included only if neither bound is set."""
    ledger = db.read(LEDGER).select(LEDGER.schema.names)
    return LEDGER.period(ledger, start, end) if start or end else ledger


def period_summary(db: Tables, start: date, end: date) -> DataFrame:
    """Aggregate a period's monthly rentals, unpaid rentals and revenue, overall and by store, language and category.

    Scans the period's partitions once, with no joins. ``member_id`` is null for the overall total and for rentals
    with an unknown store or language. A film in several categories is counted in full in each.
    """

    def dimension_member(dimension: str, member_id: Column) -> Column:
        return F.struct(
            F.lit(dimension).alias("dimension"),
            member_id.cast("bigint").alias("member_id"),
        )

    scalar_members = (
        dimension_member("all", F.lit(None)),
        dimension_member("store", F.col("store_id")),
        dimension_member("language", F.col("language_id")),
    )
    members = F.concat(
        F.array(*scalar_members),
        F.transform(
            "category_ids", lambda category: dimension_member("category", category)
        ),
    )
    exploded = read_ledger(db, start, end).select(
        "month_start", "n_payments", "revenue", F.inline(members)
    )
    return exploded.groupBy("month_start", "dimension", "member_id").agg(
        F.count("*").alias("n_rentals"),
        F.count_if(F.col("n_payments") == 0).alias("n_unpaid"),
        total_or_zero(F.sum(to_cents("revenue"))).alias("revenue"),
    )


def _with_payment_totals(rentals: DataFrame, payments: DataFrame) -> DataFrame:
    joined = facts.with_payments(rentals.select(RENTALS.schema.names), payments)
    payment_totals = {
        "n_payments": F.zeroifnull("n_payments"),
        "revenue": total_or_zero("cents"),
    }
    return joined.withColumns(payment_totals).select("rental_id", *_RENTAL_COLUMNS)


def _with_films(
    db: Tables, rentals: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    category_ids = F.sort_array(F.collect_set("category_id")).alias("category_ids")
    film_categories = db.read(FILM_CATEGORIES).groupBy("film_id").agg(category_ids)
    films = (
        db.read(FILMS)
        .select("film_id", "language_id", "rental_rate")
        .join(film_categories, "film_id", "full")
    )
    inventory = skew_aware_join(
        db.read(INVENTORY).select(INVENTORY.schema.names), films, "film_id", "left"
    )

    joined = skew_aware_join(rentals, inventory, "inventory_id", "left", like=like)
    derived_columns = {
        "month_start": month_of("rented_at"),
        "category_ids": F.coalesce("category_ids", F.array()),
    }
    return joined.withColumns(derived_columns).select(
        *LEDGER.schema.names, "inventory_id"
    )


def _refresh_ledger_rows(run: Run, candidate_ids: DataFrame) -> None:
    """Merge the inserts, updates and deletes among ``candidate_ids`` into the ledger.

    Every id in a rewritten file is a candidate, so stored rows are reduced to month and 64-bit checksum to shuffle.
    """
    # xxhash64 skips nulls, so the null flags are needed to detect a value moving to a previously null column.
    checksum = F.xxhash64(
        *_RENTAL_COLUMNS, *(F.isnull(name) for name in _RENTAL_COLUMNS)
    )
    # The filters allow false positives, but these are the same in all three tables and so compare as unchanged.
    key_filter = KeyFilter(candidate_ids, "rental_id")
    in_key_range = build_key_range_predicate(candidate_ids, "rental_id")
    rentals, stored, payments = (
        key_filter.passing(run.read(table).filter(in_key_range))
        for table in (RENTALS, LEDGER, PAYMENTS)
    )
    stored = stored.select("rental_id", "month_start", checksum.alias("checksum"))
    # Rows with a duplicate id are compared and replaced as a group.
    old_checksums = F.sort_array(F.collect_list("checksum")).alias("before")
    stored = stored.groupBy("rental_id").agg(
        old_checksums, F.collect_list(F.struct("month_start")).alias("months")
    )
    new_checksums = F.sort_array(
        F.collect_list(checksum).over(Window.partitionBy("rental_id"))
    )
    joined = (
        _with_payment_totals(rentals, payments)
        .withColumn("after", new_checksums)
        .join(stored, "rental_id", "full")
    )
    changed = materialize(joined.filter("NOT before <=> after"))

    changed_rentals = changed.filter("after IS NOT NULL").select(
        "rental_id", *_RENTAL_COLUMNS
    )
    inventory = prune_to_batch(run.read(INVENTORY), changed_rentals, "inventory_id")
    film_tables = {
        table.name: prune_to_batch(run.read(table), inventory, "film_id")
        for table in (FILMS, FILM_CATEGORIES)
    }
    upserts = _with_films(
        DataFrameSource(inventory=inventory, **film_tables), changed_rentals
    )
    run.merge(LEDGER, upserts, deletes=changed.select("rental_id", F.inline("months")))
