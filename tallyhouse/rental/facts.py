"""Shared transformations for rental reports.

Measures roll up from payment to rental, inventory item, film and category. The ``aggregate_`` functions pre-aggregate
at each level before joining to the next, reusing the shuffle that the join requires, so a popular film or busy
account cannot overload a task. The ``with_`` functions are for reports that need to retain a customer or date
column; they handle skew by splitting hot keys instead.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import add_months
from tallyhouse.functions.money import to_cents
from tallyhouse.functions.text import equals_normalized
from tallyhouse.operators.grouping import select_distinct_ids, names_by_id
from tallyhouse.operators.skew import skew_aware_join
from tallyhouse.rental.tables import (
    FILM_CATEGORIES,
    FILMS,
    INVENTORY,
    PAYMENTS,
    RENTALS,
)
from tallyhouse.sources.tables import Tables, read_period


def sum_measures(*measures: str) -> list[Column]:
    """Build a sum expression for each measure, aliased to the measure's name."""
    return [F.sum(measure).alias(measure) for measure in measures]


def recent_rentals(db: Tables, as_of: date, months: int) -> DataFrame:
    """Read rentals that began on or after ``as_of`` minus ``months``, with no upper bound."""
    return read_period(db, RENTALS, add_months(as_of, -months))


def recent_payments(db: Tables, as_of: date, months: int) -> DataFrame:
    """Read payments made on or after ``as_of`` minus ``months``, with no upper bound."""
    return read_period(db, PAYMENTS, add_months(as_of, -months))


def rentals_of_month(db: Tables, month: date) -> DataFrame:
    """Read rentals that began in the month starting on ``month``."""
    return read_period(db, RENTALS, month, add_months(month, 1))


def count_rentals(rentals: DataFrame, *by: Column | str) -> DataFrame:
    """Count rentals per group as ``n_rentals``."""
    return rentals.groupBy(*by).agg(F.count("*").alias("n_rentals"))


def aggregate_payments_by_rental(payments: DataFrame, *by: Column | str) -> DataFrame:
    """Compute ``n_payments`` and ``cents`` per non-null ``rental_id``. ``cents`` is null if all amounts are null."""
    rental_payments = payments.filter(F.col("rental_id").isNotNull())
    return rental_payments.groupBy("rental_id", *by).agg(
        F.count("*").alias("n_payments"), F.sum(to_cents("amount")).alias("cents")
    )


def with_payments(rentals: DataFrame, payments: DataFrame) -> DataFrame:
    """Add the additive measures ``n_payments``, ``cents``, ``n_rentals`` and ``n_lines`` to every rental.

    ``n_rentals`` is always 1. ``n_lines`` is the number of statement lines: one per payment, or one if unpaid.
    """
    return with_payment_totals(rentals, aggregate_payments_by_rental(payments))


def with_payment_totals(rentals: DataFrame, payment_totals: DataFrame) -> DataFrame:
    """Compute ``with_payments`` from the result of ``aggregate_payments_by_rental``."""
    rentals = rentals.join(payment_totals, "rental_id", "left")
    return rentals.withColumns(
        {"n_rentals": F.lit(1), "n_lines": F.coalesce("n_payments", F.lit(1))}
    )


def unpaid_rentals(db: Tables) -> DataFrame:
    """Return rentals with no matching payment. Any payment settles a rental, regardless of amount or payer."""
    return db.read(RENTALS).join(
        select_distinct_ids(db.read(PAYMENTS), "rental_id"), "rental_id", "left_anti"
    )


def rentals_per_film(db: Tables, rentals: DataFrame) -> DataFrame:
    """Compute ``n_rentals`` for each film with at least one rental."""
    return aggregate_by_film(db, rentals.withColumn("n_rentals", F.lit(1)), "n_rentals")


def aggregate_by_copy(db: Tables, rentals: DataFrame, *measures: str) -> DataFrame:
    """Sum rental ``measures`` per inventory item and add its film and store, dropping unknown items."""
    return (
        rentals.groupBy("inventory_id")
        .agg(*sum_measures(*measures))
        .join(db.read(INVENTORY), "inventory_id")
    )


def aggregate_by_film(db: Tables, rentals: DataFrame, *measures: str) -> DataFrame:
    """Sum rental ``measures`` per film."""
    return (
        aggregate_by_copy(db, rentals, *measures)
        .groupBy("film_id")
        .agg(*sum_measures(*measures))
    )


def aggregate_by_category(db: Tables, films: DataFrame, *measures: str) -> DataFrame:
    """Sum film ``measures`` for every category and add its name. Categories with no matching films get null sums.

    A film in multiple categories counts in full towards each.
    """
    category_films = db.read(FILM_CATEGORIES).join(films, "film_id", "left")
    return category_films.groupBy("category_id").agg(
        F.min("category_name").alias("category_name"), *sum_measures(*measures)
    )


def get_store_inventory(db: Tables) -> DataFrame:
    """Return inventory items with a non-null ``store_id``."""
    return (
        db.read(INVENTORY)
        .select("inventory_id", "film_id", "store_id")
        .filter(F.col("store_id").isNotNull())
    )


def join_inventory_to_films(db: Tables, films: DataFrame) -> DataFrame:
    """Join inventory to ``films`` on ``film_id``.

    Joining these two first means the much larger rentals table is shuffled at most once.
    """
    return skew_aware_join(
        db.read(INVENTORY).select("inventory_id", "film_id"), films, "film_id"
    )


def join_rentals_to_inventory(
    rentals: DataFrame,
    inventory: DataFrame,
    *rental_cols: Column | str,
    how: str = "inner",
    selective: bool = False
) -> DataFrame:
    """Select ``rental_cols`` from ``rentals`` and join to ``inventory`` on ``inventory_id``, dropping the join key."""
    rentals = rentals.select("inventory_id", *rental_cols)
    return skew_aware_join(
        rentals, inventory, "inventory_id", how, selective=selective
    ).drop("inventory_id")


def with_store(db: Tables, rentals: DataFrame, *rental_cols: Column | str) -> DataFrame:
    """Return ``rental_cols`` and ``store_id`` for rentals whose inventory item belongs to a store."""
    return join_rentals_to_inventory(
        rentals, get_store_inventory(db).drop("film_id"), *rental_cols
    )


def with_language(
    db: Tables, rentals: DataFrame, *rental_cols: Column | str
) -> DataFrame:
    """Return ``rental_cols`` and ``language_id`` for rentals whose film has a language."""
    films = (
        db.read(FILMS)
        .select("film_id", "language_id")
        .filter(F.col("language_id").isNotNull())
    )
    return join_rentals_to_inventory(
        rentals, join_inventory_to_films(db, films).drop("film_id"), *rental_cols
    )


def join_payments_to_inventory(
    payments: DataFrame, rentals: DataFrame, inventory: DataFrame, period_col: str
) -> DataFrame:
    """Compute ``n_payments`` and ``cents`` per rental and ``period_col``, then join to ``inventory``."""
    rentals = rentals.select("rental_id", "inventory_id")
    rental_payments = skew_aware_join(
        payments.select("rental_id", "amount", period_col), rentals, "rental_id"
    )
    # Aggregating reuses the join's partitioning and keeps a rental with many payments from skewing the next join.
    rental_payments = aggregate_payments_by_rental(
        rental_payments, "inventory_id", period_col
    ).drop("rental_id")
    return skew_aware_join(rental_payments, inventory, "inventory_id", like=rentals)


def language_names(db: Tables) -> DataFrame:
    """Return each language's id and name."""
    return names_by_id(db.read(FILMS), "language_id", "language_name")


def rentals_in_category(db: Tables, category: str, by: str) -> DataFrame:
    """Compute ``n_rentals`` in ``category`` per non-null ``by``. A rental counts once per matching film category."""
    films = (
        db.read(FILM_CATEGORIES)
        .filter(equals_normalized("category_name", category))
        .select("film_id")
    )
    rentals = db.read(RENTALS).filter(F.col(by).isNotNull())
    return count_rentals(
        join_rentals_to_inventory(
            rentals,
            join_inventory_to_films(db, films).drop("film_id"),
            by,
            selective=True,
        ),
        by,
    )
