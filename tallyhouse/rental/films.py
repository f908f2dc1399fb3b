"""Film, category and language reports."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import exact_ratio, from_cents, total_or_zero
from tallyhouse.operators.ranking import top_k
from tallyhouse.rental import facts
from tallyhouse.rental.tables import FILMS, PAYMENTS, RENTALS
from tallyhouse.sources.tables import Tables


def top_films(db: Tables, as_of: date, months: int = 12, k: int = 5) -> DataFrame:
    """Return the ``k`` most rented films in the period."""
    return top_films_from_counts(
        db, _count_recent_rentals_by_film(db, as_of, months), k
    )


def top_films_from_counts(db: Tables, film_counts: DataFrame, k: int = 5) -> DataFrame:
    """Compute ``top_films`` from ``n_rentals`` per rented film."""
    return top_k(
        _with_film_details(db, film_counts, "title"),
        [F.desc("n_rentals"), "film_id"],
        k,
    )


def longest_rented_films(
    db: Tables, as_of: date, months: int = 12, k: int = 5
) -> DataFrame:
    """Return the ``k`` films with the longest running time among those rented in the period."""
    return longest_rented_films_from_counts(
        db, _count_recent_rentals_by_film(db, as_of, months), k
    )


def longest_rented_films_from_counts(
    db: Tables, film_counts: DataFrame, k: int = 5
) -> DataFrame:
    """Compute ``longest_rented_films`` from ``n_rentals`` per rented film."""
    return top_k(
        _with_film_details(db, film_counts, "title", "running_minutes"),
        [F.desc("running_minutes"), "film_id"],
        k,
    )


def idle_films(db: Tables, as_of: date, months: int = 12) -> DataFrame:
    """Return films with no rentals in the period, including those with no inventory."""
    return db.read(FILMS).join(
        _count_recent_rentals_by_film(db, as_of, months), "film_id", "left_anti"
    )


def category_revenue(db: Tables) -> DataFrame:
    """Compute rental count, statement line count and revenue for each category with at least one rental."""
    rentals = facts.with_payments(db.read(RENTALS), db.read(PAYMENTS))
    return category_revenue_from_totals(
        db, facts.aggregate_by_film(db, rentals, "n_rentals", "n_lines", "cents")
    )


def category_revenue_from_totals(db: Tables, film_totals: DataFrame) -> DataFrame:
    """Compute ``category_revenue`` from ``n_rentals``, ``n_lines`` and ``cents`` per film."""
    categories = facts.aggregate_by_category(
        db, film_totals, "n_rentals", "n_lines", "cents"
    )
    return (
        categories.filter(F.col("n_rentals") > 0)
        .withColumn("revenue", total_or_zero("cents"))
        .drop("cents")
    )


def category_income(db: Tables) -> DataFrame:
    """Compute all-time revenue for every category, defaulting to 0."""
    categories = facts.aggregate_by_category(
        db, _aggregate_payments_by_film(db, db.read(PAYMENTS)), "cents"
    )
    return categories.select(
        "category_id", "category_name", total_or_zero("cents").alias("revenue")
    )


def top_revenue_categories(
    db: Tables, as_of: date, months: int = 3, k: int = 5
) -> DataFrame:
    """Return the top ``k`` categories by revenue from payments made in the period."""
    return top_revenue_categories_from_totals(
        db, _aggregate_payments_by_film(db, facts.recent_payments(db, as_of, months)), k
    )


def top_revenue_categories_from_totals(
    db: Tables, film_totals: DataFrame, k: int = 5
) -> DataFrame:
    """Compute ``top_revenue_categories`` from ``n_payments`` and ``cents`` per film."""
    category_totals = facts.aggregate_by_category(
        db, film_totals, "n_payments", "cents"
    ).filter(F.col("n_payments") > 0)
    revenue_by_category = category_totals.select(
        "category_id", "category_name", from_cents("cents").alias("revenue")
    )
    return top_k(revenue_by_category, [F.desc("revenue"), "category_id"], k)


def rentals_per_category(db: Tables, rentals: DataFrame) -> DataFrame:
    """Count ``rentals`` per category, including categories with zero rentals."""
    return facts.aggregate_by_category(
        db, facts.rentals_per_film(db, rentals), "n_rentals"
    ).fillna(0, "n_rentals")


def least_rented_categories(
    db: Tables,
    as_of: date,
    months: int = 12,
    k: int = 5,
    include_unrented: bool = False,
) -> DataFrame:
    """Return the ``k`` least rented categories in the period, excluding those with no rentals by default."""
    return least_rented_categories_from_counts(
        db, _count_recent_rentals_by_film(db, as_of, months), k, include_unrented
    )


def least_rented_categories_from_counts(
    db: Tables, film_counts: DataFrame, k: int = 5, include_unrented: bool = False
) -> DataFrame:
    """Compute ``least_rented_categories`` from ``n_rentals`` per rented film."""
    counts = facts.aggregate_by_category(db, film_counts, "n_rentals").fillna(
        0, "n_rentals"
    )
    if not include_unrented:
        counts = counts.filter(F.col("n_rentals") > 0)
    return top_k(counts, ["n_rentals", "category_id"], k)


def renters_per_language(db: Tables, year: int, month: int) -> DataFrame:
    """Count distinct customers per film language for rentals in one calendar month."""
    rentals = facts.rentals_of_month(db, date(year, month, 1))
    counts = (
        facts.with_language(db, rentals, "customer_id")
        .groupBy("language_id")
        .agg(F.count_distinct("customer_id").alias("n_customers"))
    )
    return facts.language_names(db).join(counts, "language_id")


def rentals_per_language(db: Tables, as_of: date, months: int = 1) -> DataFrame:
    """Count rentals in the period per film language, omitting languages with none."""
    return rentals_per_language_from_counts(
        db, _count_recent_rentals_by_film(db, as_of, months)
    )


def rentals_per_language_from_counts(db: Tables, film_counts: DataFrame) -> DataFrame:
    """Compute ``rentals_per_language`` from ``n_rentals`` per rented film."""
    counts = _aggregate_by_language(
        db.read(FILMS).join(film_counts, "film_id", "left"),
        *facts.sum_measures("n_rentals")
    )
    return counts.filter(F.col("n_rentals") > 0)


def average_rate_per_language(db: Tables) -> DataFrame:
    """Compute the mean list price of the films in each language, not weighted by rental count."""
    avg_rate = exact_ratio(F.sum("rental_rate"), F.count("rental_rate"), 8, 6)
    return _aggregate_by_language(db.read(FILMS), avg_rate.alias("avg_rate"))


def _aggregate_by_language(films: DataFrame, agg_expr: Column) -> DataFrame:
    by_language = films.filter(F.col("language_id").isNotNull()).groupBy("language_id")
    return by_language.agg(F.min("language_name").alias("language_name"), agg_expr)


def _count_recent_rentals_by_film(db: Tables, as_of: date, months: int) -> DataFrame:
    return facts.rentals_per_film(db, facts.recent_rentals(db, as_of, months))


def _with_film_details(
    db: Tables, film_metrics: DataFrame, *detail_cols: str
) -> DataFrame:
    return db.read(FILMS).select("film_id", *detail_cols).join(film_metrics, "film_id")


def _aggregate_payments_by_film(db: Tables, payments: DataFrame) -> DataFrame:
    paid_rentals = facts.aggregate_payments_by_rental(payments).join(
        db.read(RENTALS), "rental_id"
    )
    return facts.aggregate_by_film(db, paid_rentals, "n_payments", "cents")
