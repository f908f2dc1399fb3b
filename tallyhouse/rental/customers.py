"""Customer reports and metrics."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import since
from tallyhouse.functions.money import exact_ratio, to_cents, total_or_zero
from tallyhouse.operators.grouping import select_distinct_ids, not_in
from tallyhouse.operators.ranking import number_rows, top_k
from tallyhouse.operators.skew import skew_aware_join
from tallyhouse.rental import facts
from tallyhouse.rental.tables import (
    FILM_CATEGORIES,
    FILMS,
    INVENTORY,
    PAYMENTS,
    RENTALS,
    RENTERS,
)
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import Tables, read_period

VIP_PAYMENTS = 40
VIP_REVENUE = Decimal("500.00")


def top_renter(db: Tables, as_of: date, months: int = 6) -> DataFrame:
    """Return the customer with the most rentals in the period. Null customer ids form one group."""
    return top_renter_from_counts(
        facts.count_rentals(facts.recent_rentals(db, as_of, months), "customer_id")
    )


def top_renter_from_counts(customer_counts: DataFrame) -> DataFrame:
    """Compute ``top_renter`` from ``n_rentals`` per customer."""
    return customer_counts.orderBy(
        F.desc("n_rentals"), F.asc_nulls_last("customer_id")
    ).limit(1)


def frequent_renters(db: Tables) -> DataFrame:
    """Rank all customers with at least one rental by rental count."""
    return rank_by_rental_count(
        db, facts.count_rentals(db.read(RENTALS), "customer_id")
    )


def category_fans(db: Tables, category: str = "Comedia") -> DataFrame:
    """Rank the customers who rented films in ``category`` by their rental count in it."""
    return rank_by_rental_count(
        db, facts.rentals_in_category(db, category, by="customer_id")
    )


def rank_by_rental_count(db: Tables, customer_counts: DataFrame) -> DataFrame:
    """Add customer names and rank by ``n_rentals``, dropping unknown customers."""
    return number_rows(
        _with_customer_names(db, customer_counts), [F.desc("n_rentals"), "customer_id"]
    )


def category_completists(db: Tables) -> DataFrame:
    """Return the customers who have rented every film in a category, with the number of such categories.

    A category cannot be completed if any of its films has no inventory. Filtering those categories out first
    removes the large ones, and therefore most rentals, before the aggregation.
    """
    film_categories = db.read(FILM_CATEGORIES).select("film_id", "category_id")
    stocked_films = select_distinct_ids(db.read(INVENTORY), "film_id").withColumn(
        "stocked", F.lit(True)
    )
    category_sizes = (
        film_categories.join(stocked_films, "film_id", "left")
        .groupBy("category_id")
        .agg(F.count("*").alias("n_films"), F.count("stocked").alias("n_stocked"))
    )
    fully_stocked = category_sizes.filter(F.col("n_stocked") == F.col("n_films")).drop(
        "n_stocked"
    )
    inventory = facts.join_inventory_to_films(
        db, skew_aware_join(film_categories, fully_stocked, "category_id")
    )
    rentals = facts.join_rentals_to_inventory(
        db.read(RENTALS), inventory, "customer_id", selective=True
    )
    film_counts = rentals.groupBy("customer_id", "category_id", "n_films").agg(
        F.count_distinct("film_id").alias("n")
    )
    completed = film_counts.filter(F.col("n") == F.col("n_films"))
    return completed.groupBy("customer_id").agg(F.count("*").alias("n_categories"))


def top_cities(db: Tables, as_of: date, months: int = 3, k: int = 3) -> DataFrame:
    """Return the top ``k`` cities by number of active customers whose account was created in the period."""
    is_new = (F.col("is_active") == 1) & since("created_at", as_of, months)
    cities = (
        db.read(RENTERS)
        .filter(F.col("city_id").isNotNull())
        .groupBy("city_id")
        .agg(
            F.min("city_name").alias("city_name"),
            F.count_if(is_new).alias("n_customers"),
        )
    )
    return top_k(
        cities.filter(F.col("n_customers") > 0), [F.desc("n_customers"), "city_id"], k
    )


def average_return_days(db: Tables) -> DataFrame:
    """Compute each customer's mean rental duration in calendar days."""
    returned = db.read(RENTALS).filter(F.col("returned_at").isNotNull())
    days = days_on_loan()
    return average_return_days_from_totals(
        returned.groupBy("customer_id").agg(
            F.sum(days).alias("days"), F.count(days).alias("n_dated")
        )
    )


def average_return_days_from_totals(customer_totals: DataFrame) -> DataFrame:
    """Compute ``average_return_days`` from each customer's total ``days`` across ``n_dated`` rentals."""
    return customer_totals.select(
        "customer_id", exact_ratio("days", "n_dated", 14, 4).alias("avg_days")
    )


def days_on_loan() -> Column:
    """Return the number of calendar days from ``rented_at`` to ``returned_at``."""
    return F.datediff("returned_at", "rented_at")


def days_rented(db: Tables, as_of: date, months: int = 1) -> DataFrame:
    """Sum calendar days on loan per customer, for returned rentals that began in the period."""
    returned = facts.recent_rentals(db, as_of, months).filter(
        F.col("returned_at").isNotNull()
    )
    return returned.groupBy("customer_id").agg(
        F.sum(days_on_loan()).alias("total_days")
    )


def largest_payment(db: Tables, as_of: date, months: int = 12) -> DataFrame:
    """Return the customer whose rental received the largest single payment in the period, regardless of payer."""
    max_amount = F.max("amount").alias("amount")
    max_per_rental = (
        facts.recent_payments(db, as_of, months).groupBy("rental_id").agg(max_amount)
    )
    return largest_payment_from_amounts(
        db,
        max_per_rental.join(db.read(RENTALS), "rental_id")
        .groupBy("customer_id")
        .agg(max_amount),
    )


def largest_payment_from_amounts(db: Tables, max_per_customer: DataFrame) -> DataFrame:
    """Compute ``largest_payment`` from the maximum ``amount`` per customer."""
    return (
        _with_customer_names(db, max_per_customer)
        .orderBy(F.desc("amount"), "customer_id")
        .limit(1)
    )


def lapsed_renters(db: Tables, as_of: date, months: int = 12) -> DataFrame:
    """Return the customers with no rentals in the period, including those who have never rented.

    Follows SQL ``NOT IN`` semantics: the result is empty if any rental in the period has a null ``customer_id``,
    since it could belong to any customer.
    """
    return exclude_active_renters(db, facts.recent_rentals(db, as_of, months))


def exclude_active_renters(db: Tables, active_renters: DataFrame) -> DataFrame:
    """Compute ``lapsed_renters`` by excluding the ``customer_id`` values in ``active_renters``."""
    return not_in(
        db.read(RENTERS).select(RENTERS.schema.names), active_renters, "customer_id"
    )


def renter_year_revenue(
    db: Tables, year: int, customers: DataFrame | None = None
) -> DataFrame:
    """Sum the payments made by each customer in a calendar year, regardless of the rental paid for.

    Pass ``customers`` to report on specific ``customer_id`` values, including unknown ones, instead of all customers.
    """
    payments = read_period(db, PAYMENTS, date(year, 1, 1), date(year + 1, 1, 1))
    totals = payments.groupBy("customer_id").agg(
        F.sum(to_cents("amount")).alias("cents")
    )
    return _left_join_to_customers(db, totals, customers).select(
        "customer_id", total_or_zero("cents").alias("revenue")
    )


def vip_renters(
    db: Tables,
    min_count: int = VIP_PAYMENTS,
    min_revenue: Decimal = VIP_REVENUE,
    count_rentals: bool = False,
    customers: DataFrame | None = None,
) -> DataFrame:
    """Flag the customers whose rentals received at least ``min_count`` payments totalling at least ``min_revenue``.

    With ``count_rentals``, paid rentals are counted instead of payments, so instalments do not inflate the count.
    Pass ``customers`` to report on specific ``customer_id`` values, including unknown ones, instead of all customers.
    """
    count_name, count_expr = (
        ("n_paid_rentals", F.count("*"))
        if count_rentals
        else ("n_payments", F.sum("n_payments"))
    )
    paid_rentals = facts.aggregate_payments_by_rental(db.read(PAYMENTS)).join(
        db.read(RENTALS), "rental_id"
    )
    totals = _left_join_to_customers(
        db,
        paid_rentals.groupBy("customer_id").agg(
            count_expr.alias(count_name), *facts.sum_measures("cents")
        ),
        customers,
    )
    totals = totals.select(
        "customer_id",
        F.zeroifnull(count_name).alias(count_name),
        total_or_zero("cents").alias("revenue"),
    )
    return totals.withColumn(
        "is_vip", _is_vip(F.col(count_name), F.col("revenue"), min_count, min_revenue)
    )


def with_balance_due(db: Tables) -> DataFrame:
    """Return the renters table with ``balance_due`` set to the total list price of each customer's unpaid rentals."""
    # Materialize the small result of this large join so that skew sampling does not recompute it.
    unpaid = materialize(facts.unpaid_rentals(db).select("customer_id", "inventory_id"))
    unpaid_with_rates = facts.join_rentals_to_inventory(
        unpaid, facts.join_inventory_to_films(db, _get_film_rates(db)), "customer_id"
    )
    balances = unpaid_with_rates.groupBy("customer_id").agg(
        *facts.sum_measures("rate_cents")
    )
    renters = db.read(RENTERS).join(balances, "customer_id", "left")
    return renters.withColumn("balance_due", total_or_zero("rate_cents")).drop(
        "rate_cents"
    )


def renter_profile(db: Tables) -> DataFrame:
    """Compute each customer's activity, revenue, balance due, VIP flag and top category in one pass over rentals."""
    rentals = db.read(RENTALS).select(
        "rental_id", "customer_id", "inventory_id", "rented_at"
    )
    rentals_with_payments = facts.with_payments(rentals, db.read(PAYMENTS))
    enriched = skew_aware_join(
        rentals_with_payments,
        facts.join_inventory_to_films(db, _get_film_category_rates(db)).drop("film_id"),
        "inventory_id",
        "left",
        like=rentals,
    )
    enriched = enriched.withColumn(
        "cents_due", F.when(F.col("n_payments").isNull(), F.col("rate_cents"))
    )

    measures = ("n_rentals", "n_payments", "cents", "cents_due")
    is_first_category = F.col("category_id").eqNullSafe(F.col("first_category_id"))
    per_category = enriched.groupBy("customer_id", "category_id").agg(
        *(
            F.sum(F.when(is_first_category, F.col(measure))).alias(measure)
            for measure in measures
        ),
        F.max("rented_at").alias("rented_at"),
        F.count("*").alias("n_listed"),
    )
    category_sort_key = F.when(
        F.col("category_id").isNotNull(), F.struct(-F.col("n_listed"), "category_id")
    )
    activity = per_category.groupBy("customer_id").agg(
        *facts.sum_measures(*measures),
        F.max("rented_at").alias("last_rented_at"),
        F.min_by("category_id", category_sort_key).alias("top_category_id"),
    )
    revenue = total_or_zero("cents")
    return _left_join_to_customers(db, activity).select(
        "customer_id",
        F.zeroifnull("n_rentals").alias("n_rentals"),
        "last_rented_at",
        revenue.alias("revenue"),
        total_or_zero("cents_due").alias("balance_due"),
        _is_vip(F.zeroifnull("n_payments"), revenue, VIP_PAYMENTS, VIP_REVENUE).alias(
            "is_vip"
        ),
        "top_category_id",
    )


def _get_film_category_rates(db: Tables) -> DataFrame:
    """Return one row per film and category (null if none), with the film's rate and lowest category id."""
    first_category_id = (
        F.min("category_id")
        .over(Window.partitionBy("film_id"))
        .alias("first_category_id")
    )
    return _get_film_rates(db).join(
        db.read(FILM_CATEGORIES).select("film_id", "category_id", first_category_id),
        "film_id",
        "full",
    )


def _get_film_rates(db: Tables) -> DataFrame:
    return db.read(FILMS).select("film_id", to_cents("rental_rate").alias("rate_cents"))


def _is_vip(
    count: Column, revenue: Column, min_count: int, min_revenue: Decimal
) -> Column:
    return ((count >= min_count) & (revenue >= min_revenue)).cast("tinyint")


def _left_join_to_customers(
    db: Tables, metrics: DataFrame, customers: DataFrame | None = None
) -> DataFrame:
    customer_ids = (
        db.read(RENTERS).select("customer_id")
        if customers is None
        else select_distinct_ids(customers, "customer_id")
    )
    return customer_ids.join(metrics, "customer_id", "left")


def _with_customer_names(db: Tables, metrics: DataFrame) -> DataFrame:
    return (
        db.read(RENTERS)
        .select("customer_id", "first_name", "last_name")
        .join(metrics, "customer_id")
    )
