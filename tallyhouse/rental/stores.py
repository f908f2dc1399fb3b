"""Store and employee reports. A rental and its payments are attributed to the store that owns the copy."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import from_cents
from tallyhouse.operators.ranking import number_rows, top_k, top_k_per_group
from tallyhouse.operators.skew import skew_aware_join
from tallyhouse.rental import facts
from tallyhouse.rental.tables import FILM_CATEGORIES, PAYMENTS, RENTALS
from tallyhouse.sources.tables import Tables


def top_staff_in_category(
    db: Tables, category: str = "Acción", k: int = 5, staff: DataFrame | None = None
) -> DataFrame:
    """Return the top ``k`` employees by rental count in ``category``, with their names if ``staff`` is given."""
    counts = facts.rentals_in_category(db, category, by="staff_id")
    if staff is not None:
        names = staff.groupBy("staff_id").agg(
            F.min(F.struct("first_name", "last_name")).alias("name")
        )
        counts = counts.join(names, "staff_id", "left").select(
            "staff_id", "name.*", "n_rentals"
        )
    return top_k(counts, [F.desc("n_rentals"), "staff_id"], k)


def daily_store_rentals(db: Tables, as_of: date, months: int = 3) -> DataFrame:
    """Count rentals per store and day in the lookback period, with row numbers ordered by store and day."""
    return number_rows(
        rentals_per_store_day(db, facts.recent_rentals(db, as_of, months)),
        ["store_id", "rental_date"],
    )


def rentals_per_store_day(db: Tables, rentals: DataFrame) -> DataFrame:
    """Count ``rentals`` per store and day, omitting combinations with no rentals."""
    store_rentals = facts.with_store(
        db, rentals, F.col("rented_at").cast("date").alias("rental_date")
    )
    return facts.count_rentals(store_rentals, "store_id", "rental_date")


def store_revenue(db: Tables, as_of: date, months: int = 6) -> DataFrame:
    """Return each store's revenue from payments in the lookback period."""
    paid_rentals = facts.aggregate_payments_by_rental(
        facts.recent_payments(db, as_of, months)
    ).join(db.read(RENTALS), "rental_id")
    return store_revenue_from_totals(facts.aggregate_by_copy(db, paid_rentals, "cents"))


def store_revenue_from_totals(copy_totals: DataFrame) -> DataFrame:
    """Compute ``store_revenue`` from per-copy totals with ``store_id`` and ``cents`` columns."""
    totals_with_store = copy_totals.filter(F.col("store_id").isNotNull())
    return totals_with_store.groupBy("store_id").agg(
        from_cents(F.sum("cents")).alias("revenue")
    )


def store_month_top_categories(db: Tables, k: int = 5) -> DataFrame:
    """Return the top ``k`` categories by revenue per store and month, along with the store's total revenue.

    The store total is computed as an extra null category that includes every copy and sorts first, so
    payments are read and joined only once for both aggregates.
    """
    group_keys = ["store_id", "month_start"]
    inventory = facts.get_store_inventory(db)
    inventory_categories = skew_aware_join(
        inventory, db.read(FILM_CATEGORIES).select("film_id", "category_id"), "film_id"
    )
    inventory_categories = inventory_categories.unionByName(
        inventory, allowMissingColumns=True
    ).drop("film_id")
    payments = db.read(PAYMENTS).dropna(subset=["amount", "paid_at"])
    payments = payments.withColumn("month_start", F.trunc("paid_at", "month"))
    revenues = (
        facts.join_payments_to_inventory(
            payments, db.read(RENTALS), inventory_categories, "month_start"
        )
        .groupBy(*group_keys, "category_id")
        .agg(from_cents(F.sum("cents")).alias("revenue"))
    )
    is_category = F.col("category_id").isNotNull()
    ranked = top_k_per_group(
        revenues, group_keys, [is_category, F.desc("revenue"), "category_id"], k + 1
    )
    store_total = F.first("revenue").over(
        Window.partitionBy(*group_keys).orderBy("place")
    )
    return ranked.select(
        *group_keys,
        "category_id",
        "revenue",
        store_total.alias("store_revenue"),
        (F.col("place") - 1).alias("place")
    ).filter(is_category)
