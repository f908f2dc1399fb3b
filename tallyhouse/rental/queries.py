"""Entry points for the rental chain. Each takes a Spark session and the directory containing the input tables.

Jobs write to the warehouse in ``out_dir``, or to a temporary warehouse if omitted, and return the stored result.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import views
from tallyhouse.defaults import RUN_DATE
from tallyhouse.functions.dates import (
    add_months,
    at_hour,
    timestamp_literal,
    month_start,
)
from tallyhouse.rental import (
    customers,
    demand,
    estimates,
    films,
    intake,
    lapse,
    ledger,
    load,
    periodic,
    stores,
    tables,
    totals,
    updates,
)
from tallyhouse.sources.feed import (
    CHANGE_FEED,
    get_distinct_calls,
    read_journal,
    read_feed,
)
from tallyhouse.sources.tables import FolderSource, read_optional_table
from tallyhouse.sources.warehouse import open_tables, open_warehouse


def top_renter(spark: SparkSession, data_dir: str, as_of: date = RUN_DATE) -> DataFrame:
    """Return the customer with the most rentals in the last six months."""
    return customers.top_renter(open_tables(spark, data_dir), as_of)


def frequent_renters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers with at least one rental by rental count."""
    return customers.frequent_renters(open_tables(spark, data_dir))


def category_fans(
    spark: SparkSession, data_dir: str, category: str = "Comedia"
) -> DataFrame:
    """Rank the customers who rented films in ``category`` by their rental count in that category."""
    return customers.category_fans(open_tables(spark, data_dir), category)


def category_completists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers who have rented every film in at least one category."""
    return customers.category_completists(open_tables(spark, data_dir))


def top_cities(spark: SparkSession, data_dir: str, as_of: date = RUN_DATE) -> DataFrame:
    """Return the three cities that gained the most active customers in the last quarter."""
    return customers.top_cities(open_tables(spark, data_dir), as_of)


def average_return_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's average rental duration in days."""
    return customers.average_return_days(open_tables(spark, data_dir))


def days_rented(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return each customer's rental days for the last month's rentals that have been returned."""
    return customers.days_rented(open_tables(spark, data_dir), as_of)


def largest_payment(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return the customer with the largest single payment in the last year."""
    return customers.largest_payment(open_tables(spark, data_dir), as_of)


def lapsed_renters(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return the customers with no rentals in the last year."""
    return customers.lapsed_renters(open_tables(spark, data_dir), as_of)


def renter_year_revenue(
    spark: SparkSession, data_dir: str, year: int = RUN_DATE.year - 1
) -> DataFrame:
    """Return each customer's total payments in a calendar year."""
    return customers.renter_year_revenue(open_tables(spark, data_dir), year)


def vip_renters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customers, flagging as VIP those with at least 40 payments totalling at least 500."""
    return customers.vip_renters(open_tables(spark, data_dir))


def vip_renters_by_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customers, flagged as VIP at 40+ paid rentals totalling 500+, regardless of payment count."""
    return customers.vip_renters(open_tables(spark, data_dir), count_rentals=True)


def renter_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's activity, revenue, balance due, VIP flag and favourite category."""
    return customers.renter_profile(open_tables(spark, data_dir))


def renter_standing_in_sql(
    spark: SparkSession, data_dir: str, year: int = RUN_DATE.year - 1
) -> DataFrame:
    """Return annual revenue and the VIP flag for each customer with a rental request, using the SQL UDFs."""
    session = views.create_sql_session(spark, data_dir, "rental")
    get_distinct_calls(
        read_feed(session, data_dir), "rental_insert"
    ).createOrReplaceTempView("requests")
    query = """SELECT *, customer_revenue(customer_id, :year) AS revenue, is_vip(customer_id) AS is_vip
        FROM (SELECT customer_id, count(*) AS n_requests FROM requests GROUP BY customer_id)"""
    return session.sql(query, {"year": year})


def top_films(spark: SparkSession, data_dir: str, as_of: date = RUN_DATE) -> DataFrame:
    """Return the five most rented films of the last year."""
    return films.top_films(open_tables(spark, data_dir), as_of)


def longest_rented_films(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return the five longest films that were rented in the last year."""
    return films.longest_rented_films(open_tables(spark, data_dir), as_of)


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rental count and revenue of each category with at least one rental."""
    return films.category_revenue(open_tables(spark, data_dir))


def category_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time revenue of every category, including those with no revenue."""
    return films.category_income(open_tables(spark, data_dir))


def top_revenue_categories(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return the top five categories by revenue in the last three months."""
    return films.top_revenue_categories(open_tables(spark, data_dir), as_of)


def least_rented_categories(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return the five least rented categories of the last year, excluding those with no rentals."""
    return films.least_rented_categories(open_tables(spark, data_dir), as_of)


def quietest_categories(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return the five least rented categories of the last year, including those with no rentals."""
    return films.least_rented_categories(
        open_tables(spark, data_dir), as_of, include_unrented=True
    )


def renters_per_language(
    spark: SparkSession, data_dir: str, month: date = add_months(RUN_DATE, -1)
) -> DataFrame:
    """Count distinct customers per film language in the calendar month containing ``month``."""
    return films.renters_per_language(
        open_tables(spark, data_dir), month.year, month.month
    )


def rentals_per_language(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Count the last month's rentals per film language."""
    return films.rentals_per_language(open_tables(spark, data_dir), as_of)


def average_rate_per_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average rental rate of the films in each language."""
    return films.average_rate_per_language(open_tables(spark, data_dir))


def top_staff_in_category(
    spark: SparkSession,
    data_dir: str,
    category: str = "Acción",
    staff_dir: str | None = None,
) -> DataFrame:
    """Return the top five employees by rentals handled in ``category``, with names if a staff table is available."""
    staff = read_optional_table(spark, staff_dir, tables.STAFF)
    return stores.top_staff_in_category(
        open_tables(spark, data_dir), category, staff=staff
    )


def daily_store_rentals(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Count rentals per store and day for the last quarter."""
    return stores.daily_store_rentals(open_tables(spark, data_dir), as_of)


def store_revenue(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return each store's revenue for the last six months."""
    return stores.store_revenue(open_tables(spark, data_dir), as_of)


def store_month_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five categories by revenue per store and month, along with the store's total."""
    return stores.store_month_top_categories(open_tables(spark, data_dir))


def approx_renters_per_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per film language, by month and for all time."""
    return estimates.renters_per_language(open_tables(spark, data_dir))


def approx_return_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of rental duration per store."""
    return estimates.return_time_quantiles(open_tables(spark, data_dir))


def approx_popular_films(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Estimate which films account for at least 0.1% of the last year's rentals."""
    return estimates.popular_films(open_tables(spark, data_dir), as_of)


def lapse_risk_scores(
    spark: SparkSession, data_dir: str, cut: date = add_months(RUN_DATE, -12)
) -> DataFrame:
    """Return each customer's predicted risk of no rentals in the year from ``cut``, with the observed outcome."""
    return lapse.lapse_risk(open_tables(spark, data_dir), cut)


def store_demand_forecast(
    spark: SparkSession, data_dir: str, month: date = add_months(RUN_DATE, -1)
) -> DataFrame:
    """Return each store's forecast and actual daily rental counts for one month."""
    return demand.demand_forecast(open_tables(spark, data_dir), month_start(month))


def rate_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective rental rate as of each rental request."""
    db = open_tables(spark, data_dir)
    return updates.rate_in_force(db, db.read(CHANGE_FEED))


def rental_tables_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the rental tables with foreign key validation and return the loaded and quarantined row counts."""
    warehouse = open_warehouse(spark, out_dir)
    source = FolderSource(spark, data_dir)
    load.load_tables(warehouse, source)
    return load.load_summary(warehouse.current(), source)


def rental_intake(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Ingest new rentals, rejecting customers with outstanding debt, and increment the staff counters."""
    warehouse = open_warehouse(spark, out_dir, data_dir)
    intake.take_in_rentals(warehouse, read_feed(spark, data_dir), strict)
    return intake.with_staff_count(warehouse).drop("changed_at")


def rental_guard_replay(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Ingest new rentals and payments in call order, rejecting rentals while the customer has outstanding debt."""
    warehouse = open_warehouse(spark, out_dir, data_dir)
    intake.replay_rentals(warehouse, read_feed(spark, data_dir), strict)
    return read_journal(warehouse, "rental_insert").select(
        "change_id", "rental_id", "customer_id", "outcome"
    )


def rental_call_replay(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Apply new rentals, payments and deletes in call order, and return each call's outcome."""
    warehouse = open_warehouse(spark, out_dir, data_dir)
    intake.replay_calls(warehouse, read_feed(spark, data_dir), strict)
    outcomes = read_journal(
        warehouse, "rental_insert", "payment_insert", "rental_delete"
    )
    return outcomes.select("change_id", "change_type", "rental_id", "outcome")


def rental_open_debts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply new rentals, payments and deletes, and return the blocked customers with their unpaid rentals."""
    warehouse = open_warehouse(spark, out_dir, data_dir)
    intake.replay_calls(warehouse, read_feed(spark, data_dir))
    return warehouse.read(tables.CUSTOMER_DEBTS)


def rental_totals_upkeep(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    last: date | None = None,
) -> DataFrame:
    """Apply rental calls through ``last``, update the monthly and category totals, and return their history."""
    warehouse = open_warehouse(spark, out_dir, data_dir)
    totals.keep_totals(warehouse, read_feed(spark, data_dir), last)
    return warehouse.read(tables.TOTALS_HISTORY).select(
        "change_date", *totals.GROUP_KEYS, "n_rentals", "n_lines", "revenue"
    )


def rental_ledger(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Build the denormalised, month-partitioned rental ledger and return it, optionally filtered to a period."""
    warehouse = open_warehouse(spark, out_dir, data_dir)
    ledger.build_ledger(warehouse)
    return ledger.read_ledger(warehouse, start, end)


def ledger_upkeep(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply new rentals, payments and deletes, rewrite the affected ledger partitions, and return the ledger."""
    warehouse = open_warehouse(spark, out_dir, data_dir)
    feed = read_feed(spark, data_dir)
    ledger.build_ledger(warehouse)
    intake.replay_calls(warehouse, feed)
    ledger.build_ledger(warehouse)
    return ledger.read_ledger(warehouse)


def ledger_period_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: date = add_months(RUN_DATE, -3),
    end: date = RUN_DATE,
) -> DataFrame:
    """Aggregate rentals and revenue by month, store, language and category from the period's ledger partitions."""
    warehouse = open_warehouse(spark, out_dir, data_dir)
    ledger.build_ledger(warehouse)
    return ledger.period_summary(warehouse, start, end)


def rental_delete_notify(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete rentals and return the notifications."""
    warehouse = open_warehouse(spark, out_dir, data_dir)
    intake.delete_rentals(warehouse, read_feed(spark, data_dir))
    return warehouse.read(tables.NOTIFICATIONS).drop("notification_id")


def renter_update_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update customers and return the audit trail."""
    warehouse = open_warehouse(spark, out_dir, data_dir)
    updates.update_renters(warehouse, read_feed(spark, data_dir))
    return warehouse.read(tables.RENTER_AUDIT).drop("audit_id")


def film_rate_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Update film rental rates and return the change history."""
    warehouse = open_warehouse(spark, out_dir, data_dir)
    updates.update_film_rates(warehouse, read_feed(spark, data_dir), strict)
    return warehouse.read(tables.RATE_HISTORY).drop("history_id")


def monthly_rental_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_at: datetime = at_hour(RUN_DATE),
) -> DataFrame:
    """Store and return the previous month's rental count and revenue."""
    warehouse = open_warehouse(spark, out_dir, data_dir)
    periodic.report_last_month(warehouse, run_at)
    month = add_months(run_at, -1)
    is_report_month = (F.col("report_year") == month.year) & (
        F.col("report_month") == month.month
    )
    return (
        warehouse.read(tables.MONTHLY_REPORTS).filter(is_report_month).drop("report_id")
    )


def monthly_report_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_at: datetime = at_hour(RUN_DATE),
) -> DataFrame:
    """Backfill and return the rental reports for all past months."""
    warehouse = open_warehouse(spark, out_dir, data_dir)
    periodic.backfill_monthly_reports(warehouse, run_at)
    return warehouse.read(tables.MONTHLY_REPORTS).drop("report_id", "generated_at")


def refresh_balances_due(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_at: datetime = at_hour(RUN_DATE, 1),
) -> DataFrame:
    """Store and return each customer's balance due for unpaid rentals."""
    warehouse = open_warehouse(spark, out_dir, data_dir)
    periodic.refresh_balances(warehouse, run_at)
    return warehouse.read(tables.RENTERS).select("customer_id", "balance_due")


def alert_idle_films(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_at: datetime = at_hour(RUN_DATE, 2),
) -> DataFrame:
    """Store and return an alert for every film that has not been rented for a year."""
    warehouse = open_warehouse(spark, out_dir, data_dir)
    periodic.alert_idle_films(warehouse, run_at)
    return (
        warehouse.read(tables.FILM_ALERTS)
        .filter(F.col("alerted_at") == timestamp_literal(run_at))
        .drop("alert_id")
    )


def renter_audit_retention(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_at: datetime = at_hour(RUN_DATE, 3),
) -> DataFrame:
    """Purge customer audit entries older than six months and return the retained entries."""
    warehouse = open_warehouse(spark, out_dir, data_dir)
    periodic.purge_renter_audit(warehouse, run_at)
    return warehouse.read(tables.RENTER_AUDIT)


def refresh_category_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_at: datetime = at_hour(RUN_DATE, 4),
) -> DataFrame:
    """Store and return each category's rental count."""
    warehouse = open_warehouse(spark, out_dir, data_dir)
    periodic.refresh_category_counts(warehouse, run_at)
    return warehouse.read(tables.CATEGORIES)
