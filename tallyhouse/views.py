"""Temporary views and SQL functions that expose the tables and per-id metrics.

A scalar function that takes an id is a correlated subquery on a view of all ids. Spark rewrites it as one
aggregation and a join, so calling it for every row of a table costs no more than the underlying report. A
table-valued function is applied to a table of requests with a lateral join, which also becomes a regular join
on the id.
"""

from pyspark.sql import SparkSession

from tallyhouse import messages
from tallyhouse.budget import reports
from tallyhouse.budget.tables import BUDGETS, EXPENSES
from tallyhouse.functions.text import normalize_text, normalize_text_sql
from tallyhouse.rental import customers, films, load
from tallyhouse.session import clone_session
from tallyhouse.sources.tables import Tables
from tallyhouse.sources.warehouse import open_tables
from tallyhouse.world.queries import COUNTRIES

_BUDGET_FUNCTIONS = (
    "format_currency(value DECIMAL(20,2)) RETURNS STRING RETURN '$' || format_number(value, 2)",
    "line_total(price DECIMAL(10,2), quantity INT) RETURNS DECIMAL(20,2) RETURN price * quantity",
    """total_expenses(id BIGINT) RETURNS DECIMAL(20,2)
    RETURN coalesce((SELECT sum(amount) FROM expenses WHERE budget_id = id), 0)""",
    """budget_balance(id BIGINT) RETURNS DECIMAL(20,2)
    RETURN (SELECT max(balance) FROM budget_balances WHERE budget_id = id)""",
    """percent_spent(id BIGINT) RETURNS DECIMAL(20,2)
    RETURN (SELECT max(pct_spent) FROM budget_balances WHERE budget_id = id)""",
    "budget_details(id BIGINT) RETURNS TABLE RETURN SELECT * FROM budgets WHERE budget_id = id",
)
_RENTAL_FUNCTIONS = (
    """customer_revenue(id BIGINT, in_year INT) RETURNS DECIMAL(20,2)
    RETURN coalesce((SELECT sum(amount) FROM payments_by_year WHERE customer_id = id AND paid_year = in_year), 0)""",
    """category_income(id BIGINT) RETURNS DECIMAL(20,2)
    RETURN coalesce((SELECT max(revenue) FROM category_incomes WHERE category_id = id), 0)""",
    """is_vip(id BIGINT) RETURNS TINYINT
    RETURN coalesce((SELECT max(is_vip) FROM vip_renters WHERE customer_id = id), 0)""",
)


def create_sql_session(spark: SparkSession, data_dir: str, domain: str) -> SparkSession:
    """Clone the session and register a domain's views and functions, leaving the caller's session unchanged."""
    register_by_domain = {
        "budget": register_budget_sql,
        "rental": register_rental_sql,
        "world": register_world_sql,
    }
    if domain not in register_by_domain:
        raise ValueError(f"the domain must be one of {', '.join(register_by_domain)}")
    session = clone_session(spark)
    register_by_domain[domain](session, open_tables(session, data_dir))
    return session


def register_budget_sql(spark: SparkSession, db: Tables) -> None:
    """Register the temporary views and SQL functions for the budget domain."""
    for table in (BUDGETS, EXPENSES):
        db.read(table).createOrReplaceTempView(table.name)
    reports.budget_balances(db).createOrReplaceTempView("budget_balances")
    _register_functions(spark, _BUDGET_FUNCTIONS)


def register_rental_sql(spark: SparkSession, db: Tables) -> None:
    """Register the temporary views and SQL functions for the rental domain."""
    for table in load.INPUTS:
        db.read(table).createOrReplaceTempView(table.name)
    spark.table("payments").selectExpr(
        "*", "year(paid_at) AS paid_year"
    ).createOrReplaceTempView("payments_by_year")
    films.category_income(db).createOrReplaceTempView("category_incomes")
    customers.vip_renters(db).createOrReplaceTempView("vip_renters")
    _register_functions(spark, _RENTAL_FUNCTIONS)


def register_world_sql(spark: SparkSession, db: Tables) -> None:
    """Register the countries view and its case- and accent-insensitive lookup functions."""
    lookup_keys = {
        "name_key": normalize_text("name"),
        "continent_key": normalize_text("continent"),
    }
    db.read(COUNTRIES).withColumns(lookup_keys).createOrReplaceTempView("countries")
    search_key_sql = normalize_text_sql("wanted")
    small_message, large_message, unknown_message = (
        f"format_string('{template.replace('{}', '%s')}', wanted, millions)"
        for template in (
            messages.COUNTRY_SMALL,
            messages.COUNTRY_LARGE,
            messages.COUNTRY_UNKNOWN,
        )
    )
    definitions = (
        f"""country_details(wanted STRING) RETURNS TABLE
        RETURN SELECT country_id, name, population, continent FROM countries WHERE name_key = {search_key_sql}""",
        f"""country_size(wanted STRING, millions INT DEFAULT 50) RETURNS STRING
        RETURN CASE (SELECT max(ifnull(population, {2**63 - 1})) FROM countries WHERE name_key = {search_key_sql})
            < millions * 1000000L WHEN true THEN {small_message} WHEN false THEN {large_message} ELSE {unknown_message} END""",
        f"""most_populous_country(wanted STRING) RETURNS STRING
        RETURN coalesce(
            (SELECT max_by(name, struct(population, ~country_id)) FROM countries WHERE continent_key = {search_key_sql}),
            '{messages.CONTINENT_EMPTY}')""",
    )
    _register_functions(spark, definitions)


def _register_functions(spark: SparkSession, definitions: tuple[str, ...]) -> None:
    for definition in definitions:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")
