"""Product catalogue statistics.

``products`` has the columns ``product_name``, ``price`` (a decimal) and ``maker_id``. ``makers`` has one row
per ``maker_id``, with its ``maker_name``.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import TOTAL_TYPE, exact_ratio, from_cents, to_cents
from tallyhouse.functions.text import normalize_text, equals_normalized
from tallyhouse.operators.grouping import count_by_name
from tallyhouse.operators.ranking import number_rows


def product_totals(products: DataFrame) -> DataFrame:
    """Return the product count, distinct maker count and average product price."""
    return _aggregate_by_maker(products).agg(
        F.zeroifnull(F.sum("n_products")).alias("n_products"),
        F.count("maker_id").alias("n_makers"),
        exact_ratio(from_cents(F.sum("cents")), F.sum("n_prices"), 10, 2).alias(
            "avg_price"
        ),
    )


def maker_count(makers: DataFrame) -> DataFrame:
    """Count all makers and those with a non-null id."""
    return makers.agg(
        F.count("*").alias("n_makers"), F.count("maker_id").alias("n_maker_ids")
    )


def products_per_name(products: DataFrame) -> DataFrame:
    """Count products by name, ignoring case and accents."""
    return count_by_name(products, "product_name", "n_products")


def maker_price_stats(
    makers: DataFrame, products: DataFrame, by_name: bool = False
) -> DataFrame:
    """Return each maker's product count and price statistics, ranked by product count.

    With ``by_name``, makers that share a name are grouped under their lowest id.
    """
    stats = _select_price_stats(
        _compute_maker_totals(makers, products, by_name), "maker_id", "maker_name"
    )
    return number_rows(stats, [F.desc("n_products"), "maker_id"])


def premium_makers(
    makers: DataFrame,
    products: DataFrame,
    threshold: Decimal = Decimal(200),
    by_name: bool = False,
    strictly_above: bool = False,
) -> DataFrame:
    """Return makers whose unrounded average price is at least ``threshold``, or above it if ``strictly_above``."""
    excess = from_cents("cents") - F.col("n_prices") * F.lit(threshold)
    premium_totals = _compute_maker_totals(makers, products, by_name).filter(
        excess > 0 if strictly_above else excess >= 0
    )
    return _select_price_stats(premium_totals, "maker_id", "maker_name")


def maker_price_range(
    makers: DataFrame, products: DataFrame, maker: int | str
) -> DataFrame:
    """Return one row of price statistics for the given maker id or name. The count is 0 if it has no products."""
    if isinstance(maker, str):
        totals = _compute_maker_totals(
            makers.filter(equals_normalized("maker_name", maker)), products
        )
    else:
        totals = _aggregate_by_maker(products.filter(F.col("maker_id") == maker))
    return _select_price_stats(totals.agg(*_rollup_aggregates()))


def _aggregate_by_maker(products: DataFrame) -> DataFrame:
    return products.groupBy("maker_id").agg(
        F.count("*").alias("n_products"),
        F.count("price").alias("n_prices"),
        F.sum(to_cents("price")).alias("cents"),
        F.max("price").alias("max_price"),
        F.min("price").alias("min_price"),
    )


def _rollup_aggregates() -> list[Column]:
    """Return aggregate expressions that roll up the totals of multiple makers."""
    sums = [F.sum(name).alias(name) for name in ("n_products", "n_prices", "cents")]
    return [
        *sums,
        F.max("max_price").alias("max_price"),
        F.min("min_price").alias("min_price"),
    ]


def _compute_maker_totals(
    makers: DataFrame, products: DataFrame, by_name: bool = False
) -> DataFrame:
    totals = makers.join(_aggregate_by_maker(products), "maker_id", "left")
    if not by_name:
        return totals
    maker_columns = (F.min(name).alias(name) for name in ("maker_id", "maker_name"))
    return totals.groupBy(normalize_text("maker_name").alias("_folded")).agg(
        *maker_columns, *_rollup_aggregates()
    )


def _select_price_stats(totals: DataFrame, *maker_columns: str) -> DataFrame:
    return totals.select(
        *maker_columns,
        F.zeroifnull("n_products").alias("n_products"),
        F.col("max_price").cast(TOTAL_TYPE),
        F.col("min_price").cast(TOTAL_TYPE),
        exact_ratio(from_cents("cents"), "n_prices", 24, 6).alias("avg_price"),
    )
