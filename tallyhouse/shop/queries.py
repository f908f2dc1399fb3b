"""Entry points for shop queries. Each takes a Spark session and the directory containing the tables.

The totals queries read the TPC-H tables ``part``, ``supplier`` and ``lineitem``. These have no join key from a
product to a maker table, so the per-maker reports read ``makers`` and ``products`` instead.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import to_amount
from tallyhouse.shop import catalogue
from tallyhouse.shop.lines import with_line_total
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import open_tables

PARTS = Table(
    "part", "p_name string, p_brand string, p_retailprice double", is_input=True
)
SUPPLIERS = Table("supplier", "s_suppkey bigint, s_name string", is_input=True)
LINES = Table(
    "lineitem",
    "l_orderkey bigint, l_linenumber int, l_quantity double, l_extendedprice double",
    is_input=True,
)
MAKERS = Table(
    "makers", "maker_id bigint, maker_name string", key=("maker_id",), is_input=True
)
PRODUCTS = Table(
    "products",
    "product_name string, price decimal(10,2), maker_id bigint",
    is_input=True,
)


def product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue's product count, maker count and average price."""
    return catalogue.product_totals(_parts_as_products(spark, data_dir))


def products_per_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products by name."""
    return catalogue.products_per_name(_parts_as_products(spark, data_dir))


def maker_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the makers in the ``supplier`` table."""
    suppliers = open_tables(spark, data_dir).read(SUPPLIERS)
    return catalogue.maker_count(suppliers.withColumnRenamed("s_suppkey", "maker_id"))


def line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price times quantity for each order line using exact decimal arithmetic."""
    lines = with_line_total(
        open_tables(spark, data_dir).read(LINES), "l_extendedprice", "l_quantity"
    )
    return lines.select("l_orderkey", "l_linenumber", "price", "quantity", "total")


def prices_per_maker(
    spark: SparkSession, data_dir: str, by_name: bool = False
) -> DataFrame:
    """Return each maker's product count and maximum, minimum and average price."""
    db = open_tables(spark, data_dir)
    return catalogue.maker_price_stats(db.read(MAKERS), db.read(PRODUCTS), by_name)


def expensive_makers(
    spark: SparkSession, data_dir: str, threshold: int = 200, by_name: bool = False
) -> DataFrame:
    """Return makers whose average price is at least ``threshold``."""
    db = open_tables(spark, data_dir)
    return catalogue.premium_makers(
        db.read(MAKERS), db.read(PRODUCTS), Decimal(threshold), by_name
    )


def _parts_as_products(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = open_tables(spark, data_dir).read(PARTS)
    return parts.select(
        F.col("p_name").alias("product_name"),
        to_amount("p_retailprice").alias("price"),
        F.col("p_brand").alias("maker_id"),
    )
