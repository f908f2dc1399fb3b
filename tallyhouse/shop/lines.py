"""Order line calculations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import TOTAL_TYPE, to_amount, to_scaled_integer


def with_line_total(
    lines: DataFrame, price_column: str, quantity_column: str
) -> DataFrame:
    """Add ``price`` rounded to cents, ``quantity`` as an integer, and their exact product ``total``.

    Both input columns may be floating point. Values are rounded based on their decimal representation, and
    become null if they are non-finite or overflow.
    """
    rounded_columns = {
        "price": to_amount(price_column),
        "quantity": to_scaled_integer(quantity_column).try_cast("int"),
    }
    return lines.withColumns(rounded_columns).withColumn(
        "total", (F.col("price") * F.col("quantity")).cast(TOTAL_TYPE)
    )
