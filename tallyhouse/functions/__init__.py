"""Column expressions for text, money and dates. All of them run inside the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value
