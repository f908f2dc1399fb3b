"""Entry points for countries: each takes a session and the folder with ``countries`` and ``requests``."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import open_tables

COUNTRIES = Table(
    "countries",
    "country_id bigint, name string, population bigint, continent string",
    is_input=True,
)
REQUESTS = Table("requests", "requested string", is_input=True)
