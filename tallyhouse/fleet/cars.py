"""The cars table and its reports. Make and model matching is case- and accent-insensitive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse import messages
from tallyhouse.functions.text import normalize_text
from tallyhouse.operators.grouping import union_by_name
from tallyhouse.operators.ranking import number_rows
from tallyhouse.sources.loading import load_rows
from tallyhouse.sources.tables import Table, Tables
from tallyhouse.sources.warehouse import Warehouse

CARS = Table(
    "cars",
    "car_id bigint, make string, model string, km bigint",
    key=("car_id",),
    serial="car_id",
    required=("make", "model", "km"),
    max_lengths={"make": 100, "model": 100},
    is_input=True,
    append_only=True,
)


def load_cars(warehouse: Warehouse, cars: DataFrame, delivery: str) -> DataFrame:
    """Append a batch to the cars table, quarantine rows that fail validation, and return the updated table.

    If the batch has no ``car_id`` column, IDs are generated above the table's current maximum.
    """
    load_rows(warehouse, CARS, cars, delivery)
    return warehouse.read(CARS)


def get_load_results(source: Tables) -> DataFrame:
    """Return every input car, with its ``car_id`` if it was loaded or its ``error`` if it was quarantined."""
    violation = F.col("violation")
    error = (
        F.when(violation.isin("null_key", "repeated"), messages.BAD_KEY)
        .when(violation.startswith("null_"), messages.MISSING_VALUE)
        .when(violation.startswith("long_"), messages.TOO_LONG)
    )
    return (
        union_by_name(source.read(CARS), source.read(CARS.quarantine).drop("car_id"))
        .withColumn("error", error)
        .drop("violation")
    )


def fleet_report(cars: DataFrame) -> DataFrame:
    """Return the car count and the total and minimum mileage per make, ranked by car count."""
    raw_make_stats = cars.groupBy("make").agg(
        F.count("*").alias("n_cars"),
        F.sum("km").alias("total_km"),
        F.min("km").alias("min_km"),
    )
    make_stats = raw_make_stats.groupBy(normalize_text("make").alias("_make")).agg(
        F.min("make").alias("make"),
        F.sum("n_cars").alias("n_cars"),
        F.sum("total_km").alias("total_km"),
        F.min("min_km").alias("min_km"),
    )
    return number_rows(make_stats, [F.desc("n_cars"), F.desc("_make")], drop=["_make"])


def model_mileage(cars: DataFrame) -> DataFrame:
    """Return the maximum mileage per make and model. ``is_top`` flags one highest-mileage model per make."""
    raw_model_stats = cars.groupBy("make", "model").agg(F.max("km").alias("max_km"))
    model_stats = raw_model_stats.groupBy(
        normalize_text("make").alias("_make"), normalize_text("model").alias("_model")
    ).agg(
        F.min("make").alias("make"),
        F.min("model").alias("model"),
        F.max("max_km").alias("max_km"),
    )
    top_model = F.min_by("model", F.struct(-F.col("max_km"), "model")).alias("model")
    top_models = model_stats.groupBy("_make").agg(
        top_model, F.lit(True).alias("is_top")
    )
    flagged_models = model_stats.join(top_models, ["_make", "model"], "left").fillna(
        False, "is_top"
    )
    return flagged_models.select("make", "model", "max_km", "is_top")
