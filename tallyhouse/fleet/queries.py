"""Fleet entry points. Each takes a Spark session and the directory containing the ``cars`` table."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.fleet import cars
from tallyhouse.sources.tables import FolderSource
from tallyhouse.sources.warehouse import open_tables, open_warehouse


def car_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    delivery: str = "initial",
) -> DataFrame:
    """Load a batch of cars, with or without IDs, into ``out_dir`` and return the updated table."""
    return cars.load_cars(
        open_warehouse(spark, out_dir),
        FolderSource(spark, data_dir).read_stored(cars.CARS),
        delivery,
    )


def cars_per_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the car count and the total and minimum mileage per make."""
    return cars.fleet_report(open_tables(spark, data_dir).read(cars.CARS))


def mileage_per_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum mileage per model, flagging the top model of each make."""
    return cars.model_mileage(open_tables(spark, data_dir).read(cars.CARS))
