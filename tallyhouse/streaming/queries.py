"""Entry points for the streaming jobs.

Each job streams its input from ``data_dir``, processes all available files, and returns the table it maintains.
Rerunning with the same ``out_dir`` resumes from the checkpoint and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.budget.tables import EXPENSES
from tallyhouse.rental.tables import PAYMENTS, RENTALS, STAFF_COUNTERS
from tallyhouse.rental.updates import CONTACT_COLUMNS
from tallyhouse.sources.feed import CHANGE_FEED
from tallyhouse.sources.tables import FolderSource
from tallyhouse.sources.warehouse import open_warehouse
from tallyhouse.streaming import budget, guard, rental

# Caps the micro-batch size to limit reprocessing after a failure when there is a large backlog.
FILES_PER_BATCH = 10_000


def stream_staff_rental_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Process the rentals stream and return the rental count per employee."""
    warehouse = open_warehouse(spark, out_dir, data_dir)
    rentals = FolderSource(spark, data_dir).stream(RENTALS, files_per_batch)
    rental.maintain_staff_counters(warehouse, rentals).awaitTermination()
    return warehouse.read(STAFF_COUNTERS)


def stream_store_day_revenue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Process the payments stream and return daily revenue per store."""
    warehouse = open_warehouse(spark, out_dir, data_dir)
    payments = FolderSource(spark, data_dir).stream(PAYMENTS, files_per_batch)
    rental.maintain_store_day_revenue(warehouse, payments).awaitTermination()
    return warehouse.read(rental.STORE_DAY_REVENUE)


def stream_unpaid_rentals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Process the rentals and payments streams and return the unpaid rentals."""
    warehouse = open_warehouse(spark, out_dir, data_dir)
    source = FolderSource(spark, data_dir)
    rentals = source.stream(RENTALS, files_per_batch)
    payments = source.stream(PAYMENTS, files_per_batch)
    rental.maintain_unpaid_rentals(warehouse, rentals, payments).awaitTermination()
    return warehouse.read(rental.UNPAID_RENTALS)


def stream_rental_guard(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Validate streamed rental calls and return their outcomes, including corrections from late-arriving calls."""
    warehouse = open_warehouse(spark, out_dir, data_dir)
    feed = FolderSource(spark, data_dir).stream(CHANGE_FEED, files_per_batch)
    guard.validate_rental_calls(warehouse, feed).awaitTermination()
    decisions = guard.read_rental_decisions(warehouse.current())
    return decisions.select(
        "change_id", "rental_id", "customer_id", "n_unpaid", "outcome"
    )


def stream_renter_updates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Apply streamed updates, which may be late, out of order or duplicated, and return customer names and emails."""
    warehouse = open_warehouse(spark, out_dir, data_dir)
    feed = FolderSource(spark, data_dir).stream(CHANGE_FEED, files_per_batch)
    rental.merge_renter_updates(warehouse, feed).awaitTermination()
    return rental.renters_with_last_update(warehouse).select(
        "customer_id", *CONTACT_COLUMNS, "last_change_id"
    )


def stream_budget_remaining(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Process the expenses stream and return the remaining amount per budget."""
    warehouse = open_warehouse(spark, out_dir, data_dir)
    expenses = FolderSource(spark, data_dir).stream(EXPENSES, files_per_batch)
    budget.maintain_budget_remainders(warehouse, expenses).awaitTermination()
    return budget.remaining_amounts(warehouse.current())


def stream_call_guards(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Validate streamed budget and income calls and return each with its error, if any."""
    warehouse = open_warehouse(spark, out_dir, data_dir)
    feed = FolderSource(spark, data_dir).stream(CHANGE_FEED, files_per_batch)
    budget.validate_calls(warehouse, feed).awaitTermination()
    return budget.read_validated_calls(warehouse.current()).select(
        "change_id", "change_type", "error"
    )
