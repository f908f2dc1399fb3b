"""Incrementally maintain the monthly report and category counts as rentals, late payments and deletes arrive.

The first run aggregates all data. After that, each call becomes a signed delta to its rental's month and categories:
a delete retracts the rental's entire contribution, including its payments. Payment totals per rental are stored
alongside the aggregates, so a run reads only the rentals referenced by its calls and does not scan payments.

The history has one row per day for each month or category whose totals had a net change that day. Rows with a null
date hold the opening totals. Only the last recorded day is still open to changes: late-arriving calls are booked on
that day, as are any differences found by a full recompute after another job or a new export has modified the
tables.
"""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import timestamp_at_hour, month_of
from tallyhouse.functions.money import from_cents, to_cents
from tallyhouse.operators.calendar import compute_interval_deltas
from tallyhouse.operators.grouping import union_by_name
from tallyhouse.operators.skew import skew_aware_join, prune_to_batch
from tallyhouse.rental import facts, films, intake, tables
from tallyhouse.rental.periodic import REPORT_MEASURES, build_report_rows
from tallyhouse.session import run_concurrently
from tallyhouse.sources.feed import has_outcome
from tallyhouse.sources.scratch import materialize, short_lived_scratch
from tallyhouse.sources.tracking import DerivedTable, ChangeTracker
from tallyhouse.sources.warehouse import Run, Warehouse

# Each aggregate row is keyed by either a month or a category. The other column is null.
GROUP_KEYS = ("month_start", "category_id")

_INPUTS = tables.RENTALS, tables.PAYMENTS, tables.INVENTORY, tables.FILM_CATEGORIES
_OUTPUTS = tables.MONTHLY_REPORTS, tables.CATEGORIES


@short_lived_scratch()
def keep_totals(
    warehouse: Warehouse, feed: DataFrame, last: date | None = None
) -> None:
    """Apply new rental, payment and delete calls through the date ``last``, and update the totals."""
    run = warehouse.begin()
    is_current = ChangeTracker(run, tables.TOTALS_HISTORY.name).is_current(
        *_INPUTS, *_OUTPUTS
    )
    call_date = F.col("changed_at").cast("date")
    outcomes = intake.apply_calls(run, feed.filter(call_date <= last) if last else feed)
    (first_call_date,) = outcomes.agg(F.min(call_date)).first()
    if first_call_date or not is_current:
        _update_totals(run, outcomes, first_call_date, is_current)
    run.publish()


def compute_deltas(run: Run, calls: DataFrame, payment_totals: DataFrame) -> DataFrame:
    """Compute the ``REPORT_MEASURES`` deltas for months and categories from processed ``calls``, by booking ``day``.

    ``payment_totals`` holds each rental's prior payments. A payment counts only while its rental exists, and a rental
    counts as one line until its first payment, so rentals, unpaid lines and payments are all modeled as date intervals.
    """
    outcome_by_column = {"since": "accepted", "until": "deleted", "settled": "booked"}
    first_dates = (
        F.min(F.when(has_outcome(outcome), F.col("day"))).alias(name)
        for name, outcome in outcome_by_column.items()
    )
    existing_rentals = prune_to_batch(
        run.read(tables.RENTALS).select("rental_id", "inventory_id", "rented_at"),
        calls,
        "rental_id",
    )
    rentals = materialize(
        union_by_name(existing_rentals, intake.new_rentals(calls))
        .select("rental_id", "inventory_id", month_of("rented_at").alias("month_start"))
        .join(calls.groupBy("rental_id").agg(*first_dates), "rental_id")
        .join(payment_totals, "rental_id", "left")
    )

    dated_rentals = rentals.filter(F.col("month_start").isNotNull())
    unpaid_rentals = dated_rentals.filter(F.col("n_payments").isNull())
    payments = facts.aggregate_payments_by_rental(
        calls.filter(has_outcome("booked")), "day"
    )
    payments = payments.join(dated_rentals.drop("n_payments", "cents"), "rental_id")
    intervals = union_by_name(
        dated_rentals.selectExpr(
            "month_start",
            "since",
            "until",
            "1 AS n_rentals",
            "n_payments AS n_lines",
            "cents",
        ),
        unpaid_rentals.selectExpr(
            "month_start", "since", "least(settled, until) AS until", "1 AS n_lines"
        ),
        payments.selectExpr(
            "month_start",
            "greatest(day, since) AS since",
            "until",
            "n_payments AS n_lines",
            "cents",
        ),
    )
    month_deltas = compute_interval_deltas(intervals, ["month_start"], *REPORT_MEASURES)

    inserted_or_deleted = rentals.filter(
        "since IS NOT NULL OR until IS NOT NULL"
    ).withColumn("n_rentals", F.lit(1))
    inventory = prune_to_batch(
        run.read(tables.INVENTORY).select("inventory_id", "film_id"),
        inserted_or_deleted,
        "inventory_id",
    )
    film_categories = prune_to_batch(
        run.read(tables.FILM_CATEGORIES).select("film_id", "category_id"),
        inventory,
        "film_id",
    )
    # Pre-aggregating limits each copy and film to one row per day in the joins.
    copy_deltas = compute_interval_deltas(
        inserted_or_deleted, ["inventory_id"], "n_rentals"
    ).join(inventory, "inventory_id")
    film_deltas = (
        copy_deltas.groupBy("day", "film_id")
        .agg(*facts.sum_measures("n_rentals"))
        .join(film_categories, "film_id")
    )
    return union_by_name(
        month_deltas,
        film_deltas.groupBy("day", "category_id").agg(*facts.sum_measures("n_rentals")),
    )


def _update_totals(
    run: Run, outcomes: DataFrame, first_call_date: date | None, is_current: bool
) -> None:
    history = run.read(tables.TOTALS_HISTORY)
    (last_recorded_date,) = history.agg(F.max("change_date")).first()
    open_day = F.lit(last_recorded_date).cast("date")
    calls = outcomes.filter(has_outcome("accepted", "booked", "deleted"))
    calls = calls.withColumn(
        "day", F.greatest(F.col("changed_at").cast("date"), open_day)
    )

    payment_totals, categories, monthly_totals = (
        _load_stored_totals(run) if is_current else _recount(run)
    )
    payment_totals.add(facts.aggregate_payments_by_rental(intake.new_payments(calls)))
    deltas = materialize(
        compute_deltas(
            run, calls, prune_to_batch(payment_totals.rows, calls, "rental_id")
        )
    )

    is_open = F.col("change_date").eqNullSafe(open_day)
    should_rewrite_open_day = not is_current or (
        last_recorded_date is not None and first_call_date <= last_recorded_date
    )
    prior_totals = union_by_name(monthly_totals, categories.rows.drop("category_name"))
    if is_current:
        booked_deltas = _get_recorded_deltas(
            history.filter(is_open & F.lit(should_rewrite_open_day)), sign=1
        )
    else:
        booked_deltas = union_by_name(
            prior_totals, _get_recorded_deltas(history.filter(~is_open), sign=-1)
        )
    running_totals = materialize(
        _compute_daily_running_totals(
            prior_totals.withColumn("day", open_day),
            booked_deltas.withColumn("day", open_day),
            deltas,
        )
    )

    if should_rewrite_open_day:
        run.delete_where(tables.TOTALS_HISTORY, is_open)
    run.append(
        tables.TOTALS_HISTORY,
        _build_history_rows(running_totals, with_opening=not is_current),
    )
    latest_totals = running_totals.filter(
        "is_latest AND is_touched" if is_current else "is_latest"
    )
    updated_months = latest_totals.filter(
        F.col("month_start").isNotNull()
    ).withColumnRenamed("month_start", "month")
    run.merge(
        tables.MONTHLY_REPORTS,
        build_report_rows(updated_months, timestamp_at_hour("day")),
    )
    categories.update(
        skew_aware_join(
            latest_totals.dropna(subset="category_id"),
            categories.rows.drop("n_rentals"),
            "category_id",
        )
    )


def _load_stored_totals(run: Run) -> tuple[DerivedTable, DerivedTable, DataFrame]:
    """Load the per-rental payment totals, category counts and monthly totals written by the previous run."""
    month_start = F.make_date("report_year", "report_month", F.lit(1)).alias(
        "month_start"
    )
    monthly_totals = run.read(tables.MONTHLY_REPORTS).select(
        month_start, "n_rentals", "n_lines", to_cents("revenue").alias("cents")
    )
    return (
        DerivedTable(run, tables.RENTAL_TAKINGS),
        DerivedTable(run, tables.CATEGORIES),
        monthly_totals,
    )


def _recount(run: Run) -> tuple[DerivedTable, DerivedTable, DataFrame]:
    """Recompute the stored totals from all rentals and payments. Months already reported are kept, even if zero."""
    rentals = run.read(tables.RENTALS)
    payments_by_rental = facts.aggregate_payments_by_rental(run.read(tables.PAYMENTS))
    actions = (
        partial(materialize, df)
        for df in (payments_by_rental, films.rentals_per_category(run, rentals))
    )
    payment_totals, categories = run_concurrently(run.spark, actions)
    dated_rentals = facts.with_payment_totals(
        tables.RENTALS.period(rentals), payment_totals
    )
    monthly_totals = dated_rentals.groupBy(
        month_of("rented_at").alias("month_start")
    ).agg(*facts.sum_measures(*REPORT_MEASURES))
    monthly_totals = materialize(
        union_by_name(monthly_totals, _load_stored_totals(run)[2].select("month_start"))
    )
    return (
        DerivedTable(run, tables.RENTAL_TAKINGS, payment_totals),
        DerivedTable(run, tables.CATEGORIES, categories),
        monthly_totals,
    )


def _get_recorded_deltas(history: DataFrame, sign: int) -> DataFrame:
    deltas = F.col("rentals_change"), F.col("lines_change"), to_cents("revenue_change")
    return history.select(
        *GROUP_KEYS,
        *((sign * delta).alias(name) for name, delta in zip(REPORT_MEASURES, deltas)),
    )


def _compute_daily_running_totals(
    before: DataFrame, booked: DataFrame, deltas: DataFrame
) -> DataFrame:
    """Compute each group's running totals at the end of each ``day``, and that day's net ``change``.

    Args:
        before: The totals before this run's calls.
        booked: The portion of ``before`` that counts as a delta on the last recorded day.
        deltas: The deltas from this run's calls. Only these set ``is_touched`` for a day.
    """
    parts = {"before": before, "booked": booked, "new": deltas}
    combined = union_by_name(
        *(df.withColumn("part", F.lit(name)) for name, df in parts.items())
    )

    def sum_with_deltas(measure: str, part: str) -> Column:
        return F.zeroifnull(
            F.sum(F.when(F.col("part").isin(part, "new"), F.col(measure)))
        )

    # Each window partition has at most one row per day.
    window = Window.partitionBy(*GROUP_KEYS).orderBy("day")
    return combined.groupBy(*GROUP_KEYS, "day").agg(
        *(
            F.sum(sum_with_deltas(measure, "before")).over(window).alias(measure)
            for measure in REPORT_MEASURES
        ),
        F.array(
            *(sum_with_deltas(measure, "booked") for measure in REPORT_MEASURES)
        ).alias("change"),
        F.bool_or(F.col("part") == "new").alias("is_touched"),
        F.lead("day").over(window).isNull().alias("is_latest"),
    )


def _build_history_rows(days: DataFrame, with_opening: bool) -> DataFrame:
    def null_unless_monthly(measure: Column) -> Column:
        return F.when(F.col("month_start").isNotNull(), measure)

    change = F.col("change")
    is_category_opening = (
        F.lit(with_opening) & F.col("day").isNull() & F.col("category_id").isNotNull()
    )
    history_rows = days.filter(
        is_category_opening | F.exists(change, lambda delta: delta != 0)
    )
    total_columns = (
        "n_rentals",
        null_unless_monthly(F.col("n_lines")),
        null_unless_monthly(from_cents("cents")),
    )
    delta_columns = (
        change[0],
        null_unless_monthly(change[1]),
        null_unless_monthly(from_cents(change[2])),
    )
    return history_rows.select("day", *GROUP_KEYS, *total_columns, *delta_columns).toDF(
        *tables.TOTALS_HISTORY.schema.names
    )
