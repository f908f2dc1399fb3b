"""Compare approximations with exact results, and model predictions with actuals from the holdout period."""

from bisect import bisect_left, bisect_right
from datetime import date, datetime, timedelta

import pytest

from tallyhouse.crosscheck import load_expected_sql
from tallyhouse.rental import estimates, queries
from tallyhouse.rental.demand import demand_forecast
from tallyhouse.rental.lapse import lapse_risk
from tallyhouse.rental.tables import INVENTORY, RENTALS, RENTERS
from tallyhouse.sources.tables import FolderSource, DataFrameSource
from tests.support import (
    to_multiset,
    connect_duckdb,
    make_dataframe,
    make_dataframe_source,
)


@pytest.fixture(params=["sf0.1", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return awkward_dir if request.param == "awkward" else str(data_root / request.param)


def test_approx_distinct_customers_within_five_percent(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(
        load_expected_sql(
            queries.approx_renters_per_language, "exact_renters_per_language"
        )
    )
    estimated = sorted(
        to_multiset(queries.approx_renters_per_language(spark, data_dir)).elements()
    )
    for (*group, estimate), (*exact_group, exact_count) in zip(
        estimated, sorted(exact.fetchall()), strict=True
    ):
        assert group == exact_group
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_approx_quantiles_are_observed_durations_within_rank_tolerance(spark, data_dir):
    loans = connect_duckdb(data_dir).sql(
        load_expected_sql(queries.approx_return_time_quantiles, "sorted_loan_times")
    )
    estimated = sorted(
        to_multiset(queries.approx_return_time_quantiles(spark, data_dir)).elements()
    )
    for (store, n, *quantiles), (exact_store, durations) in zip(
        estimated, sorted(loans.fetchall()), strict=True
    ):
        assert (store, n, quantiles) == (exact_store, len(durations), sorted(quantiles))
        for value, q in zip(quantiles, estimates.QUANTILES.values()):
            min_rank = bisect_left(durations, value) + 1
            max_rank = bisect_right(durations, value)
            tolerance = 0.005 * n + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= q * n <= max_rank + tolerance
            )


def area_under_roc(scores, is_positive):
    n_positives = is_positive.sum()
    return (scores.rank()[is_positive].sum() - n_positives * (n_positives + 1) / 2) / (
        n_positives * (~is_positive).sum()
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_lapse_risk_auc_is_comparable_to_idle_time_baseline(spark, data_root, scale):
    actuals = (
        connect_duckdb(data_root / scale)
        .sql(load_expected_sql(queries.lapse_risk_scores, "idle_time_and_lapse"))
        .df()
    )
    scores = (
        queries.lapse_risk_scores(spark, str(data_root / scale)).toArrow().to_pandas()
    )
    merged = scores.merge(actuals, on=["customer_id", "lapsed"])
    assert len(merged) == len(scores) == len(actuals)
    assert merged.risk.between(0, 1).all()
    assert (
        area_under_roc(merged.risk, merged.lapsed)
        >= area_under_roc(merged.idle, merged.lapsed) - 0.02
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_has_lower_mae_than_previous_month_mean(spark, data_root, scale):
    baseline = connect_duckdb(data_root / scale).sql(
        load_expected_sql(queries.store_demand_forecast, "flat_demand_forecast")
    )
    actuals = baseline.to_arrow_table().to_pandas()
    forecast = (
        queries.store_demand_forecast(spark, str(data_root / scale))
        .toArrow()
        .to_pandas()
    )
    merged = forecast.merge(actuals, on=["store_id", "forecast_date", "n_rentals"])
    assert len(merged) == len(forecast) == len(actuals)
    assert (merged.forecast >= 0).all()
    assert (merged.forecast - merged.n_rentals).abs().mean() < (
        merged.flat - merged.n_rentals
    ).abs().mean()


@pytest.mark.parametrize(
    ("model", "cut", "columns"),
    [
        (lapse_risk, datetime(2024, 4, 1), ["customer_id", "risk"]),
        (
            demand_forecast,
            datetime(2025, 3, 1),
            ["store_id", "forecast_date", "forecast"],
        ),
    ],
)
def test_holdout_data_does_not_leak_into_predictions(
    spark, data_root, model, cut, columns
):
    db = FolderSource(spark, str(data_root / "sf0.01"))
    train_df = (
        db.read(RENTALS).where(f"rented_at < TIMESTAMP_NTZ '{cut}'").drop("returned_at")
    )
    train_db = DataFrameSource(
        rentals=train_df,
        renters=db.read(RENTERS).select("customer_id"),
        inventory=db.read(INVENTORY),
    )
    assert to_multiset(model(db, cut.date()), *columns) == to_multiset(
        model(train_db, cut.date()), *columns
    )


def test_models_handle_insufficient_training_history(spark):
    rentals = [(day, day, 1, None, datetime(2025, 2, day), None) for day in (1, 10, 28)]
    renters = [{"customer_id": key} for key in (1, 10, 28)]
    db = make_dataframe_source(
        spark, {RENTALS: rentals, RENTERS: renters, INVENTORY: [(1, 1, 1)]}
    )
    longest_idle_risk, middle_risk, shortest_idle_risk = (
        risk for _, risk, _ in sorted(to_multiset(lapse_risk(db, date(2025, 3, 1))))
    )
    assert 1 > longest_idle_risk > middle_risk > shortest_idle_risk > 0
    assert to_multiset(
        demand_forecast(db, date(2025, 3, 1)), "forecast", "n_rentals"
    ) == {(0.0, 0): 31}
    assert demand_forecast(db, date(2025, 2, 1)).isEmpty()
    assert lapse_risk(db, date(2025, 2, 1)).isEmpty()


def test_bulk_import_does_not_distort_forecast(spark):
    days = [datetime(2024, 11, 1) + timedelta(offset) for offset in range(120)] * 10 + [
        datetime(2025, 1, 6)
    ] * 900
    db = make_dataframe_source(
        spark,
        {
            RENTALS: [{"inventory_id": 1, "rented_at": day} for day in days],
            INVENTORY: [(1, 1, 1)],
        },
    )
    assert to_multiset(demand_forecast(db, date(2025, 3, 1)), "forecast") == {
        (10.0,): 31
    }


def test_lapse_risk_handles_constant_training_features(spark):
    rental_events = [(key, datetime(2023, 1, 1)) for key in range(40)] + [
        (key, datetime(2024, 1, 1)) for key in range(20)
    ]
    rentals = [
        {"customer_id": key, "rented_at": rented_at} for key, rented_at in rental_events
    ]
    db = make_dataframe_source(
        spark, {RENTALS: rentals, RENTERS: [{"customer_id": key} for key in range(40)]}
    )
    risks = dict(
        to_multiset(lapse_risk(db, date(2024, 4, 1)), "customer_id", "risk").keys()
    )
    (active_risk,), (lapsed_risk,) = {risks[key] for key in range(20)}, {
        risks[key] for key in range(20, 40)
    }
    assert 0 < active_risk < lapsed_risk < 1


@pytest.mark.parametrize("n_days", [100, 500, 2000])
def test_constant_demand_forecast_ignores_outlier_day(spark, n_days):
    days_ago_df = spark.range(1000 * n_days + 9000).selectExpr(
        f"int(if(id < 9000, 20, id % {n_days} + 1)) AS ago"
    )
    rentals_df = days_ago_df.selectExpr(
        "1L AS inventory_id",
        "cast(DATE '2025-03-01' - ago AS timestamp_ntz) AS rented_at",
    )
    db = DataFrameSource(
        rentals=rentals_df, inventory=make_dataframe(spark, INVENTORY, [(1, 1, 1)])
    )
    assert to_multiset(demand_forecast(db, date(2025, 3, 1)), "forecast") == {
        (1000.0,): 31
    }


def test_seasonality_is_learned_from_full_history(spark):
    days = (datetime(2018, 1, 1) + timedelta(offset) for offset in range(2616))
    rental_dates = [
        day
        for day in days
        for _ in range(30 if day.month == 3 and day.year < 2022 else 10)
    ]
    db = make_dataframe_source(
        spark,
        {
            RENTALS: [{"inventory_id": 1, "rented_at": day} for day in rental_dates],
            INVENTORY: [(1, 1, 1)],
        },
    )
    # March demand was tripled in three of the six full years, all more than three years before the cutoff.
    ((forecast,),) = to_multiset(demand_forecast(db, date(2025, 3, 1)), "forecast")
    assert forecast == pytest.approx(20, abs=1)
