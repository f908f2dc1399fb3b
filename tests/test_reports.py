"""Hand-computed test cases for report options and inputs that the SQL comparison tests do not cover."""

import re
from datetime import date, datetime

import pytest

from tallyhouse.budget.reports import budget_balances
from tallyhouse.budget.tables import BUDGETS, EXPENSES
from tallyhouse.fleet import cars
from tallyhouse.rental import customers, films
from tallyhouse.rental import queries as rental
from tallyhouse.rental.layout import save_bucketed
from tallyhouse.rental.tables import (
    FILM_CATEGORIES,
    INVENTORY,
    PAYMENTS,
    RENTALS,
    RENTERS,
    STAFF,
)
from tallyhouse.shop import catalogue
from tallyhouse.sources.tables import FolderSource
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.university import students
from tallyhouse.university.tables import ENROLMENTS, PERSONS, SUBJECTS
from tests.support import (
    assert_matches_sql,
    to_multiset,
    make_dataframe,
    make_dataframe_source,
    money,
    get_executed_plan,
    settings,
    write_tables,
)


def test_vip_thresholds_are_inclusive(spark):
    amounts = {
        1: ["0"] * 38 + [None, "500"],
        2: ["0"] * 38 + ["500"],
        3: ["0"] * 39 + ["499.99"],
    }
    payments = [
        {"rental_id": key, "amount": money(amount)}
        for key in amounts
        for amount in amounts[key]
    ]
    db = make_dataframe_source(
        spark,
        {
            PAYMENTS: payments,
            RENTALS: [{"rental_id": key, "customer_id": key} for key in amounts],
        },
    )
    vip_flags_df = customers.vip_renters(
        db, customers=spark.range(1, 5).toDF("customer_id")
    )
    assert to_multiset(vip_flags_df, "customer_id", "is_vip") == to_multiset(
        [(1, 1), (2, 0), (3, 0), (4, 0)]
    )


def test_category_completion_counts_distinct_films(spark):
    rentals = [(1, 10), (1, 20), (2, 10), (2, 11), (None, 11), (None, 20)]
    tables = {
        FILM_CATEGORIES: [(1, 7, None), (2, 7, None), (1, 8, None), (3, 8, None)],
        INVENTORY: [(10, 1, None), (11, 1, None), (20, 2, None)],
        RENTALS: [
            {"customer_id": customer_id, "inventory_id": inventory_id}
            for customer_id, inventory_id in rentals
        ],
    }
    assert to_multiset(
        customers.category_completists(make_dataframe_source(spark, tables))
    ) == to_multiset([(1, 1), (None, 1)])


def test_old_rental_with_null_customer_id_does_not_hide_lapsed_renters(spark):
    rentals = [
        (1, datetime(2024, 4, 1)),
        (2, datetime(2024, 3, 31, 23, 59)),
        (None, datetime(2020, 1, 1)),
        (None, None),
    ]
    tables = {
        RENTERS: [{"customer_id": key} for key in (1, 2, 3)],
        RENTALS: [
            {"customer_id": customer_id, "rented_at": rented_at}
            for customer_id, rented_at in rentals
        ],
    }
    assert to_multiset(
        customers.lapsed_renters(
            make_dataframe_source(spark, tables), date(2025, 4, 1)
        ),
        "customer_id",
    ) == to_multiset([(2,), (3,)])


def test_balances_of_requested_budgets(spark):
    tables = {
        BUDGETS: [
            {"budget_id": key, "amount": money(amount)}
            for key, amount in enumerate(["200", "0", "10", "1"])
        ],
        EXPENSES: [
            (key, money(amount), None)
            for key, amount in [(0, "50"), (1, "50"), (2, "100"), (9, "4")]
        ],
    }
    balances_df = budget_balances(
        make_dataframe_source(spark, tables),
        make_dataframe(spark, "budget_id bigint", [(0,), (1,), (2,), (2,), (9,)]),
    )
    assert to_multiset(balances_df) == to_multiset(
        [(0, 50, 150, 25), (1, 50, -50, 0), (2, 100, -90, 1000), (9, 4, None, None)]
    )


def test_enrolments_can_be_filtered_by_tax_id_or_subject(spark):
    tables = {
        # These tax IDs are synthetic test data.
        PERSONS: [
            {"person_id": 1, "tax_id": "1k", "sex": "M"},
            {"person_id": 2, "tax_id": "2K", "sex": "m"},
        ],
        SUBJECTS: [
            {"subject_id": 1, "subject_name": "Álgebra"},
            {"subject_id": 2, "subject_name": "Física"},
        ],
        ENROLMENTS: [(1, 1, 2015, 2016), (2, 1, 2016, 2017), (2, 2, 2015, 2016)],
    }
    db = make_dataframe_source(spark, tables)
    assert to_multiset(students.student_transcripts(db, "1K")) == to_multiset(
        [(1, "1k", "Álgebra", 2015, 2016)]
    )
    assert to_multiset(
        students.women_enrolled_in_year(db, 2015, "ALGEBRA"), "person_id"
    ) == to_multiset([(1,)])


def test_fleet_is_loaded_and_reported_by_make_and_model(spark, tmp_path):
    car_rows = [
        (1, "Škoda", "Fabia", 300),
        (2, "SKODA", "fabia", 5),
        (3, "skoda", "Citigo", 300),
        (4, "audi", "A1", 2**40),
        (5, "Volvo", "V40", 7),
        (6, "Volvo", None, 1),
        (7, "x" * 101, "V40", 1),
    ]
    warehouse = Warehouse(spark, tmp_path)
    cars.load_cars(warehouse, make_dataframe(spark, cars.CARS, car_rows[:2]), "first")
    fleet_df = cars.load_cars(
        warehouse, make_dataframe(spark, cars.CARS, car_rows[1:]), "second"
    )
    rejected = to_multiset(warehouse.read(cars.CARS.quarantine), "car_id", "violation")
    assert rejected == to_multiset(
        [(2, "repeated"), (6, "null_model"), (7, "long_make")]
    )
    assert to_multiset(cars.fleet_report(fleet_df)) == to_multiset(
        [("SKODA", 3, 605, 5, 1), ("Volvo", 1, 7, 7, 2), ("audi", 1, 2**40, 2**40, 3)]
    )
    assert to_multiset(cars.model_mileage(fleet_df)) == to_multiset(
        [
            ("SKODA", "Fabia", 300, False),
            ("skoda", "Citigo", 300, True),
            ("audi", "A1", 2**40, True),
            ("Volvo", "V40", 7, True),
        ]
    )


@pytest.fixture
def shop(spark):
    names = [(1, "Óptima"), (2, "optima"), (3, "Vacía"), (4, "Justa")]
    makers_df = make_dataframe(spark, "maker_id bigint, maker_name string", names)
    prices = [
        (1, "300"),
        (1, None),
        (2, "100.01"),
        (4, "199.99"),
        (4, "200.01"),
        (9, "1"),
        (None, "1"),
    ]
    return makers_df, make_dataframe(
        spark,
        "maker_id bigint, price decimal(10,2)",
        [(key, money(price)) for key, price in prices],
    )


def test_price_stats_include_makers_without_products_and_can_group_by_name(shop):
    columns = ("maker_id", "n_products", "avg_price", "place")
    expected_by_id = [
        (1, 2, 300, 1),
        (4, 2, 200, 2),
        (2, 1, money("100.01"), 3),
        (3, 0, None, 4),
    ]
    expected_by_name = [(1, 3, money("400.01") / 2, 1), (4, 2, 200, 2), (3, 0, None, 3)]
    assert to_multiset(catalogue.maker_price_stats(*shop), *columns) == to_multiset(
        expected_by_id
    )
    assert to_multiset(
        catalogue.maker_price_stats(*shop, by_name=True), *columns
    ) == to_multiset(expected_by_name)


def test_premium_threshold_is_inclusive_unless_strictly_above_is_set(shop):
    assert to_multiset(catalogue.premium_makers(*shop), "maker_id") == to_multiset(
        [(1,), (4,)]
    )
    assert to_multiset(
        catalogue.premium_makers(*shop, by_name=True, strictly_above=True), "maker_name"
    ) == to_multiset([("optima",)])


def test_maker_price_range_by_id_or_name(shop):
    assert to_multiset(catalogue.maker_price_range(*shop, 3)) == to_multiset(
        [(0, None, None, None)]
    )
    assert to_multiset(catalogue.maker_price_range(*shop, "OPTIMA")) == to_multiset(
        [(3, 300, money("100.01"), money("400.01") / 2)]
    )


@pytest.fixture
def world(spark):
    # These countries are synthetic test data.
    rows = [
        (1, "Ruritania", 49_999_999, "Norte"),
        (2, "RURITÁNIA", 50_000_000, "NORTE"),
        (3, "Borduria", 50_000_000, "Norte"),
        (4, "Syldavia", None, "Sur"),
        (5, None, 60_000_000, "Este"),
    ]
    return make_dataframe(
        spark,
        "country_id bigint, name string, population bigint, continent string",
        rows,
    )


def make_requests(spark, *texts):
    return make_dataframe(spark, "requested string", [(text,) for text in texts])


@pytest.mark.parametrize(
    ("entry_point", "period", "columns"),
    [
        (
            rental.top_renter,
            "GreaterThanOrEqual(rented_at,2024-10-01T00:00)",
            ["customer_id", "rented_at"],
        ),
        (
            rental.top_films,
            "GreaterThanOrEqual(rented_at,2024-04-01T00:00)",
            ["inventory_id", "rented_at"],
        ),
        (
            rental.store_revenue,
            "GreaterThanOrEqual(paid_at,2024-10-01T00:00)",
            ["rental_id", "amount", "paid_at"],
        ),
        (
            rental.renter_year_revenue,
            "LessThan(paid_at,2025-01-01T00:00)",
            ["customer_id", "amount", "paid_at"],
        ),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, awkward_dir, entry_point, period, columns
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        (scan,) = (
            line
            for line in get_executed_plan(entry_point(spark, awkward_dir)).splitlines()
            if period in line
        )
    assert re.findall(r"(\w+):", scan.split("ReadSchema:")[1]) == columns


def test_bucketed_rentals_and_payments_are_joined_without_a_shuffle(
    spark, awkward_dir, as_if_large
):
    unbucketed_source = FolderSource(spark, awkward_dir)
    revenue_df = films.category_revenue(
        save_bucketed(spark, unbucketed_source, "reporting", buckets=4)
    )
    assert "Exchange hashpartitioning(rental_id" in get_executed_plan(
        films.category_revenue(unbucketed_source)
    )
    assert "Exchange hashpartitioning(rental_id" not in get_executed_plan(revenue_df)
    assert_matches_sql(rental.category_revenue, revenue_df, awkward_dir)


def test_staff_ranking_includes_names_when_staff_table_is_provided(
    spark, tmp_path, awkward_dir
):
    baseline = to_multiset(rental.top_staff_in_category(spark, awkward_dir))
    top_staff_id = min(baseline, key=lambda row: row[-1])[0]
    # This employee is synthetic test data.
    staff_dir = write_tables(tmp_path, {STAFF: [(top_staff_id, "Ana", "Ruiz")] * 2})
    enriched_df = rental.top_staff_in_category(spark, awkward_dir, staff_dir=staff_dir)
    assert to_multiset(enriched_df.drop("first_name", "last_name")) == baseline
    assert to_multiset(
        enriched_df.dropna(), "first_name", "last_name", "place"
    ) == to_multiset([("Ana", "Ruiz", 1)])
