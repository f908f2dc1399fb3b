import csv
from datetime import date

import pytest

from tallyhouse import cli, views
from tallyhouse.budget import queries as budget
from tallyhouse.budget import reports
from tallyhouse.budget.tables import BUDGETS
from tallyhouse.fleet.cars import CARS
from tallyhouse.rental import customers, films
from tallyhouse.rental.queries import renter_standing_in_sql
from tallyhouse.sources.feed import CHANGE_FEED
from tallyhouse.sources.tables import FolderSource
from tallyhouse.world.queries import COUNTRIES
from tests.support import to_multiset, calls, money, get_executed_plan, write_tables


def test_report_reads_warehouse_written_by_job(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        {BUDGETS: [(1, "Obras", money("1200"), date(2020, 1, 1), None)]},
    )
    out_dir = str(tmp_path / "out")
    listing_dir = tmp_path / "listing"
    assert (
        cli.main(
            [
                "close_old_budgets",
                data_dir,
                "--out-dir",
                out_dir,
                "--run-at",
                "2021-06-01T05:00",
            ],
            spark,
        )
        == 0
    )
    assert (
        cli.main(
            ["budget_listing", out_dir, "--save", str(listing_dir), "--format", "csv"],
            spark,
        )
        == 0
    )
    rows = [
        row
        for path in listing_dir.glob("*.csv")
        for row in csv.DictReader(path.read_text().splitlines())
    ]
    assert to_multiset(rows, "budget_status", "amount_text") == to_multiset(
        [("CERRADO", "$1,200.00")]
    )


def test_strict_mode_rejection_is_reported_with_exit_code_one(spark, tmp_path, capsys):
    data_dir = write_tables(
        tmp_path,
        {BUDGETS: [], CHANGE_FEED: calls(("budget_insert", {"amount": money("-1")}))},
    )
    assert cli.main(["budget_insert_batch", data_dir, "--strict"], spark) == 1
    assert "call 1: El monto no puede ser negativo" in capsys.readouterr().err


@pytest.mark.parametrize(
    "command", ["daily_budget_summary", "stream_staff_rental_counts"]
)
def test_missing_input_is_not_treated_as_empty(spark, tmp_path, command):
    assert (
        cli.main(
            [command, str(tmp_path / "mistyped"), "--out-dir", str(tmp_path / "out")],
            spark,
        )
        == 1
    )
    assert not (tmp_path / "out").exists()


def test_malformed_date_is_a_usage_error():
    with pytest.raises(SystemExit, match="2"):
        cli.main(["top_films", "anywhere", "--as-of", "yesterday"])


def test_budget_sql_functions_match_reports(spark, awkward_dir, awkward_rows):
    source = FolderSource(spark, awkward_dir)
    views.register_budget_sql(spark, source)
    balances_df = spark.sql(
        "SELECT budget_id, total_expenses(budget_id), budget_balance(budget_id), percent_spent(budget_id) FROM budgets"
    )
    assert to_multiset(balances_df) == to_multiset(reports.budget_balances(source))
    unknown_budget_df = spark.sql(
        "SELECT total_expenses(123456), budget_balance(123456), format_currency(line_total(500, 8))"
    )
    assert to_multiset(unknown_budget_df) == to_multiset([(0, None, "$4,000.00")])
    first_budget = awkward_rows[BUDGETS][0]
    assert to_multiset(
        spark.sql(f"SELECT * FROM budget_details({first_budget['budget_id']})")
    ) == to_multiset([first_budget])


def test_rental_sql_functions_match_reports(spark, awkward_dir):
    source = FolderSource(spark, awkward_dir)
    views.register_rental_sql(spark, source)
    revenue_df = spark.sql(
        "SELECT customer_id, customer_revenue(customer_id, 2024) FROM renters"
    )
    assert to_multiset(revenue_df) == to_multiset(
        customers.renter_year_revenue(source, 2024)
    )
    vip_flags_df = spark.sql("SELECT customer_id, is_vip(customer_id) FROM renters")
    assert to_multiset(vip_flags_df) == to_multiset(
        customers.vip_renters(source), "customer_id", "is_vip"
    )
    income_df = spark.sql(
        "SELECT DISTINCT category_id, category_income(category_id) FROM film_categories"
    )
    assert to_multiset(income_df) == to_multiset(
        films.category_income(source), "category_id", "revenue"
    )


def test_per_request_sql_function_is_planned_as_single_equi_join(
    spark, awkward_dir, as_if_large
):
    lookup_df = budget.budget_lookup_in_sql(spark, awkward_dir)
    assert lookup_df.dtypes == budget.budget_lookup(spark, awkward_dir).dtypes
    assert (
        get_executed_plan(lookup_df).count("Join")
        == get_executed_plan(lookup_df).count("SortMergeJoin [budget_id")
        == 1
    )
    assert to_multiset(lookup_df) == to_multiset(
        budget.budget_lookup(spark, awkward_dir)
    )
    standing_plan = get_executed_plan(renter_standing_in_sql(spark, awkward_dir))
    assert standing_plan.count("Join") == standing_plan.count("SortMergeJoin")


def test_run_sql_does_not_modify_caller_catalog(spark, awkward_dir, capsys):
    session = spark.newSession()
    session.range(3).createTempView("budgets")
    statement = "SELECT format_currency(count(*)) FROM budgets"
    assert cli.main(["run_sql", awkward_dir, "budget", statement], session) == 0
    assert "$60.00" in capsys.readouterr().out
    assert session.table("budgets").count() == 3 and not session.catalog.functionExists(
        "format_currency"
    )


def test_option_without_default_is_parsed_by_type():
    args = cli.build_parser().parse_args(
        ["rental_totals_upkeep", "anywhere", "--last", "2025-06-30"]
    )
    assert (args.last, args.out_dir) == (date(2025, 6, 30), None)


def test_country_sql_functions(spark, tmp_path):
    # The countries are fictional test data.
    countries = [
        (1, "Bordúria", 9, "Norte"),
        (2, "Syldavia", 60_000_000, "NORTE"),
        (3, "Nuevo Rico", None, "Sur"),
    ]
    views.register_world_sql(
        spark, FolderSource(spark, write_tables(tmp_path, {COUNTRIES: countries}))
    )
    assert to_multiset(
        spark.sql("SELECT * FROM country_details('BORDURIA')")
    ) == to_multiset(countries[:1])
    sizes_df = spark.sql(
        "SELECT country_size(name) FROM VALUES ('bordúria'), ('Syldavia'), ('Nuevo Rico'), ('X') t(name)"
    )
    assert [size for (size,) in sizes_df.collect()] == [
        "bordúria tiene menos de 50 millones de habitantes",
        "Syldavia tiene más de 50 millones de habitantes",
        "Nuevo Rico tiene más de 50 millones de habitantes",
        "el pais X no fue encontrado en la bd",
    ]
    most_populous_df = spark.sql(
        "SELECT most_populous_country('nórte'), most_populous_country('Este')"
    )
    assert to_multiset(most_populous_df) == to_multiset(
        [("Syldavia", "no se encontro pais en ese continente")]
    )
