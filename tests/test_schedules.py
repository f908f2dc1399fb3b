"""Compare schedule replays with reference models that apply each call and scheduled run sequentially."""

import random
from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tallyhouse.budget import tables as budget
from tallyhouse.functions.dates import add_months, expiry_date, at_hour
from tallyhouse.plans import queries
from tallyhouse.rental import tables as rental
from tallyhouse.sources.feed import CALL_QUARANTINE, CHANGE_FEED
from tallyhouse.sources.warehouse import Warehouse
from tests.one_by_one import (
    BudgetReferenceModel,
    RentalDesk,
    deduplicate_and_sort_calls,
)
from tests.support import to_multiset, make_dataframe, stopped, write_tables

FIRST = date(2025, 4, 1)
MIDDLE = date(2025, 8, 17)
LAST = date(2026, 4, 1)
DAYS = [FIRST + timedelta(offset) for offset in range((LAST - FIRST).days + 1)]
CONTACT_COLUMNS = ("first_name", "last_name", "email")


@pytest.fixture(scope="module")
def rows(awkward_rows):
    """Spread change feed timestamps across and beyond the replay year, with many exactly at a scheduled run time."""

    def randomize_timestamp(call):
        rng = random.Random(call["change_id"])
        day = rng.choice(
            [
                add_months(FIRST, rng.randrange(13)),
                FIRST + timedelta(rng.randrange(-50, 380)),
            ]
        )
        return call | {
            "changed_at": at_hour(day, rng.randrange(6))
            - timedelta(microseconds=rng.randrange(2))
        }

    return awkward_rows | {
        CHANGE_FEED: list(map(randomize_timestamp, awkward_rows[CHANGE_FEED]))
    }


@pytest.fixture(scope="module")
def data_dir(spark, rows, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("year"), rows)


def pop_calls_before(calls, cutoff):
    due_calls, calls[:] = [c for c in calls if c["changed_at"] < cutoff], [
        c for c in calls if c["changed_at"] >= cutoff
    ]
    return due_calls


def test_expiry_date_is_first_run_with_cutoff_after_record_date(spark):
    days = [date(2023, 1, 1) + timedelta(offset) for offset in range(500)]
    expiry_rows = (
        make_dataframe(spark, "day date", zip(days))
        .select("day", expiry_date("day", 1), expiry_date("day", 12))
        .collect()
    )
    for day, *run_dates in expiry_rows:
        for months, run_date in zip((1, 12), run_dates):
            assert (
                add_months(run_date - timedelta(1), -months)
                <= day
                < add_months(run_date, -months)
            )


def test_budget_replay_matches_reference_model_after_restart(
    spark, tmp_path, rows, data_dir, scalable_plans
):
    model = BudgetReferenceModel(rows[budget.BUDGETS], rows[budget.EXPENSES])
    expected_runs = []
    calls = deduplicate_and_sort_calls(
        rows[CHANGE_FEED],
        "budget_insert",
        "budget_update",
        "budget_delete",
        "expense_insert",
    )
    for day_index, day in enumerate(DAYS):
        model.apply(pop_calls_before(calls, at_hour(day)))
        budgets = [*model.budgets.values(), *model.inserted]
        expired = [
            row
            for row in budgets
            if row["budget_date"] and row["budget_date"] < add_months(day, -12)
        ]
        for row in expired:
            row["budget_status"] = "CERRADO"
            model.log.append((row.get("budget_id"), "ACTUALIZADO", at_hour(day)))
        if day_index % 7 == 0:
            model.log = [
                entry for entry in model.log if entry[2] >= at_hour(add_months(day, -1))
            ]
        expected_runs.append(
            (
                day,
                len(budgets),
                sum(e["amount"] or 0 for e in model.expenses),
                len(expired),
                len(model.log),
            )
        )

    with stopped(after=True):
        queries.budget_schedule_replay(spark, data_dir, str(tmp_path), last=MIDDLE)
    assert to_multiset(
        queries.budget_schedule_replay(spark, data_dir, str(tmp_path))
    ) == to_multiset(expected_runs)
    assert to_multiset(
        queries.budget_schedule_replay(spark, data_dir, str(tmp_path))
    ) == to_multiset(expected_runs)
    db = Warehouse(spark, tmp_path).current()
    value_columns = budget.BUDGETS.schema.names[1:]
    assert to_multiset(db.read(budget.BUDGETS), *value_columns) == to_multiset(
        budgets, *value_columns
    )
    assert to_multiset(db.read(budget.EXPENSES)) == to_multiset(
        model.expenses, *budget.EXPENSES.schema.names
    )
    assert to_multiset(
        db.read(budget.BUDGET_LOG), "action", "logged_at"
    ) == to_multiset([entry[1:] for entry in model.log])
    assert to_multiset(db.read(budget.DAILY_SUMMARIES)) == to_multiset(
        [run[:3] for run in expected_runs]
    )
    expected_monthly = [
        (f"{day:%Y-%m}", n, total)
        for day, n, total, *_ in expected_runs
        if day.day == 1
    ]
    assert to_multiset(db.read(budget.MONTHLY_SUMMARIES)) == to_multiset(
        expected_monthly
    )
    assert to_multiset(db.read(CALL_QUARANTINE), "change_id") == to_multiset(
        model.rejected
    )


class RentalScheduleModel(RentalDesk):
    def __init__(self, rows):
        super().__init__(rows[rental.RENTALS], rows[rental.PAYMENTS])
        self.payments = list(rows[rental.PAYMENTS])
        self.renters = {
            renter["customer_id"]: dict(renter) for renter in rows[rental.RENTERS]
        }
        self.rates = {
            film["film_id"]: film["rental_rate"] for film in rows[rental.FILMS]
        }
        self.films = {
            item["inventory_id"]: item["film_id"] for item in rows[rental.INVENTORY]
        }
        self.listings = rows[rental.FILM_CATEGORIES]
        self.audit = []
        self.alerts = []
        self.reports = []

    def payment_insert(self, call):
        self.payments.append(call)
        return super().payment_insert(call)

    def film_update(self, call):
        if call["film_id"] in self.rates and abs(call["amount"] or 0) < 100:
            self.rates[call["film_id"]] = call["amount"]

    def renter_update(self, call):
        if renter := self.renters.get(call["customer_id"]):
            before_image = self.image(renter)
            renter.update({name: call[name] for name in CONTACT_COLUMNS})
            self.audit.append(
                (
                    call["changed_at"],
                    call["customer_id"],
                    before_image,
                    self.image(renter),
                )
            )

    def image(self, renter):
        values = [renter[name] for name in CONTACT_COLUMNS]
        return (
            None
            if None in values
            else "nombre:{}, apellidos:{}, email:{}".format(*values)
        )

    def monthly_rental_report(self, run_at):
        start = at_hour(add_months(run_at, -1))
        rental_ids = {
            key
            for key, row in self.rentals.items()
            if start <= (row["rented_at"] or datetime.min) < run_at
        }
        payments = [
            payment for payment in self.payments if payment["rental_id"] in rental_ids
        ]
        revenue = sum(payment["amount"] or 0 for payment in payments)
        self.reports.append(
            (
                start.year,
                start.month,
                len(rental_ids),
                len(payments) + len(rental_ids - self.paid),
                revenue,
                run_at,
            )
        )
        return 1, revenue

    def refresh_balances_due(self, run_at):
        balances = Counter()
        for key, customer_id in self.unpaid.items():
            balances[customer_id] += (
                self.rates.get(self.films.get(self.rentals[key]["inventory_id"])) or 0
            )
        for key, renter in self.renters.items():
            renter["balance_due"] = balances[key]
            self.audit.append((run_at, key, self.image(renter), self.image(renter)))
        return len(self.renters), sum(balances[key] for key in self.renters)

    def alert_idle_films(self, run_at):
        cutoff = at_hour(add_months(run_at, -12))
        recent_rentals = (
            row
            for row in self.rentals.values()
            if (row["rented_at"] or datetime.min) >= cutoff
        )
        idle_film_ids = set(self.rates) - {
            self.films.get(row["inventory_id"]) for row in recent_rentals
        }
        self.alerts += [(film_id, run_at) for film_id in idle_film_ids]
        return len(idle_film_ids), None

    def purge_renter_audit(self, run_at):
        self.audit = [
            entry for entry in self.audit if entry[0] >= at_hour(add_months(run_at, -6))
        ]
        return len(self.audit), None

    def refresh_category_counts(self, run_at):
        rentals_per_film, self.counts = (
            Counter(
                self.films.get(row["inventory_id"]) for row in self.rentals.values()
            ),
            Counter(),
        )
        for film_category in self.listings:
            self.counts[film_category["category_id"]] += rentals_per_film[
                film_category["film_id"]
            ]
        return len(self.counts), self.counts.total()


def test_rental_replay_matches_reference_model_after_restart(
    spark, tmp_path, rows, data_dir, scalable_plans
):
    model = RentalScheduleModel(rows)
    expected_runs = []
    change_types = (
        "rental_insert",
        "payment_insert",
        "rental_delete",
        "film_update",
        "renter_update",
    )
    calls = deduplicate_and_sort_calls(rows[CHANGE_FEED], *change_types)
    for day in DAYS:
        schedule = {
            model.monthly_rental_report: day.day == 1,
            model.refresh_balances_due: day.day == 1,
            model.alert_idle_films: True,
            model.purge_renter_audit: day.day == 1 and day.month in (4, 10),
            model.refresh_category_counts: day.day == 1,
        }
        for run_at, job in (
            (at_hour(day, hour), job)
            for hour, job in enumerate(schedule)
            if schedule[job]
        ):
            model.apply(pop_calls_before(calls, run_at))
            expected_runs.append((job.__name__, run_at, *job(run_at)))

    with stopped(after=True):
        queries.rental_schedule_replay(spark, data_dir, str(tmp_path), last=MIDDLE)
    assert to_multiset(
        queries.rental_schedule_replay(spark, data_dir, str(tmp_path))
    ) == to_multiset(expected_runs)
    db = Warehouse(spark, tmp_path).current()
    assert to_multiset(db.read(rental.RENTALS)) == to_multiset(
        model.rentals.values(), *rental.RENTALS.schema.names
    )
    assert to_multiset(db.read(rental.PAYMENTS), "rental_id", "amount") == to_multiset(
        model.payments, "rental_id", "amount"
    )
    assert to_multiset(db.read(rental.RENTERS)) == to_multiset(model.renters.values())
    assert to_multiset(db.read(rental.FILMS), "film_id", "rental_rate") == to_multiset(
        model.rates.items()
    )
    assert to_multiset(
        db.read(rental.CATEGORIES), "category_id", "n_rentals"
    ) == to_multiset(model.counts.items())
    assert to_multiset(db.read(rental.STAFF_COUNTERS)) == to_multiset(
        model.counters.items()
    )
    assert to_multiset(
        db.read(rental.MONTHLY_REPORTS).drop("report_id")
    ) == to_multiset(model.reports)
    assert to_multiset(
        db.read(rental.FILM_ALERTS), "film_id", "alerted_at"
    ) == to_multiset(model.alerts)
    assert to_multiset(
        db.read(rental.RENTER_AUDIT), "logged_at", "customer_id", "old_data", "new_data"
    ) == to_multiset(model.audit)
    assert to_multiset(
        db.read(rental.NOTIFICATIONS), "rental_id", "notified_at"
    ) == to_multiset(model.notifications)
    assert db.read(rental.FILM_ALERTS).agg(F.count_distinct("alert_id")).first()[
        0
    ] == len(model.alerts)

    extended_runs_df = queries.rental_schedule_replay(
        spark, data_dir, str(tmp_path), last=LAST + timedelta(1)
    )
    assert [
        job for job, *_ in to_multiset(extended_runs_df) - to_multiset(expected_runs)
    ] == ["alert_idle_films"]
