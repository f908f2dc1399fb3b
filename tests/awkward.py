"""A small data set with as many edge cases as the tables' key constraints allow.

Non-key columns contain nulls, foreign keys are skewed (one id gets a third of the rows), ids exceed 32 bits, some
rows are orphaned, timestamps tie and fall on period boundaries, and calls arrive out of order and duplicated.
All names, emails and tax ids are synthetic.
"""

import random
from datetime import date, datetime, timedelta

from tallyhouse.budget.tables import (
    BUDGETS,
    EXPENSES,
    EXTERNAL_BUDGETS,
    EXTERNAL_EXPENSES,
)
from tallyhouse.rental.tables import (
    FILM_CATEGORIES,
    FILMS,
    INVENTORY,
    PAYMENTS,
    RENTALS,
    RENTERS,
)
from tallyhouse.shop.queries import LINES, PARTS, SUPPLIERS
from tallyhouse.sources.feed import ARGUMENTS_BY_CALL_TYPE, CHANGE_FEED
from tallyhouse.university.tables import ENROLMENTS, PERSONS, SUBJECTS
from tests.support import money

NAMES = [
    "Núñez",
    "NUNEZ",
    "Núñez",
    "nunez ",
    " Nuñez",
    "Ángel",
    "angel",
    "Zoë",
    "zoe",
    "Øst",
    "ost",
    "Łada",
    "",
    "O'Hara",
    'a"b',
    "a\tb",
    "Ζυρβάλ",
    "ΖΥΡΒΑΛ",
    "Йорк",
    "霧嶺",
    "🎬",
    "ｚ",
    "{}",
    "_x",
    "🎬" * 100,
    "é" * 101,
]
CATEGORY_NAMES = [
    "Acción",
    "ACCION",
    "Acción",
    "Acción ",
    "Comedia",
    "comedia",
    "Comedia negra",
    "Drama",
]
DEGREE = "Grado en Ingeniería Informática (Plan 2015)"
DEGREE_NAMES = [DEGREE, DEGREE.upper(), DEGREE + " ", "Artes"]
AMOUNTS = [
    "0",
    "0.01",
    "-0.01",
    "2.99",
    "12.5",
    "99.99",
    "100",
    "-100",
    "-99.99",
    "480",
    "1234.5",
    "-7",
]
HUGE_AMOUNTS = ["99999999.99", "-99999999.99"]
DOUBLES = [
    0.0,
    0.005,
    1.005,
    2.675,
    -2.675,
    0.5,
    1.5,
    2.5,
    -2.5,
    0.49999999999999994,
    19.99,
    99999999.994,
    99999999.995,
    2147483647.4,
    2147483647.5,
    -2147483648.4,
    1e300,
    1e-300,
    float("nan"),
    float("inf"),
    float("-inf"),
]
BOUNDARIES = [
    datetime(2024, 1, 1),
    datetime(2024, 4, 1),
    datetime(2024, 10, 1),
    datetime(2025, 1, 1),
]
# The last timestamp falls in Madrid's daylight saving time gap.
BOUNDARIES += [
    datetime(2025, 2, 28),
    datetime(2025, 3, 1),
    datetime(2025, 4, 1),
    datetime(2025, 3, 30, 2, 30),
]


class RandomValueGenerator(random.Random):
    def one_of(self, values):
        return None if self.random() < 0.08 else self.choice(values)

    def ids(self, n):
        return [
            self.choice([number, number, -number, number + 2**33])
            for number in range(1, n + 1)
        ]

    def foreign(self, ids):
        return ids[0] if self.random() < 0.35 else self.one_of([*ids, 7777, 7778])

    def name(self):
        return self.one_of(NAMES)

    def amount(self):
        return money(self.one_of(AMOUNTS * 3 + HUGE_AMOUNTS))

    def time(self):
        boundary = self.choice(BOUNDARIES) - timedelta(microseconds=self.choice([0, 1]))
        return self.one_of(
            [boundary, datetime(2023, 11, 1) + timedelta(hours=self.randrange(13000))]
        )

    def day(self):
        timestamp = self.time()
        return timestamp and timestamp.date()


def make_tables(seed):
    rng = RandomValueGenerator(seed)
    tables = (
        _make_rental_tables(rng)
        | _make_budget_tables(rng)
        | _make_university_tables(rng)
        | _make_shop_tables(rng)
    )
    return (
        tables
        | {CHANGE_FEED: _make_change_feed(rng, tables)}
        | _make_external_tables(rng, tables)
    )


def _make_rental_tables(rng):
    customer_ids = rng.ids(25)
    film_ids = rng.ids(16)
    inventory_ids = rng.ids(30)
    rental_ids = rng.ids(240)
    film_categories = {
        (rng.foreign(film_ids) or film_ids[1], key)
        for key in range(1, 12)
        for _ in range(key % 5 + 1)
    }
    # Most rentals are paid, so that some customers have no outstanding balance.
    paid_rental_ids = rental_ids[20:] + [rng.foreign(rental_ids) for _ in range(200)]
    return {
        RENTERS: [
            dict(
                customer_id=key,
                first_name=rng.name(),
                last_name=rng.name(),
                email=rng.one_of(["a@example.org", ""]),
                city_id=rng.one_of(range(5)),
                city_name=rng.name(),
                is_active=rng.one_of([1, 1, 1, 0, 2]),
                created_at=rng.time(),
            )
            for key in customer_ids
        ],
        FILMS: [
            dict(
                film_id=key,
                title=rng.name(),
                running_minutes=rng.one_of([0, 90, 90, 200]),
                rental_rate=money(rng.one_of(AMOUNTS[:6])),
                language_id=rng.one_of(range(4)),
                language_name=rng.name(),
            )
            for key in film_ids
        ],
        FILM_CATEGORIES: [
            dict(
                film_id=film_id,
                category_id=category_id,
                category_name=rng.one_of(CATEGORY_NAMES),
            )
            for film_id, category_id in sorted(film_categories)
        ],
        INVENTORY: [
            dict(
                inventory_id=key,
                film_id=rng.foreign(film_ids),
                store_id=rng.one_of([1, 2, 3]),
            )
            for key in inventory_ids
        ],
        RENTALS: [
            dict(
                rental_id=key,
                customer_id=rng.foreign(customer_ids[:-3]),
                inventory_id=rng.foreign(inventory_ids),
                staff_id=rng.foreign(range(8)),
                rented_at=rng.time(),
                returned_at=rng.time(),
            )
            for key in rental_ids
        ],
        PAYMENTS: [
            dict(
                payment_id=key,
                rental_id=rental_id,
                customer_id=rng.foreign(customer_ids),
                amount=rng.amount(),
                paid_at=rng.time(),
            )
            for key, rental_id in enumerate(paid_rental_ids)
        ],
    }


def _make_budget_tables(rng):
    budget_ids = rng.ids(60)
    return {
        BUDGETS: [
            dict(
                budget_id=key,
                budget_name=rng.name(),
                amount=rng.amount(),
                budget_date=rng.day(),
                budget_status=rng.one_of(["ABIERTO", "CERRADO", "cerrado"]),
            )
            for key in budget_ids
        ],
        EXPENSES: [
            dict(
                budget_id=rng.foreign(budget_ids[:20]),
                amount=rng.amount(),
                spent_at=rng.time(),
            )
            for _ in range(60)
        ]
        * 2,
    }


def _make_external_tables(rng, tables):
    extra_tables = _make_budget_tables(rng)
    budgets_by_id = {
        budget["budget_id"]: budget
        for budget in extra_tables[BUDGETS] + tables[BUDGETS][::2]
    }
    return {
        EXTERNAL_BUDGETS: [
            *budgets_by_id.values(),
            *rng.sample(list(budgets_by_id.values()), 10),
        ],
        EXTERNAL_EXPENSES: tables[EXPENSES][10:]
        + tables[EXPENSES][20:30]
        + extra_tables[EXPENSES][:20],
    }


def _make_university_tables(rng):
    person_ids, subject_ids = rng.ids(90), rng.ids(50)
    return {
        PERSONS: [
            dict(
                person_id=key,
                tax_id=rng.one_of(["1K", "2k", "3Ḱ", "4K ", "5M"]),
                first_name=rng.name(),
                surname1=rng.name(),
                surname2=rng.name(),
                phone=rng.one_of([None, "", "555"]),
                sex=rng.one_of(["M", "m", "M ", "H"]),
                kind=rng.one_of(
                    ["alumno", "ALÚMNO", "alumno ", "profesor", "Profesor"]
                ),
                birth_date=rng.one_of(
                    [
                        date(1998, 12, 31),
                        date(1999, 1, 1),
                        date(1999, 12, 31),
                        date(2000, 1, 1),
                    ]
                ),
                on_faculty=rng.random() < 0.5,
                department_id=rng.foreign(range(20)),
                department_name=rng.name(),
            )
            for key in person_ids
        ],
        SUBJECTS: [
            dict(
                subject_id=key,
                subject_name=rng.name(),
                term=rng.one_of([1, 2]),
                study_year=rng.one_of([1, 3]),
                degree_id=rng.one_of([7, 8]),
                degree_name=rng.one_of(DEGREE_NAMES),
                teacher_id=rng.foreign(person_ids),
            )
            for key in subject_ids
        ],
        ENROLMENTS: [
            dict(
                student_id=rng.foreign(person_ids),
                subject_id=rng.foreign(subject_ids[:30]),
                start_year=rng.one_of([2015, 2016]),
                end_year=rng.one_of([2016, 2017]),
            )
            for _ in range(250)
        ]
        + [
            dict(
                student_id=person_ids[1],
                subject_id=subject_ids[1],
                start_year=2015,
                end_year=2016,
            )
        ]
        * 125,
    }


def _make_shop_tables(rng):
    return {
        PARTS: [(rng.name(), rng.name(), rng.one_of(DOUBLES)) for _ in range(80)],
        SUPPLIERS: [(key, rng.name()) for key in rng.ids(5)],
        LINES: [
            (1, rng.one_of([1, 2]), rng.one_of(DOUBLES), rng.one_of(DOUBLES))
            for _ in range(200)
        ],
    }


def _make_change_feed(rng, tables):
    def get_keys(table):
        return [row[table.key[0]] for row in tables[table]]

    new_rental_ids = list(range(1000, 1150))
    argument_generators = {
        "budget_id": lambda: rng.foreign(get_keys(BUDGETS)),
        "income_id": lambda: rng.foreign(range(12)),
        "customer_id": lambda: rng.foreign(get_keys(RENTERS)[::-1]),
        "film_id": lambda: rng.foreign(get_keys(FILMS)),
        "rental_id": lambda: rng.one_of(get_keys(RENTALS)[:30] + new_rental_ids),
        "inventory_id": lambda: rng.foreign(get_keys(INVENTORY)),
        "staff_id": lambda: rng.foreign(range(8)),
        "amount": rng.amount,
        "budget_date": rng.day,
    }
    change_types = (
        [*ARGUMENTS_BY_CALL_TYPE, "heartbeat"] * 60
        + ["rental_insert"] * 100
        + ["payment_insert"] * 500
    )
    feed = [
        {
            "change_id": key,
            "change_type": change_type,
            "changed_at": datetime(2025, 9, 1) + timedelta(rng.randrange(60)),
        }
        | {
            name: argument_generators.get(name, rng.name)()
            for name in ARGUMENTS_BY_CALL_TYPE.get(change_type, ())
        }
        for key, change_type in zip(
            rng.ids(len(change_types)), rng.sample(change_types, len(change_types))
        )
    ]
    feed += rng.sample(feed, len(feed) // 5)
    return rng.sample(feed, len(feed))
