import math
import random
import unicodedata
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.functions.dates import add_months
from tallyhouse.functions.money import (
    exact_ratio,
    format_currency,
    from_cents,
    to_amount,
    to_cents,
)
from tallyhouse.functions.text import format_template, normalize_text
from tests.awkward import NAMES
from tests.support import make_dataframe, money

amounts = st.decimals("-99999999.99", "99999999.99", places=2)
few_examples = hypothesis_settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)


def evaluate(spark, ddl, rows, expression):
    return (
        make_dataframe(spark, ddl, rows)
        .select(expression)
        .toArrow()
        .column(0)
        .to_pylist()
    )


def test_normalize_text_only_lowercases_and_strips_accents(spark):
    texts = (
        NAMES
        + [chr(code) for code in (*range(0xC0, 0x250), *range(0x1E00, 0x1F00))]
        + ["ﬁ", "a\xa0b", "ß"]
    )
    expected = [
        "".join(
            char
            for char in unicodedata.normalize("NFD", text.lower())
            if not unicodedata.combining(char)
        )
        for text in texts
    ]
    assert evaluate(
        spark,
        "text string",
        [(text,) for text in [*texts, None]],
        normalize_text("text"),
    ) == [*expected, None]


def test_normalize_text_preserves_non_accent_combining_marks(spark):
    distinct_texts = [
        "राम",
        "रमा",
        "सीता",
        "सोता",
        "ガス",
        "カス",
        "a≠b",
        "a=b",
        "a=\u0338b",
        "1\u0301",
        "1",
    ]
    assert (
        evaluate(spark, "text string", zip(distinct_texts), normalize_text("text"))
        == distinct_texts
    )
    equivalent_texts = ["Ñuñez", "N\u0303u\u0301n\u0303ez", "nunez"]
    assert (
        evaluate(spark, "text string", zip(equivalent_texts), normalize_text("text"))
        == ["nunez"] * 3
    )


def test_normalize_text_unifies_sigma_variants(spark):
    assert (
        len(
            set(
                evaluate(
                    spark,
                    "text string",
                    [("ΟΔΟΣ",), ("οδός",), ("οδοσ",)],
                    normalize_text("text"),
                )
            )
        )
        == 1
    )


def test_format_template_returns_null_if_any_value_is_null(spark):
    rows = [("{}", 2**40), ("x", None)]
    assert evaluate(
        spark, "a string, b bigint", rows, format_template("<{}|{}>", "a", "b")
    ) == ["<{}|1099511627776>", None]


def test_format_currency(spark):
    rows = [
        (money(text),)
        for text in ("1234.5", "-1234.5", "0.05", "-0.05", "0", "99999999.99", None)
    ]
    assert evaluate(spark, "amount decimal(10,2)", rows, format_currency("amount")) == [
        "$1,234.50",
        "$-1,234.50",
        "$0.05",
        "$-0.05",
        "$0.00",
        "$99,999,999.99",
        None,
    ]


@few_examples
@given(st.lists(amounts, min_size=50, max_size=50))
def test_cents_round_trip_is_lossless(spark, values):
    rows = [(value,) for value in values]
    assert (
        evaluate(spark, "amount decimal(10,2)", rows, from_cents(to_cents("amount")))
        == values
    )


@few_examples
@given(
    st.lists(st.tuples(amounts, amounts.filter(bool)), min_size=50, max_size=50),
    st.sampled_from([2, 4, 6]),
)
def test_exact_ratio_matches_high_precision_division(spark, pairs, scale):
    with localcontext() as context:
        context.prec = 60
        expected = [
            (a / b).quantize(Decimal(10) ** -scale, ROUND_HALF_UP) for a, b in pairs
        ]
    assert (
        evaluate(
            spark,
            "a decimal(20,2), b decimal(20,2)",
            pairs,
            exact_ratio("a", "b", 24, scale),
        )
        == expected
    )


def test_to_amount_rounds_doubles_near_half_cent_by_decimal_repr(spark):
    rng = random.Random(2)
    boundaries = [
        rng.randrange(-(10**digits), 10**digits) / 200
        for digits in range(1, 11)
        for _ in range(500)
    ]
    numbers = [
        math.nextafter(boundary, direction)
        for boundary in boundaries
        for direction in (-math.inf, boundary, math.inf)
    ]
    expected = [
        Decimal(repr(number)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for number in numbers
    ]
    assert (
        evaluate(spark, "x double", [(number,) for number in numbers], to_amount("x"))
        == expected
    )


def test_exact_ratio_at_and_just_below_rounding_midpoint(spark):
    pairs = [
        ("1", "200"),
        ("-1", "200"),
        ("1000000000000000", "200000000000000000.01"),
        ("5", "0"),
        (None, "1"),
    ]
    rows = [(money(a), money(b)) for a, b in pairs]
    ratios = evaluate(
        spark,
        "a decimal(20,2), b decimal(20,2)",
        rows,
        exact_ratio(F.col("a"), "b", 20, 2),
    )
    assert ratios == [money("0.01"), money("-0.01"), money("0"), None, None]


@pytest.mark.parametrize(
    ("day", "months", "expected"),
    [
        (date(2025, 3, 31), -1, date(2025, 2, 28)),
        (date(2024, 3, 31), -1, date(2024, 2, 29)),
        (date(2024, 2, 29), -12, date(2023, 2, 28)),
        (date(2025, 1, 1), -1, date(2024, 12, 1)),
        (date(2024, 12, 15), 1, date(2025, 1, 15)),
    ],
)
def test_add_months_clamps_to_month_end(day, months, expected):
    assert add_months(day, months) == expected
