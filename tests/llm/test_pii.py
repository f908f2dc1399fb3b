import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import pii, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sha256_hex,
    with_conflicting_columns,
    write_documents,
)
from tests.support import to_multiset

# All addresses, numbers and credentials in this file are synthetic test data.
CARD = "4111 1111-1111 1111"
KEY = "AKIA" + "0000000000MADEUP"
FRAGMENTS = [
    *"@@..--+  ()_aé0179",
    "255",
    "256",
    "007",
    "x.y",
    "1.2.3",
    "+44 ",
    "(20) 7946",
    CARD,
    "0" * 12,
    "٣",
]
SCANNER = pii.PiiScanner()


def brute_force(text):
    def extract_digits(match):
        return [int(char) for char in match if char.isdigit()]

    def is_luhn_valid(digits):
        return (
            sum(digits[-1::-2]) + sum(2 * n - 9 * (n > 4) for n in digits[-2::-2])
        ) % 10 == 0

    detectors = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 12 <= len(extract_digits(match)) <= 19
            and is_luhn_valid(extract_digits(match)),
        ),
        (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    ]
    matches = (
        (match.start(), index, match.end())
        for index, (pattern, is_valid) in enumerate(detectors)
        for match in re.finditer(pattern, text or "")
        if is_valid(match.group())
    )
    return [
        (pii.BASE_KINDS[index], start, end) for start, index, end in sorted(matches)
    ]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_base_spans_match_regex_reference(text):
    assert [
        span for span in SCANNER.spans(text) if span[0] in pii.BASE_KINDS
    ] == brute_force(text)


@pytest.mark.parametrize(
    ("text", "kind", "found"),
    [
        ("host 2001:db8::8a2e:370:7334.", "ipv6", "2001:db8::8a2e:370:7334"),
        ("see ftp://ann:s3cret!@localhost/x", "login", "ann:s3cret!"),
        ("<a href=tel:555-0100>", "dial", "555-0100"),
        ("thanks @some_one!", "handle", "@some_one"),
        (
            "IBAN: GB82 WEST 1234 5698 7654 32 BIC X",
            "iban",
            "GB82 WEST 1234 5698 7654 32",
        ),
        ("pay into GB82WEST12345698765432.", "iban", "GB82WEST12345698765432"),
        ("Account No. 12-345678, please", "account", "12-345678"),
        ('auth_token = "not-a-real-one"', "secret", "not-a-real-one"),
        ("?password=abcdef12&next=1", "secret", "abcdef12"),
        (f"({KEY})", "secret", KEY),
    ],
)
def test_anchors_expand_to_exact_boundaries(text, kind, found):
    assert [
        (span_kind, text[start:end]) for span_kind, start, end in SCANNER.spans(text)
    ] == [(kind, found)]


@pytest.mark.parametrize(
    "text",
    [
        "Version 2.0 of 12:30:45 costs 3 @ 4.50, see https://example.org/a@b or std::face::add",
        "The secret: patience. An account of 1984. IBAN GB83 WEST 1234 5698 7654 32. Hotel:5550100. ASIAN",
        "@property and @param; token = tokenizer.encode(text), password = settings.password, secret=load(path)",
        "a customer 2019-2024, account 2024-03-01",
    ],
)
def test_no_false_positives_on_text_without_pii(text):
    assert SCANNER.spans(text) == []


@pytest.mark.parametrize(
    "unit",
    ["1", "1.", "a@", "@a", "+1", "+1(", "a:", "://", "token=", "token:", "iban "],
)
def test_scan_time_is_linear_with_many_anchors(unit):
    start_time = time.process_time()
    SCANNER.spans(unit * 50_000)
    assert time.process_time() - start_time < 5


def test_personal_data_counts_and_lists_spans(spark, tmp_path):
    long_text = "é🎬 " * 50_000 + "ann@mail.example.org"
    texts = [
        *EDGE_CASE_TEXTS,
        f"🎬 a@b.c@d.e +1 (273) 555-4135 and {CARD}, 10.0.0.1.2",
        long_text,
        long_text,
    ]
    rows = [(i % 14 or None, text) for i, text in enumerate(texts)]
    expected = []
    for doc_id, text in rows:
        spans = brute_force(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in pii.BASE_KINDS)
        expected.append(
            (doc_id, *counts, sha256_hex(serialized_spans), serialized_spans)
        )
    assert to_multiset(
        queries.personal_data(spark, write_documents(tmp_path, rows))
    ) == to_multiset(expected)


def test_redaction_masks_overlaps_once_and_preserves_other_data(spark):
    cases = {
        "🎬 to 1.2.3.4@a.example or +1 273 555 4135.": "🎬 to [EMAIL] or [PHONE].",
        f"password={KEY} {CARD}": "password=[SECRET] [CARD]",
        "clean\n text": "clean\n text",
        "": "",
        None: None,
    }
    docs = with_conflicting_columns(spark, enumerate(cases))
    expected = with_conflicting_columns(spark, enumerate(cases.values()))
    assert pii.redact(docs).columns == docs.columns
    assert (
        to_multiset(pii.redact(docs))
        == to_multiset(expected)
        == to_multiset(pii.redact(expected))
    )


def test_redaction_masks_only_selected_kinds(spark):
    docs = with_conflicting_columns(
        spark, [(1, f"@some_one at ann@mail.example.org, {CARD}")]
    )
    assert (
        pii.redact(docs, ["email", "card"]).first().text
        == "@some_one at [EMAIL], [CARD]"
    )
    with pytest.raises(ValueError, match="known kinds"):
        pii.redact(docs, ["email", "e-mail"])
