import random
from collections import defaultdict
from itertools import groupby
from os.path import commonprefix

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm import queries, segments, suffix_array
from tests.event_log import logged_work
from tests.llm.corpus import (
    TEXTS_DDL,
    sha256_hex,
    random_text,
    utf8,
    with_conflicting_columns,
    write_documents,
)
from tests.support import to_multiset, make_dataframe, settings


def brute_force(rows, length):
    """Return the expected ``(doc_id, n_bytes, n_removed, n_spans, kept)`` for each row."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        {(doc_id, utf8(text)) for doc_id, text in rows if doc_id is not None}
    ):
        removed = [False] * len(text)
        for start in range(len(text) - length + 1):
            if text[start : start + length] in seen:
                removed[start : start + length] = [True] * length
            seen.add(text[start : start + length])
        deduplicated = bytes(
            byte for byte, is_removed in zip(text, removed) if not is_removed
        )
        results[doc_id] = (
            sum(removed),
            sum(is_removed for is_removed, _ in groupby(removed)),
            deduplicated,
        )
    return [
        (doc_id, len(utf8(text)), *results.get(doc_id, (0, 0, utf8(text))))
        for doc_id, text in rows
    ]


def summary(result):
    return to_multiset(
        result.selectExpr("doc_id", "n_bytes", "n_removed", "size(spans)", "kept")
    )


def maximal_repeats(texts, min_length):
    """Return ``(length, occurrences)`` for each repeat whose occurrences differ in both left and right context."""
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        for start in range(len(text) - min_length + 1):
            groups[text[start : start + min_length]].append((doc_id, start))
    repeats = set()
    pending = [(min_length, occurrences) for occurrences in groups.values()]
    while pending:
        length, occurrences = pending.pop()
        if (
            len(
                {
                    texts[doc_id][start - 1] if start else (doc_id,)
                    for doc_id, start in occurrences
                }
            )
            > 1
        ):
            by_next_byte = defaultdict(list)
            for doc_id, start in occurrences:
                by_next_byte[
                    texts[doc_id][start + length : start + length + 1] or doc_id
                ].append((doc_id, start))
            repeats |= (
                {(length, frozenset(occurrences))} if len(by_next_byte) > 1 else set()
            )
            pending += [(length + 1, group) for group in by_next_byte.values()]
    return repeats


@given(st.text("abc", min_size=1, max_size=30))
def test_maximal_intervals_match_brute_force(text):
    text = text.encode()
    suffix_starts = sorted(range(len(text)), key=lambda start: text[start:])
    lcp = [
        len(commonprefix([text[left:], text[right:]]))
        for left, right in zip(suffix_starts, suffix_starts[1:])
    ] + [0]
    preceding = [
        text[start - 1] if start else suffix_array.LEFT_DIVERSE
        for start in suffix_starts
    ]
    intervals = suffix_array.maximal_intervals(lcp, preceding)
    actual = [
        (length, frozenset((0, start) for start in suffix_starts[low:high]))
        for length, low, high in intervals
    ]
    assert to_multiset(actual) == to_multiset(maximal_repeats({0: text}, 1))


def test_repeated_bytes_match_brute_force(spark, corpus_dir, texts):
    expected = [(*row[:-1], sha256_hex(row[-1])) for row in brute_force(texts, 100)]
    assert to_multiset(queries.repeated_bytes(spark, corpus_dir)) == to_multiset(
        expected
    )


@pytest.mark.parametrize(("length", "capacity"), [(1, 1024), (13, 2), (20, 1024)])
def test_removes_repeats_with_small_alphabet_and_skewed_anchors(
    spark, as_if_large, length, capacity
):
    rng = random.Random(length)
    rows = [
        (doc_id, "".join(rng.choices("a\x00é", [6, 3, 1], k=rng.randrange(300))))
        for doc_id in range(80)
    ]
    result = suffix_array.remove_repeats(
        with_conflicting_columns(spark, rows).repartition(3), length, capacity
    )
    assert summary(result) == to_multiset(brute_force(rows, length))


def test_removes_self_overlapping_repeats_in_short_periodic_runs(spark):
    rng = random.Random(4)
    periodic_runs = [(f"{n:x}~" * 200)[: 97 + n % 90] for n in range(0, 4000, 13)] + [
        "z" * 101
    ]
    rows = [
        (
            doc_id,
            random_text(rng, doc_id % 3 * 20)
            + text
            + random_text(rng, doc_id % 2 * 20),
        )
        for doc_id, text in enumerate(periodic_runs)
    ]
    assert summary(
        suffix_array.remove_repeats(make_dataframe(spark, TEXTS_DDL, rows))
    ) == to_multiset(brute_force(rows, 100))


def test_distinct_texts_with_same_id_are_separate_documents(spark):
    shared_text = random_text(random.Random(1), 40)
    result = suffix_array.remove_repeats(
        make_dataframe(
            spark, TEXTS_DDL, [(1, "x" + shared_text), (1, "yy" + shared_text)]
        )
    )
    assert to_multiset(result, "n_removed") == to_multiset(
        [(0,), (len(utf8(shared_text)),)]
    )


@pytest.mark.parametrize(("length", "capacity"), [(100, 1024), (30, 12)])
def test_finds_all_maximal_repeats_and_occurrences(spark, length, capacity):
    rng = random.Random(2)
    passage = random_text(rng, 150)
    prefix = random_text(rng, 40)
    suffix = random_text(rng, 40)
    long_text = random_text(rng, 900)
    texts = [
        random_text(rng, 20)
        + passage[: 900 if capacity > 12 else 36]
        + random_text(rng, 20)
        for _ in range(14)
    ]
    texts += [prefix + passage + suffix] * 2 + [suffix, "ab" * (length // 2 + 10), ""]
    # The long text is fully covered by overlapping substrings that also occur in shorter documents.
    texts += [
        long_text,
        long_text,
        long_text[:4000],
        long_text[2000:],
        long_text[1500:2500] + prefix,
    ]
    groups = defaultdict(set)
    docs = make_dataframe(
        spark, TEXTS_DDL, [*enumerate(texts), (0, texts[0]), (None, long_text)]
    )
    rows = suffix_array.find_maximal_repeats(docs, length, capacity).collect()
    for row in rows:
        groups[row.source.doc_id, row.source.start, row.length].add(
            (row.doc_id, row.start)
        )
    assert len(set(rows)) == len(rows) and all(
        min(occurrences) == key[:2] for key, occurrences in groups.items()
    )
    actual = {
        (size, frozenset(occurrences)) for (_, _, size), occurrences in groups.items()
    }
    assert actual == maximal_repeats(dict(enumerate(map(utf8, texts))), length)


def test_maximal_repeats_include_repeat_covered_by_shorter_repeats(spark, tmp_path):
    text = "".join(random.Random(3).choices("abcdefgh", k=900))
    texts = dict(enumerate([text, text, text[:600], text[300:]]))
    repeats = maximal_repeats(
        {doc_id: utf8(doc_text) for doc_id, doc_text in texts.items()}, 100
    )
    expected = [
        (*min(occurrences), length, doc_id, (start,))
        for length, occurrences in repeats
        for doc_id, start in occurrences
    ]
    assert (0, 0, 900, 1, (0,)) in expected
    assert to_multiset(
        queries.maximal_repeats(spark, write_documents(tmp_path, list(texts.items())))
    ) == to_multiset(expected)


def test_periodic_text_occurrences_are_not_materialized_or_shuffled(spark, tmp_path):
    n = 1000
    with logged_work(spark) as metrics:
        actual = to_multiset(
            queries.maximal_repeats(spark, write_documents(tmp_path, [(7, "abc " * n)]))
        )
    expected = [
        (7, 0, 4 * n_periods, 7, tuple(range(0, 4 * (n - n_periods) + 1, 4)))
        for n_periods in range(25, n)
    ]
    assert actual == to_multiset(expected)
    assert metrics.rows_read + metrics.rows_shuffled < 20 * n


def test_maximal_repeats_merge_occurrences_from_texts_with_same_id(spark, tmp_path):
    shared_text = random.Random(6).randbytes(60).hex()
    data_dir = write_documents(
        tmp_path,
        [(1, "x" + shared_text), (2, "yy" + shared_text), (2, "zzz" + shared_text)],
    )
    assert to_multiset(queries.maximal_repeats(spark, data_dir)) == to_multiset(
        [(1, 1, 120, 1, (1,)), (1, 1, 120, 2, (2, 3))]
    )


def test_removes_all_repeats_when_task_dedup_cache_is_evicted(spark, monkeypatch):
    rng = random.Random(5)
    passages = [rng.randbytes(40).hex() for _ in range(6)]
    rows = list(
        enumerate([*(f"{passage} and {passage}" for passage in passages), *passages])
    )
    monkeypatch.setattr(segments, "_REMEMBERED_TWINS", 0)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        result = suffix_array.remove_repeats(
            make_dataframe(spark, TEXTS_DDL, rows).coalesce(1), 30
        )
        assert summary(result) == to_multiset(brute_force(rows, 30))
