import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm import lempel_ziv, queries
from tests.llm.corpus import TEXTS_DDL, sha256_hex, utf8, with_conflicting_columns
from tests.support import to_multiset, make_dataframe


def brute_force(rows, min_words):
    """Yield ``(doc_id, n_words, n_removed, kept)`` per row after removing passages found under a lower id."""

    def iter_windows(words):
        return enumerate(zip(*(words[offset:] for offset in range(min_words))))

    min_doc_id_by_window = {}
    for doc_id, text in sorted(
        (doc_id, utf8(text)) for doc_id, text in rows if doc_id is not None
    ):
        for _, window in iter_windows(text.split()):
            min_doc_id_by_window.setdefault(window, doc_id)
    for doc_id, text in rows:
        words, removed_positions = utf8(text).split(), set()
        for start, window in iter_windows(words):
            if doc_id is not None and min_doc_id_by_window[window] < doc_id:
                removed_positions.update(range(start, start + min_words))
        deduplicated_text = b" ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), deduplicated_text.decode()


@given(
    st.lists(st.text("abc", max_size=20), max_size=4),
    st.text("abcd", max_size=30),
    st.integers(1, 5),
)
def test_factors_are_maximal_matches_with_correct_sources(
    source_texts, target, min_words
):
    automaton = lempel_ziv.SuffixAutomaton()
    for source_id, text in enumerate(source_texts):
        automaton.add(source_id, text)

    def has_match(start, end):
        return (
            0 <= start
            and end <= len(target)
            and any(target[start:end] in text for text in source_texts)
        )

    spans = (
        (start, end)
        for start in range(len(target))
        for end in range(start + min_words, len(target) + 1)
    )
    maximal_matches = [
        (start, end - start)
        for start, end in spans
        if has_match(start, end)
        and not has_match(start - 1, end)
        and not has_match(start, end + 1)
    ]
    factors = list(automaton.factors(target, min_words))
    assert [factor[:2] for factor in factors] == maximal_matches
    assert all(
        target[start : start + n] == source_texts[source_id][offset : offset + n]
        for start, n, source_id, offset in factors
    )


def test_finds_passage_spanning_factor_boundary():
    automaton = lempel_ziv.SuffixAutomaton()
    automaton.add(0, "abcd")
    automaton.add(1, "cdefg")
    assert list(automaton.factors("abcdefg", 5)) == [(2, 5, 1, 0)]


def test_copied_passages_matches_brute_force(spark, corpus_dir, texts):
    expected = [(*row[:-1], sha256_hex(row[-1])) for row in brute_force(texts, 50)]
    assert to_multiset(queries.copied_passages(spark, corpus_dir)) == to_multiset(
        expected
    )


@pytest.mark.parametrize(("length", "capacity"), [(9, 2), (12, 1024)])
def test_handles_small_vocabulary_duplicate_ids_and_skewed_anchors(
    spark, as_if_large, length, capacity
):
    rng = random.Random(length)
    rows = [
        (
            i // 2,
            " ".join(rng.choices(["a", "A", "bé"], [6, 3, 1], k=rng.randrange(90))),
        )
        for i in range(80)
    ]
    result_df = lempel_ziv.remove_copied_passages(
        with_conflicting_columns(spark, rows).repartition(3), length, capacity
    )
    assert to_multiset(result_df.drop("spans")) == to_multiset(
        brute_force(rows, length)
    )


def test_every_factor_matches_its_source_span(spark, texts):
    words_by_doc_id = {doc_id: utf8(text).split() for doc_id, text in texts}
    factors = lempel_ziv.find_long_factors(
        make_dataframe(spark, TEXTS_DDL, texts)
    ).collect()
    assert factors
    for doc_id, _, start, length, source in factors:
        assert length >= 50 and source.doc_id < doc_id
        assert (
            words_by_doc_id[doc_id][start : start + length]
            == words_by_doc_id[source.doc_id][source.start : source.start + length]
        )
