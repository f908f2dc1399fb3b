import zlib
from collections import Counter, defaultdict
from functools import cache
from math import log10

import pytest

from tallyhouse.llm import ppm, queries, unigram
from tests.llm.corpus import TEXTS_DDL, make_texts, utf8, with_conflicting_columns
from tests.support import make_dataframe


def context_symbol_pairs(text, order):
    symbols = ["start"] * order + [*utf8(text).lower(), "end"]
    return (
        (tuple(symbols[i - order : i]), symbols[i]) for i in range(order, len(symbols))
    )


def reference_ppm_scorer(training_texts, order):
    """Return a PPM scorer that applies escapes and exclusions symbol by symbol, as a decoder would."""
    trie = defaultdict(Counter)
    for (context, symbol), count in Counter(
        pair for text in training_texts for pair in context_symbol_pairs(text, order)
    ).items():
        for offset in range(order + 1):
            trie[context[offset:]][symbol] += count

    @cache
    def compute_log_prob(context, symbol):
        excluded, escape_log_prob = set(), 0
        for offset in range(order + 1):
            if symbol_counts := trie[context[offset:]]:
                denominator = sum(
                    count
                    for candidate, count in symbol_counts.items()
                    if candidate not in excluded
                ) + len(symbol_counts)
                if symbol in symbol_counts:
                    return escape_log_prob + log10(symbol_counts[symbol] / denominator)
                excluded, escape_log_prob = excluded | set(
                    symbol_counts
                ), escape_log_prob + log10(len(symbol_counts) / denominator)
        return escape_log_prob - log10(257 - len(excluded))

    return lambda text: sum(
        compute_log_prob(*pair) for pair in context_symbol_pairs(text, order)
    )


def reference_unigram_scorer(training_texts):
    def tokenize(text):
        return [*utf8(text).lower().split(), "end"]

    counts = Counter(token for text in training_texts for token in tokenize(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)

    def score(text):
        token_counts = [counts[token] for token in tokenize(text)]
        return (
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
            sum(log10((n + 0.5) / smoothed_total) for n in token_counts),
        )

    return score


def assert_close(result_df, expected):
    def sort_rows(rows):
        return sorted(map(tuple, rows), key=lambda row: (str(row[0]), row[-1]))

    def to_approx(row):
        return tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in row
        )

    assert sort_rows(result_df.collect()) == list(map(to_approx, sort_rows(expected)))


def test_language_model_scores_match_reference_models(spark, corpus_dir, texts):
    def is_held_out(doc_id):
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 1

    training_texts = [text for doc_id, text in texts if not is_held_out(doc_id)]
    unigram_scorer = reference_unigram_scorer(training_texts)
    ppm_scorer = reference_ppm_scorer(training_texts, 4)
    expected = [
        (doc_id, is_held_out(doc_id), *unigram_scorer(text), ppm_scorer(text))
        for doc_id, text in texts
    ]
    assert_close(
        queries.language_model_scores(spark, corpus_dir).drop("bits_per_byte"), expected
    )


@pytest.mark.parametrize(("order", "n_training"), [(0, 30), (6, 30), (2, 0)])
def test_ngram_cache_misses_fall_back_to_trie_lookup(
    spark, as_if_large, order, n_training
):
    rows = make_texts(long_words=50)
    training_rows = rows[20 : 20 + n_training]
    trie = ppm.train(with_conflicting_columns(spark, training_rows), order)
    scores_df = ppm.score(with_conflicting_columns(spark, rows), trie, cache_slots=7)
    scorer = reference_ppm_scorer([text for _, text in training_rows], order)
    assert_close(
        scores_df.select("document.doc_id", "score"),
        [(doc_id, scorer(text)) for doc_id, text in set(rows)],
    )


def test_token_cache_misses_fall_back_to_join(spark, as_if_large):
    rows = make_texts(long_words=50)
    token_counts = unigram.count_tokens(with_conflicting_columns(spark, rows[:40]))
    scores_df = unigram.score(
        with_conflicting_columns(spark, rows), token_counts, cached_tokens=5
    )
    scorer = reference_unigram_scorer([text for _, text in rows[:40]])
    expected = [(doc_id, *scorer(text)) for doc_id, text in set(rows)]
    assert_close(scores_df.select("document.doc_id", *scores_df.columns[1:]), expected)


def test_probabilities_sum_to_one_for_each_context(spark):
    trie = ppm.train(
        make_dataframe(spark, TEXTS_DDL, [(1, "abracadabra"), (2, "cadre")]), order=2
    )
    contexts = [
        (first + 1) << 18 | (second + 1) << 9 for first, second in (b"ab", b"za", b"zz")
    ]
    ngrams_df = make_dataframe(
        spark,
        "item bigint",
        [(context | symbol,) for context in contexts for symbol in range(1, 258)],
    )
    totals = Counter()
    for ngram, log_prob in ppm.compute_log_probabilities(ngrams_df, trie).collect():
        totals[ngram >> 9] += 10**log_prob
    assert list(totals.values()) == pytest.approx([1, 1, 1])
