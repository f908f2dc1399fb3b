import logging
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import collocations, phrases, queries
from tests.llm.corpus import EDGE_CASE_TEXTS, utf8, with_conflicting_columns
from tests.support import assert_matches_sql, to_multiset, make_dataframe

INPUT_DDL = "lang string, text string"


def brute_force(rows, k, min_count, max_words=4):
    counts_by_lang = defaultdict(Counter)
    for lang, text in rows:
        for segment in re.split(rb"[.,;:!?\n-\r]", utf8(text).lower()):
            words = re.findall(rb"[^ \t]+", segment)
            for size in range(1, max_words + 1):
                counts_by_lang["und" if lang is None else lang].update(
                    zip(*(words[offset:] for offset in range(size)))
                )
    return [
        (lang, *row)
        for lang in counts_by_lang
        for row in top_collocations(counts_by_lang[lang], k, min_count)
    ]


def top_collocations(counts, k, min_count):
    candidates = {
        phrase for phrase in counts if len(phrase) > 1 and counts[phrase] >= min_count
    }
    subphrase_pairs = (
        (phrase, phrase[start:end])
        for phrase in candidates
        for end in range(9)
        for start in range(end)
    )
    subsumed = {
        subphrase
        for phrase, subphrase in subphrase_pairs
        if subphrase != phrase and 100 * counts[phrase] >= 80 * counts[subphrase]
    }
    scored = []
    for phrase in candidates - subsumed:
        split_counts = [
            (counts[phrase[:split]], counts[phrase[split:]])
            for split in range(1, len(phrase))
        ]
        left, right = min(
            split_counts, key=lambda pair: 2_000_000 * counts[phrase] // sum(pair)
        )
        scored.append(
            (
                -(2_000_000 * counts[phrase] // (left + right)),
                -counts[phrase],
                b" ".join(phrase),
                left,
                right,
            )
        )
    n_words = sum(count for phrase, count in counts.items() if len(phrase) == 1)
    for rank, (neg_score, neg_count, phrase, left, right) in enumerate(
        sorted(scored)[:k], start=1
    ):
        yield rank, phrase.decode(), -neg_count, left, right, n_words, -neg_score


@pytest.fixture(scope="module")
def rows():
    """Generate synthetic texts of common words and fixed phrases of two to six words whose counts often tie."""
    rng = random.Random(11)
    common_words = [f"w{i}" for i in range(25) for _ in range(25 // (i + 1))] + [
        "É",
        "é",
        "W0",
        "ｚ",
        "🎬",
    ]
    fixed_phrases = [
        " ".join(
            rng.choice([f"p{n}x{position}"] * 3 + common_words[:1])
            for position in range(2 + n % 5)
        )
        for n in range(40)
    ]

    def generate_text():
        parts = (
            rng.choice(fixed_phrases if rng.random() < 0.1 else common_words)
            for _ in range(rng.randrange(120))
        )
        return "".join(
            part + rng.choice([" "] * 40 + list("\t.,;:!?\n\v\f\r") + ["  ", " , "])
            for part in parts
        )

    random_rows = [
        (rng.choice(["en", "en", "en", "", None, "und", "é"]), generate_text())
        for _ in range(400)
    ]
    tied_rows = [("tie", f"t{i} u{i}") for i in range(30)] * 5
    return [
        *random_rows,
        *random_rows[:20],
        *tied_rows,
        *(("odd", text) for text in EDGE_CASE_TEXTS),
        ("long", "a b c d e f g " * 320_000),
    ]


@pytest.mark.parametrize(
    ("k", "min_count", "max_words", "sieve_bits"),
    [(5, 4, 4, 2**20), (60, 2, 4, 64), (10**5, 5, 5, 2**12), (7, 3, 2, 64)],
)
def test_mine_collocations_matches_brute_force(
    spark, rows, k, min_count, max_words, sieve_bits
):
    result_df = collocations.mine_collocations(
        make_dataframe(spark, INPUT_DDL, rows[:-1]),
        k,
        min_count,
        max_words,
        80,
        sieve_bits,
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force(rows[:-1], k, min_count, max_words)
    )


def test_large_table_plans_handle_long_text_and_conflicting_columns(
    spark, rows, as_if_large, scalable_plans
):
    docs_df = with_conflicting_columns(spark, rows, INPUT_DDL).withColumn(
        "phrase", F.create_map(F.lit("a"), "lang")
    )
    assert to_multiset(collocations.mine_collocations(docs_df, 20, 4)) == to_multiset(
        brute_force(rows, 20, 4)
    )


def test_chunking_long_text_preserves_phrase_counts(rows, monkeypatch):
    def get_bigram_counts_and_max_chunk_size():
        chunks = list(
            phrases._iter_chunks([pa.record_batch({"lang": [b"en"], "text": [text]})])
        )
        bigram_counts = Counter()
        for chunk in chunks:
            for batch in chunk.count(np.flatnonzero(chunk.continues[1:]), 2):
                bigram_counts.update(
                    dict(zip(batch["phrase"].to_pylist(), batch["a"].to_pylist()))
                )
        return bigram_counts, max(len(chunk.ids) for chunk in chunks)

    text = b" ".join(utf8(text) for _, text in rows[:400])
    unchunked_counts, n_words = get_bigram_counts_and_max_chunk_size()
    monkeypatch.setattr(phrases, "_CHUNK_BYTES", 500)
    chunked_counts, max_chunk_size = get_bigram_counts_and_max_chunk_size()
    assert chunked_counts == unchunked_counts and max_chunk_size < n_words / 50


def test_search_continues_when_subsumption_lowers_score_threshold(spark, caplog):
    # Each "x y" has the maximum score but always occurs between common words, so the longer phrase subsumes it.
    # The best remaining phrase scores much lower.
    rows = [("en", f"the x{i} y{i} the") for i in range(40)] * 5
    rows += [("en", "the " * 3), ("en", "red wine")] * 5 + [
        ("en", "red. wine. the")
    ] * 100
    with caplog.at_level(logging.INFO, "tallyhouse.llm.collocations"):
        actual = to_multiset(
            collocations.mine_collocations(make_dataframe(spark, INPUT_DDL, rows), 1, 5)
        )
    assert actual == to_multiset(brute_force(rows, 1, 5)) and [
        row[2] for row in actual
    ] == ["red wine"]
    assert len(caplog.records) > 1


def test_bounds_prune_most_phrase_expansions(spark, rows, caplog):
    def count_expanded_phrases(k):
        caplog.clear()
        collocations.mine_collocations(
            make_dataframe(spark, INPUT_DDL, [row for row in rows if row[0] == "en"]),
            k,
            2,
        )
        return sum(
            record.args[0]
            for record in caplog.records
            if record.name.endswith("collocations")
        )

    with caplog.at_level(logging.INFO, "tallyhouse.llm.collocations"):
        assert 0 < 5 * count_expanded_phrases(5) < count_expanded_phrases(10**5)


def test_invalid_utf8_bytes_remain_distinct_words(spark):
    # The text is synthetic and intentionally invalid UTF-8.
    docs_df = make_dataframe(
        spark,
        "lang string, text binary",
        [("en", b"\xff a \xfe")] * 3 + [("en", b"\xfd a")],
    )
    result_df = collocations.mine_collocations(
        docs_df.selectExpr("lang", "string(text) AS text"), 5, 3
    )
    assert to_multiset(result_df.selectExpr("binary(phrase)", "a", "n")) == to_multiset(
        [(b"\xff a \xfe", 3, 11)]
    )


def test_dice_score_is_exact_beyond_64_bits(spark):
    counts = [
        (2**63 - 2, 2**63 - 1, 2**63 - 1),
        (10**18, 10**18, 10**18 + 1),
        (10**18, 10**18, 10**18),
    ]
    scores_df = make_dataframe(spark, "a bigint, l bigint, r bigint", counts).select(
        collocations.dice_score(*map(F.col, "alr"))
    )
    assert to_multiset(scores_df) == to_multiset(
        (2_000_000 * phrase_count // (left + right),)
        for phrase_count, left, right in counts
    )


@pytest.mark.parametrize("few", [[], [(None, None), ("en", "")]])
def test_input_without_words_returns_empty_result(spark, few):
    result_df = collocations.mine_collocations(make_dataframe(spark, INPUT_DDL, few))
    assert result_df.isEmpty() and result_df.columns == [
        "lang",
        "rank",
        "phrase",
        "a",
        "l",
        "r",
        "n",
        "score",
    ]


def test_phrase_collocations_matches_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    assert_matches_sql(
        queries.phrase_collocations,
        queries.phrase_collocations(spark, data_dir),
        data_dir,
    )
