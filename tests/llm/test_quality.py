import random
from collections import Counter
from fractions import Fraction
from math import comb

import pytest
import xxhash
from pyspark.sql import functions as F

from tallyhouse.llm import quality, queries
from tallyhouse.llm.tables import DOCUMENTS, LABELS, read
from tests.llm.corpus import TEXTS_DDL, random_text, utf8, with_conflicting_columns
from tests.support import to_multiset, make_dataframe, get_executed_plan, write_tables

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force(doc_id, text):
    words = [word.decode() for word in utf8(text).split()]
    lines = [line for line in utf8(text).split(b"\n") if line.split()]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def exact_cdf(successes, trials, probability):
    terms = (
        comb(trials, k) * probability**k * (1 - probability) ** (trials - k)
        for k in range(successes + 1)
    )
    return float(sum(terms))


def make_symbol_metrics(spark, rows):
    """Build metrics and labels for 1,000-character documents that differ only in stratum and symbol count."""
    df = make_dataframe(
        spark, "doc_id bigint, lang string, n_symbols bigint, quality int", rows
    )
    zero_counts = {
        name: F.lit(0) for name, _ in quality.RULES.values() if name != "n_symbols"
    }
    denominators = {name: F.lit(1000) for _, name in quality.RULES.values()}
    return df.withColumns(
        zero_counts | denominators | {"base_failed": F.lit(False)}
    ), df.select("doc_id", "quality")


def test_metrics_match_brute_force(spark, texts):
    rng = random.Random(0)
    rows = texts + [
        (1, " ".join(rng.choices("ab#", [4, 4, 1], k=n))) for n in range(60)
    ]
    rows.append((2, "a b c d e " * 2 + " ".join(map(str, range(40)))))
    metrics = quality.compute_quality_metrics(make_dataframe(spark, TEXTS_DDL, rows))
    assert to_multiset(metrics, *BASE_COLUMNS) == to_multiset(
        [brute_force(*row) for row in rows]
    )


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 1), (0, 90), (1, 2), (3, 200), (40, 1000), (7, 7)]
    cdf = quality.binomial_cdf(F.col("k"), F.col("n"), 0.05)
    actual = {
        (k, n): p
        for k, n, p in make_dataframe(spark, "k bigint, n bigint", cases)
        .select("*", cdf)
        .collect()
    }
    assert actual == pytest.approx(
        {case: exact_cdf(*case, Fraction(1, 20)) for case in cases}, rel=1e-9
    )
    cdf_at_median = quality.binomial_cdf(F.lit(10_000), F.lit(20_001), 0.5)
    assert spark.range(1).select(cdf_at_median).first()[0] == pytest.approx(
        0.5, rel=1e-6
    )


def test_cutoffs_are_calibrated_per_stratum(spark, as_if_large):
    strata = (
        [("prose", 0, 1)] * 300
        + [("prose", 200, 0)] * 60
        + [(None, 300, 1)] * 300
        + [(None, 700, 0)] * 60
    )
    strata += (
        [("rare", 0, 1)] * 20 + [("rare", 900, 0)] * 20 + [("unlabelled", 900, None)]
    )
    metrics, labels = make_symbol_metrics(
        spark, [(doc_id, *row) for doc_id, row in enumerate(strata)]
    )
    result = quality.apply_quality_rules(
        metrics, quality.calibrate_cutoffs(metrics, labels.union(labels))
    )
    assert set(
        to_multiset(result, "lang", "n_symbols", "failed_rule", "certified")
    ) == {
        ("prose", 0, None, True),
        ("prose", 200, "symbols", True),
        (None, 300, None, True),
        (None, 700, "symbols", True),
        ("rare", 0, None, False),
        ("rare", 900, None, False),
        ("unlabelled", 900, None, False),
    }


def test_stratum_without_negative_labels_uses_compatible_fallback_cutoff(spark):
    strata = (
        [("prose", 0, 1)] * 300
        + [("prose", 200, 0)] * 3000
        + [("verse", 10, 1)] * 300
        + [("verse", 200, None)]
    )
    strata += [("code", 600, 1)] * 300 + [("code", 200, None)]
    metrics, labels = make_symbol_metrics(
        spark, [(doc_id, *row) for doc_id, row in enumerate(strata)]
    )
    rejected_df = quality.apply_quality_rules(
        metrics, quality.calibrate_cutoffs(metrics, labels)
    ).filter("NOT kept")
    assert set(to_multiset(rejected_df, "lang", "n_symbols")) == {
        ("prose", 200),
        ("verse", 200),
    }


def test_undersized_strata_are_excluded_from_multiple_testing_correction(spark):
    strata = [("prose", 0, 1)] * 120 + [("prose", 200, 0)] * 20
    strata += [(f"rare{i}", *row) for i in range(50) for row in [(0, 1), (200, 0)] * 8]
    metrics, labels = make_symbol_metrics(
        spark, [(doc_id, *row) for doc_id, row in enumerate(strata)]
    )
    (certified,) = quality.calibrate_cutoffs(metrics, labels).collect()
    assert certified.stratum.value == "prose" and 0.05 / 51 < certified.p_value <= 0.05


def test_false_rejection_bound_holds_when_proposed_cutoff_is_too_strict(spark):
    # Good documents are uniform up to 500 symbols. Class imbalance favours a cutoff that rejects 20% of them.
    rng = random.Random(1)
    rows = [(lang, rng.randrange(500), 1) for lang in "abc" for _ in range(900)]
    rows += [(lang, rng.randrange(400, 500), 0) for lang in "abc" for _ in range(3000)]
    metrics, labels = make_symbol_metrics(
        spark, [(doc_id, *row) for doc_id, row in enumerate(rows)]
    )
    certified = quality.calibrate_cutoffs(
        metrics, labels, max_false_rejection=0.15
    ).collect()
    assert len(certified) == 3
    for row in certified:
        assert 0 < 1 - row.cutoffs.symbols / 0.5 <= 0.15
        assert row.p_value == pytest.approx(
            exact_cdf(row.n_rejected, row.n_good, Fraction(15, 100))
        )
        assert row.p_value <= 0.05 / 3


def test_quality_verdicts_match_brute_force_cutoff_search(spark, tmp_path):
    # Each text has 200 characters in words, so one symbol is one cutoff increment. No other rule is triggered.
    rng = random.Random(5)
    rows = [(lang, rng.randrange(100), 1) for lang in ("en", "es") for _ in range(600)]
    rows += [
        (lang, rng.randrange(low, 110), 0)
        for lang, low in (("en", 85), ("es", 97))
        for _ in range(1500)
    ]

    def make_text(n_symbols):
        return " ".join(
            [
                *(letter * 4 for letter in "abcdefghijklmnopqrst"),
                ("#" * n_symbols).ljust(120, "z"),
            ]
        )

    def find_symbol_cutoff(lang):
        splits = [[], []]
        for doc_id, (row_lang, *row) in enumerate(rows):
            signed_hash = (
                xxhash.xxh64_intdigest(doc_id.to_bytes(8, "little"), 42) + 2**63
            ) % 2**64 - 2**63
            splits[signed_hash % 3 > 0] += [row] * (row_lang == lang)
        train_values = sorted({n for n, _ in splits[0]})
        holdout_good = [n for n, is_good in splits[1] if is_good]
        _, proposed_cutoff = max(
            (
                sum(1 - 6 * is_good for n, is_good in splits[0] if n >= high),
                Fraction(low + high - 1, 2),
            )
            for low, high in zip(train_values, train_values[1:])
        )
        candidates = (
            200 - (200 - proposed_cutoff) * level / 20 for level in range(1, 21)
        )
        return min(
            cutoff
            for cutoff in candidates
            if exact_cdf(sum(n > cutoff for n in holdout_good), len(holdout_good), 0.05)
            <= 0.05 / 2
        )

    cutoffs = {lang: find_symbol_cutoff(lang) for lang in ("en", "es")}
    documents = [
        {"doc_id": doc_id, "lang": lang, "text": make_text(n)}
        for doc_id, (lang, n, _) in enumerate(rows)
    ]
    data_dir = write_tables(
        tmp_path,
        {
            DOCUMENTS: documents,
            LABELS: [(doc_id, row[2]) for doc_id, row in enumerate(rows)],
        },
    )
    expected = [
        (*brute_force(doc_id, make_text(n)), n <= cutoffs[lang])
        for doc_id, (lang, n, _) in enumerate(rows)
    ]
    assert to_multiset(
        queries.quality_verdicts(spark, data_dir), *BASE_COLUMNS, "kept"
    ) == to_multiset(expected)
    assert 90 < min(cutoffs.values()) < max(cutoffs.values()) < 109


def test_filter_preserves_columns_and_duplicate_rows_without_usable_labels(spark):
    good_text = random_text(random.Random(3), 50)
    rows = [
        (1, good_text, "en"),
        (1, good_text, "en"),
        (None, good_text, None),
        (2, None, "en"),
        (3, "too short", "en"),
    ]
    docs = with_conflicting_columns(
        spark, rows, f"{TEXTS_DDL}, lang string"
    ).withColumn("kept", F.lit("mine"))
    filtered_df = quality.filter_by_quality(
        docs, make_dataframe(spark, LABELS, [(1, 0), (1, 1), (None, 1), (3, None)])
    )
    assert filtered_df.columns == docs.columns
    assert to_multiset(filtered_df) == to_multiset(
        docs.filter(F.col("text") == good_text)
    )


def test_quality_verdicts_agree_with_held_out_labels(spark, data_root, tmp_path):
    labels = read(spark, str(data_root / "sf0.1"), LABELS)
    labels.filter("doc_id % 4 > 0").write.parquet(str(tmp_path / "labels.parquet"))
    read(spark, str(data_root / "sf0.1"), DOCUMENTS).repartition(8).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    verdicts = queries.quality_verdicts(spark, str(tmp_path))
    confusion_matrix = to_multiset(
        verdicts.join(labels.filter("doc_id % 4 = 0"), "doc_id").filter(
            "NOT base_failed"
        ),
        "quality",
        "kept",
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
    assert "Python" not in get_executed_plan(
        verdicts
    ) and "Arrow" not in get_executed_plan(verdicts)
