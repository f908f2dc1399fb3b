"""Quality filters with a statistical guarantee on the false rejection rate, implemented entirely in Spark SQL.

Two fixed base rules drop documents that are too short or too repetitive. Every other rule rejects a document if a
ratio, such as its fraction of symbols, exceeds a cutoff. Cutoffs are calibrated per stratum on labelled
documents, following Learn then Test (Angelopoulos et al., 2021):

1. A third of the labels is used to propose the cutoff that best separates bad from good documents for each rule.
   A stratum with no such bad examples falls back to the pooled cutoff, unless one of its good documents exceeds it.
2. Increasingly strict levels are interpolated between "reject nothing" and the proposed cutoffs.
3. On the held-out labels, each level gets an exact binomial test of the null hypothesis that its rules together
   exceed the allowed false rejection rate. The strictest level whose null hypothesis is rejected is used.

The levels are nested, so fixed-sequence testing needs no correction. A Bonferroni correction is applied across
strata, excluding those with too few held-out labels to pass any test (after Tarone, 1990).
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.columns import (
    WORD_PATTERN,
    let,
    pack_row,
    unpack_row,
    text_or_empty,
)
from tallyhouse.operators.skew import skew_aware_join
from tallyhouse.sources.scratch import materialize

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20

# Maps each calibrated rule to the (numerator, denominator) columns of its ratio.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "digits": ("n_digits", "word_chars"),
    "dup_lines": ("n_dup_lines", "n_lines"),
    "repeats": ("n_repeat_words", "n_words"),
}

_RATIO_BINS = 200
_N_LEVELS = 20
# A proposed cutoff must catch more than this many bad documents for each good one it rejects.
_FALSE_REJECTION_COST = 5
_TERMS_PER_BATCH = 4096


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add the metrics used by the rules and a ``base_failed`` flag. Null or empty text has no words and fails.

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_capitals``, ``n_digits``, ``n_lines`` (lines
    containing a word), ``n_dup_lines`` (duplicates of an earlier line) and ``n_repeat_words`` (words covered by a
    repeated 5-gram). Very long texts are processed in full: a single task holds their word arrays in memory and
    sorts their 5-grams.
    """
    text = F.col("text")

    def build_metrics(words: Column, lines: Column) -> Column:
        values = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_digits": F.regexp_count(text, F.lit("[0-9]")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.array(
            F.struct(
                *(value.cast("long").alias(name) for name, value in values.items())
            )
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    # Emit the metrics from a generator so that downstream filters do not recompute them.
    metrics = F.inline(
        let(
            all_words,
            lambda words: let(all_lines, lambda lines: build_metrics(words, lines)),
        )
    )
    rows = pack_row(docs, text=text_or_empty()).select("row", metrics)
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    rows = rows.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive
    )
    return unpack_row(rows, *rows.columns[1:])


def calibrate_cutoffs(
    metrics: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Return each stratum's certified ``cutoffs`` and test statistics: ``n_good``, ``n_rejected`` and ``p_value``.

    With probability ``confidence`` over the sampling of the labels, the cutoffs reject at most
    ``max_false_rejection`` of the good documents that pass the base rules, in all strata simultaneously. Strata
    with too few labels to certify this are omitted. Null is treated as its own stratum.

    Args:
        metrics: The output of ``compute_quality_metrics``. It is read more than once.
        labels: ``doc_id`` and ``quality``, 1 for good and 0 for bad. Null or conflicting labels are ignored,
            and duplicate labels or documents count once.
    """
    if not (0 < max_false_rejection < 1 and 0.5 < confidence < 1):
        raise ValueError(
            "max_false_rejection must lie between 0 and 1, and confidence between 0.5 and 1"
        )
    is_good = F.col("quality") == 1
    doc_labels = labels.groupBy("doc_id").agg(
        F.when(F.min(is_good) == F.max(is_good), F.min(is_good)).alias("good")
    )
    base_passed = metrics.filter(~F.col("base_failed")).select(
        "doc_id", _stratum_key(stratum), _rule_ratios()
    )
    examples = materialize(base_passed.join(doc_labels.dropna(), "doc_id").distinct())
    is_held_out = F.pmod(F.xxhash64("doc_id"), F.lit(3)) > 0

    proposals = materialize(_propose_cutoffs(examples.filter(~is_held_out)))
    holdout = skew_aware_join(
        examples.filter(is_held_out & F.col("good")), proposals, "stratum"
    )
    holdout_levels = holdout.withColumn(
        "level", F.explode(F.sequence(F.lit(1), F.lit(_N_LEVELS)))
    )
    cutoffs = F.struct(
        *(
            (1 - (1 - F.col(rule)) * F.col("level") / _N_LEVELS).alias(rule)
            for rule in RULES
        )
    )
    tests = (
        holdout_levels.withColumn("cutoffs", cutoffs)
        .groupBy("stratum", "level", "cutoffs")
        .agg(
            F.count("*").alias("n_good"),
            F.count_if(_first_failed_rule().isNotNull()).alias("n_rejected"),
        )
        # At or above the mean, the p-value is at least 0.5, so skip computing the CDF.
        .filter(F.col("n_rejected") < max_false_rejection * F.col("n_good"))
        .withColumn(
            "p_value",
            binomial_cdf(F.col("n_rejected"), F.col("n_good"), max_false_rejection),
        )
    )
    min_p_value = F.pow(F.lit(1 - max_false_rejection), "count")
    n_testable = (
        holdout.groupBy("stratum").count().filter(min_p_value <= 1 - confidence).count()
    )
    certified = tests.filter(F.col("p_value") <= (1 - confidence) / max(n_testable, 1))
    strictest = F.max_by(
        F.struct("cutoffs", "n_good", "n_rejected", "p_value"), "level"
    ).alias("chosen")
    return materialize(
        certified.groupBy("stratum").agg(strictest).select("stratum", "chosen.*")
    )


def apply_quality_rules(
    metrics: DataFrame, cutoffs: DataFrame, stratum: str = "lang"
) -> DataFrame:
    """Add ``kept``, ``failed_rule`` and ``certified`` to ``metrics``, using the output of ``calibrate_cutoffs``.

    A ratio equal to its cutoff passes. In a stratum that is not ``certified``, only the base rules apply.
    """
    rows = pack_row(
        metrics,
        stratum=_stratum_key(stratum),
        shares=_rule_ratios(),
        base_failed=F.col("base_failed"),
    )
    failed_rule = F.when(F.col("base_failed"), "base").otherwise(_first_failed_rule())
    result_cols = {
        "kept": failed_rule.isNull(),
        "failed_rule": failed_rule,
        "certified": F.col("cutoffs").isNotNull(),
    }
    evaluated = skew_aware_join(
        rows, cutoffs.select("stratum", "cutoffs"), "stratum", "left"
    ).withColumns(result_cols)
    return unpack_row(evaluated, *result_cols)


def filter_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    **calibration_kwargs: float
) -> DataFrame:
    """Calibrate the rules on ``docs`` and return passing rows. Metrics are computed once and text is not shuffled."""
    rows = pack_row(
        docs, doc_id=F.col("doc_id"), text=F.col("text"), stratum=F.col(stratum)
    )
    metrics = materialize(compute_quality_metrics(rows).drop("text"))
    return unpack_row(
        apply_quality_rules(
            metrics,
            calibrate_cutoffs(metrics, labels, "stratum", **calibration_kwargs),
            "stratum",
        ).filter("kept")
    )


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Compute the exact binomial CDF at ``successes``. Terms are summed in log space to avoid underflow."""

    def add_term(acc: Column, k: Column) -> Column:
        term = acc["term"] + F.log(
            (trials - k + 1) / k * (probability / (1 - probability))
        )
        total = F.greatest(acc["total"], term) + F.log1p(
            F.exp(-F.abs(acc["total"] - term))
        )
        return F.struct(term.alias("term"), total.alias("total"))

    def add_batch(acc: Column, start: Column) -> Column:
        return F.aggregate(
            F.sequence(start, F.least(start + _TERMS_PER_BATCH - 1, successes)),
            acc,
            add_term,
        )

    log_p0 = trials * math.log1p(-probability)
    batch_starts = F.sequence(F.lit(1), successes, F.lit(_TERMS_PER_BATCH))
    total = F.aggregate(
        batch_starts, F.struct(log_p0.alias("term"), log_p0.alias("total")), add_batch
    )["total"]
    return F.exp(F.when(successes > 0, total).otherwise(log_p0))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram. Only n-grams with matching hashes are compared as text."""

    def ngram_at(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(REPEAT_WINDOW)]

    def count_covered(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda pos, index: F.least(
                pos - F.get(starts, index - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    # Pack the hash (high bits) and start position (low bits) into a long, which sorts much faster than a struct.
    # Trailing n-grams are each truncated to a different length, so they never match another n-gram.
    hashed = F.transform(
        words, lambda _, pos: F.shiftleft(F.hash(*ngram_at(pos)).cast("long"), 32) + pos
    )
    candidates = F.transform(
        _find_duplicates(hashed, lambda packed: F.shiftright(packed, 32)),
        lambda packed: F.pmod(packed, 2**32),
    )
    ngrams = F.transform(
        candidates.cast("array<int>"),
        lambda pos: F.struct(
            F.concat_ws(" ", *ngram_at(pos)).alias("text"), pos.alias("start")
        ),
    )
    return let(
        F.sort_array(_find_duplicates(ngrams, lambda ngram: ngram["text"])["start"]),
        count_covered,
    )


def _find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return all items with a duplicate ``key``. The key must be the leading component of the items' sort order."""

    def filter_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            return (key(item) == key(F.get(sorted_items, index - 1))) | (
                key(item) == key(F.get(sorted_items, index + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return let(F.sort_array(items), filter_duplicates)


def _propose_cutoffs(examples: DataFrame) -> DataFrame:
    """Return each stratum's best cutoffs, one column per rule, falling back to the pooled cutoff and then to 1."""
    ratios = F.posexplode(F.array(*(F.col("shares")[rule] for rule in RULES))).alias(
        "rule", "share"
    )
    gain = F.sum(F.when(F.col("good"), -_FALSE_REJECTION_COST).otherwise(1)).alias(
        "gain"
    )
    histogram = materialize(
        examples.select("stratum", "good", ratios)
        .groupBy("stratum", "rule", F.ceil(F.col("share") * _RATIO_BINS).alias("step"))
        .agg(gain, F.bool_or("good").alias("has_good"))
    )
    # Safe to broadcast: at most one row per rule.
    pooled = F.broadcast(
        _find_best_cutoffs(
            histogram.groupBy("rule", "step").agg(F.sum("gain").alias("gain")), "rule"
        )
    )
    max_good_bins = (
        histogram.filter("has_good")
        .groupBy("stratum", "rule")
        .agg(F.max("step").alias("step"))
    )
    fallback = (
        max_good_bins.join(pooled, "rule")
        .filter(F.col("step") / _RATIO_BINS <= F.col("cutoff"))
        .drop("step")
    )
    per_stratum = _find_best_cutoffs(histogram, "stratum", "rule")
    candidates = per_stratum.withColumn("is_own", F.lit(True)).unionByName(
        fallback.withColumn("is_own", F.lit(False))
    )
    best = (
        F.max_by("cutoff", F.when(F.col("rule") == index, F.col("is_own")))
        for index in range(len(RULES))
    )
    return candidates.groupBy("stratum").agg(
        *(
            F.coalesce(cutoff, F.lit(1.0)).alias(rule)
            for rule, cutoff in zip(RULES, best)
        )
    )


def _find_best_cutoffs(histogram: DataFrame, *group_cols: str) -> DataFrame:
    """Return each group's highest-gain ``cutoff``, midway between occupied bins. Omit groups with no positive gain."""
    desc_window = Window.partitionBy(*group_cols).orderBy(F.desc("step"))
    cutoff = (F.col("step") - 1 + F.lead("step", default=0).over(desc_window)) / (
        2 * _RATIO_BINS
    )
    candidates = histogram.withColumns(
        {"gain": F.sum("gain").over(desc_window), "cutoff": cutoff}
    )
    eligible = candidates.filter((F.col("gain") > 0) & (F.col("step") > 0))
    return eligible.groupBy(*group_cols).agg(
        F.max(F.struct("gain", "cutoff"))["cutoff"].alias("cutoff")
    )


def _stratum_key(name: str) -> Column:
    """Wrap the stratum column in a struct to make a null-safe join key."""
    return F.struct(F.col(name).alias("value")).alias("stratum")


def _rule_ratios() -> Column:
    ratios = (
        (F.col(num) / F.greatest(denom, F.lit(1))).alias(rule)
        for rule, (num, denom) in RULES.items()
    )
    return F.struct(*ratios).alias("shares")


def _first_failed_rule() -> Column:
    return F.coalesce(
        *(
            F.when(F.col("shares")[rule] > F.col("cutoffs")[rule], rule)
            for rule in RULES
        )
    )
