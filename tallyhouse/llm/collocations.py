"""Top-k collocation mining per language, using best-first branch and bound over a prefix tree.

A phrase that occurs ``a`` times, split into parts that occur ``l`` and ``r`` times, has the Dice score
``2a / (l + r)``. Its score is the minimum over all splits. Splitting after the first word gives an *upper bound* of
``2a / (a + count of its first word)`` for the phrase and for every longer phrase that starts with it.

The search starts from the frequent words. Each pass over the corpus *expands* a frontier of the phrases with the
highest bounds by counting their one-word extensions. This grows the tree and shows whether a longer phrase absorbs
(subsumes) them. A language's score *threshold* (the ``bar`` column) is its k-th best unabsorbed score so far. The
search ends when every unexpanded phrase has a bound strictly below its threshold. By then every phrase that could
be in the result has been evaluated, and the rest of the tree is pruned without being counted.
"""

import logging
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.columns import text_or_empty
from tallyhouse.llm.phrases import (
    BLOOM_FILTER_BITS,
    count_extensions,
    count_words,
    phrase_prefix,
    build_bloom_filter,
    phrase_suffix,
)
from tallyhouse.operators.grouping import union_by_name
from tallyhouse.operators.ranking import top_k_per_group
from tallyhouse.operators.sizes import get_shuffle_partitions
from tallyhouse.operators.skew import skew_aware_join
from tallyhouse.sources.scratch import materialize

log = logging.getLogger(__name__)

# Scores are stored as integer millionths, rounded down.
MAX_SCORE = 10**6
UNKNOWN_LANGUAGE = "und"

_PHRASE_KEY = ["lang", "phrase"]
# Products of counts can overflow 64 bits.
_WIDE_DECIMAL = "decimal(20,0)"


def mine_collocations(
    docs: DataFrame,
    k: int = 2000,
    min_count: int = 30,
    max_words: int = 4,
    absorbed_percent: int = 80,
    bloom_filter_bits: int = BLOOM_FILTER_BITS,
) -> DataFrame:
    """Return the top ``k`` phrases per ``lang``: ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    Candidates have two to ``max_words`` words (as defined in ``phrases``) and at least ``min_count`` occurrences,
    including overlaps. A candidate is dropped if a longer one containing it has at least ``absorbed_percent`` percent
    of its count. The first split wins when splits tie. Phrases with equal scores rank by count, then by byte order.
    ``n`` is the language's total word count.

    Null ``lang`` becomes ``und``, null text is treated as empty, and rows are not deduplicated. Other columns are not
    read. Texts are never truncated; a task needs memory of a few dozen times the size of the longest text chunk.
    """
    if min(k, min_count, max_words - 1) < 1:
        raise ValueError("k and min_count must be positive, and max_words at least 2")
    texts = docs.select(
        F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"),
        text_or_empty().alias("text"),
    )
    word_counts = count_words(texts, min_count)

    # Single words have the maximum bound, so all start in the frontier. ``is_absorbed`` is null until expansion.
    tree = frontier = word_counts.filter("size = 1").withColumn(
        "is_absorbed", F.lit(None).cast("boolean")
    )
    frequent_filter = frontier_filter = build_bloom_filter(frontier, bloom_filter_bits)
    sizes = [1]
    for iteration in count(1):
        extensions = count_extensions(
            texts, frontier_filter, sizes, frequent_filter, min_count
        )
        children = _score_children(
            _get_child_phrases(frontier, extensions), tree, max(sizes) + 1
        )
        tree = materialize(
            union_by_name(
                _mark_absorbed(tree, frontier, extensions, absorbed_percent), children
            )
        )
        # Absorption lowers the thresholds. Doubling ``reach`` keeps the number of passes low however far they drop.
        thresholds = materialize(
            _compute_score_thresholds(tree, k, reach=k * 2**iteration)
        )
        frontier = materialize(
            _select_frontier(tree.filter(F.col("size") < max_words), thresholds)
        )
        needs_expansion, sizes, n_phrases = frontier.agg(
            F.bool_or("is_needed"), F.collect_set("size"), F.count("*")
        ).first()
        if not needs_expansion:
            break
        log.info("expanding %d phrases", n_phrases)
        frequent_filter = (
            build_bloom_filter(tree, bloom_filter_bits)
            if iteration == 1
            else frequent_filter
        )
        frontier_filter = build_bloom_filter(frontier, bloom_filter_bits)

    top_phrases = _best(
        skew_aware_join(_filter_unabsorbed(tree), thresholds, "lang").filter(
            "score >= bar"
        ),
        k,
    )
    totals = word_counts.filter("size = 0").select("lang", F.col("a").alias("n"))
    return top_phrases.join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )


def dice_score(phrase_count: Column, left_count: Column, right_count: Column) -> Column:
    """Compute the Dice score of one split in integer millionths, using exact arithmetic for any counts."""
    return F.call_function(
        "div",
        phrase_count.cast(_WIDE_DECIMAL) * (2 * MAX_SCORE),
        left_count.cast(_WIDE_DECIMAL) + right_count,
    )


def _get_child_phrases(frontier: DataFrame, extensions: DataFrame) -> DataFrame:
    """Return the extensions whose parent prefix is in the frontier, so each phrase is added to the tree only once."""
    parents = frontier.select("lang", F.col("phrase").alias("parent"))
    return skew_aware_join(
        extensions.withColumn("parent", phrase_prefix(F.col("size") - 1)),
        parents,
        ["lang", "parent"],
        "left_semi",
    )


def _score_children(children: DataFrame, tree: DataFrame, max_size: int) -> DataFrame:
    """Add the lowest-scoring split and upper ``bound``. Both parts of every split are in ``tree`` or ``children``."""
    splits = range(1, max_size)
    size = F.col("size")
    phrase_count = F.col("a")
    part_exprs = {
        f"left_{split}": F.when(size > split, phrase_prefix(F.lit(split)))
        for split in splits
    }
    part_exprs |= {
        f"right_{split}": F.when(size > split, phrase_suffix(size - split))
        for split in splits
    }
    children = materialize(children.select(*_PHRASE_KEY, "size", "a"))
    parts = children.select(
        "*", F.posexplode(F.array(*part_exprs.values())).alias("side", "part")
    ).dropna(subset="part")
    counts = union_by_name(tree, children).selectExpr(
        "lang", "phrase AS part", "a AS found"
    )
    count_exprs = (
        F.max(F.when(F.col("side") == index, F.col("found"))).alias(name)
        for index, name in enumerate(part_exprs)
    )
    child_stats = (
        skew_aware_join(parts, counts, ["lang", "part"])
        .groupBy(children.columns)
        .agg(*count_exprs)
    )

    def score_split(split: int) -> Column:
        left = F.col(f"left_{split}")
        right = F.col(f"right_{split}")
        fields = (
            dice_score(phrase_count, left, right).alias("score"),
            F.lit(split).alias("cut"),
            left.alias("l"),
            right.alias("r"),
        )
        return F.when(size > split, F.struct(*fields))

    min_split = F.array_min(F.array(*map(score_split, splits)))
    upper_bound = dice_score(phrase_count, F.col("left_1"), phrase_count)
    child_stats = child_stats.withColumns({"weakest": min_split, "bound": upper_bound})
    return child_stats.select(
        *children.columns, "weakest.score", "weakest.l", "weakest.r", "bound"
    )


def _mark_absorbed(
    tree: DataFrame, frontier: DataFrame, extensions: DataFrame, absorbed_percent: int
) -> DataFrame:
    """Set ``is_absorbed`` for the frontier. If any longer phrase absorbs a phrase, a one-word extension does too."""
    subphrase = F.explode(
        F.array(phrase_prefix(F.col("size") - 1), phrase_suffix(F.col("size") - 1))
    ).alias("phrase")
    max_extension_counts = (
        extensions.select("lang", subphrase, "a")
        .groupBy(_PHRASE_KEY)
        .agg(F.max("a").alias("longer"))
    )
    is_absorbed = (
        F.zeroifnull("longer").cast(_WIDE_DECIMAL) * 100
        >= F.col("a").cast(_WIDE_DECIMAL) * absorbed_percent
    )
    absorbed_flags = frontier.join(max_extension_counts, _PHRASE_KEY, "left").select(
        *_PHRASE_KEY, is_absorbed.alias("verdict")
    )
    flagged_tree = tree.join(absorbed_flags, _PHRASE_KEY, "left")
    return flagged_tree.withColumn(
        "is_absorbed", F.coalesce("is_absorbed", "verdict")
    ).drop("verdict")


def _filter_unabsorbed(tree: DataFrame) -> DataFrame:
    return tree.filter("size > 1 AND NOT is_absorbed <=> true")


def _compute_score_thresholds(tree: DataFrame, k: int, reach: int) -> DataFrame:
    """Return each language's unabsorbed scores at ranks ``k`` (``bar``) and ``reach`` (``low_bar``); 0 if absent."""
    is_unabsorbed = ~F.col("is_absorbed").eqNullSafe(True)
    # Grouping by score limits each language's window partition to one row per distinct score.
    rank = F.sum(F.count_if(is_unabsorbed)).over(
        Window.partitionBy("lang").orderBy(F.desc("score"))
    )
    ranks = tree.filter("size > 1").groupBy("lang", "score").agg(rank.alias("rank"))
    thresholds = {
        name: F.max(F.when(F.col("rank") >= n, F.col("score")))
        for name, n in (("bar", k), ("low_bar", reach))
    }
    return ranks.groupBy("lang").agg(
        *(F.zeroifnull(threshold).alias(name) for name, threshold in thresholds.items())
    )


def _select_frontier(tree: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Select unexpanded phrases with ``bound >= low_bar``, setting ``is_needed`` where ``bound >= bar``.

    Their suffixes are included because scoring a child's splits requires the counts of the suffixes' children.
    """
    unexpanded = tree.filter("is_absorbed IS NULL")
    candidates = skew_aware_join(unexpanded, thresholds, "lang").filter(
        "bound >= low_bar"
    )
    suffix = F.explode(
        F.transform(F.sequence(F.lit(2), "size"), lambda size: phrase_suffix(size))
    ).alias("phrase")
    frontier_keys = candidates.select(
        "lang", suffix, F.expr("bound >= bar AS is_needed")
    )
    frontier_keys = frontier_keys.groupBy(_PHRASE_KEY).agg(
        F.bool_or("is_needed").alias("is_needed")
    )
    return unexpanded.select(*_PHRASE_KEY, "size", "a").join(frontier_keys, _PHRASE_KEY)


def _best(candidates: DataFrame, k: int) -> DataFrame:
    """Select the top ``k`` per language, salting first because any number of phrases may tie at the threshold."""
    order = [F.desc("score"), F.desc("a"), "phrase"]
    salted = candidates.withColumn(
        "heat", F.pmod(F.xxhash64("phrase"), F.lit(get_shuffle_partitions(candidates)))
    )
    partial_top_k = top_k_per_group(salted, ["lang", "heat"], order, k)
    return top_k_per_group(partial_top_k, ["lang"], order, k).withColumn(
        "rank", F.col("place").cast("bigint")
    )
