"""Mix sources to target weights by Poisson resampling, implemented entirely in Spark SQL.

A source's sampling *rate* is how often each of its documents must appear, on average, for the source to reach its
target share of the mix. Each document's hash is mapped to a Poisson count with that mean by inverse CDF sampling,
and the document is repeated that many times. Documents are sampled independently, so a large source needs no
special handling, and the same input and seed always give the same rows in the same order.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.columns import pack_row, unpack_row, text_or_empty
from tallyhouse.operators.sizes import get_shuffle_partitions
from tallyhouse.operators.skew import skew_aware_join
from tallyhouse.sources.scratch import materialize

# Approximate limit on the copies of a document that one task generates; larger counts are repartitioned first.
_COPIES_PER_TASK = 32


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Return the ``size``, ``target_weight`` and ``rate`` of each ``source``. Null is treated as a regular source.

    Sizes and shares are measured in bytes of text, plus one end-of-document byte per document.

    Args:
        weights: Relative target weights. Unlisted sources get zero weight, and the share of a source with no
            documents goes to the others. Defaults to each source's size to the power 1 / ``temperature``.
        epochs: The expected size of the mix as a multiple of the size of ``docs``.
    """
    if temperature <= 0 or not all(
        0 <= value < math.inf for value in (epochs, *(weights or {}).values())
    ):
        raise ValueError(
            "temperature must be positive, and epochs and weights finite and not negative"
        )
    weight = F.pow("size", 1 / temperature)
    if weights is not None:
        cases = (
            F.when(F.col("source").eqNullSafe(name), float(value))
            for name, value in weights.items()
        )
        weight = F.coalesce(*cases, F.lit(0.0))
    sizes = docs.groupBy("source").agg(
        F.sum(F.octet_length(text_or_empty()) + 1).alias("size")
    )
    sizes = materialize(sizes.withColumn("weight", weight))
    total_size, total_weight = sizes.agg(F.sum("size"), F.sum("weight")).first()
    target_weight = F.col("weight") / (total_weight or 1.0)
    rate = target_weight * (epochs * (total_size or 0)) / F.col("size")
    return sizes.select(
        "source", "size", target_weight.alias("target_weight"), rate.alias("rate")
    )


def resample_documents(
    docs: DataFrame, rates: DataFrame, seed: int = 0, annotate: bool = True
) -> DataFrame:
    """Repeat each row a Poisson number of times, at the ``rate`` of its ``source``, and randomly order all copies.

    Sources without a rate are dropped. Sampling depends on ``seed``, ``doc_id`` and the text, the last two of which
    may be null; duplicate rows each get the same count. With ``annotate``, rows also get their ``rate``, a zero-based
    ``copy`` index, and the ``shuffle_key`` by which the result is sorted. A very long text is never split: it is
    shuffled whole, once per copy.
    """
    rows = pack_row(
        docs,
        origin=_source_key(),
        draw=F.xxhash64(F.lit(seed), "doc_id", text_or_empty()),
    )
    uniform = F.shiftrightunsigned("draw", 11) / 2.0**53
    n_copies = F.col("lowest") + F.size(
        F.filter("cdf", lambda cum_prob: cum_prob <= uniform)
    )
    counted = skew_aware_join(rows, materialize(_build_poisson_cdfs(rates)), "origin")
    counted = counted.select("row", "draw", "rate", n_copies.alias("n"))

    chunk_starts = F.when(
        F.col("n") > 0, F.sequence(F.lit(0), F.col("n") - 1, F.lit(_COPIES_PER_TASK))
    )
    chunks = counted.withColumn("first", F.explode(chunk_starts))
    n_partitions = get_shuffle_partitions(docs)
    if not rates.filter(F.col("rate") > _COPIES_PER_TASK).isEmpty():
        chunks = chunks.repartition(n_partitions, "draw", "first")
    copy_indices = F.sequence(
        "first", F.least(F.col("first") + _COPIES_PER_TASK, "n") - 1
    )
    copies = chunks.select("row", "draw", "rate", F.explode(copy_indices).alias("copy"))
    keyed = copies.withColumn(
        "shuffle_key", F.shiftrightunsigned(F.xxhash64("draw", "copy"), 2)
    ).drop("draw")

    # The keys are uniform, so equal-width ranges give balanced partitions without the sampling pass of ``orderBy``.
    partition_id = F.expr(f"int(shuffle_key div {2**62 // n_partitions + 1})")
    shuffled = keyed.repartitionById(n_partitions, partition_id).sortWithinPartitions(
        "shuffle_key"
    )
    return (
        unpack_row(shuffled, "rate", "copy", "shuffle_key")
        if annotate
        else unpack_row(shuffled)
    )


def _build_poisson_cdfs(rates: DataFrame) -> DataFrame:
    """Build each source's Poisson ``cdf``, starting at its ``lowest`` count.

    The truncated tails have a total probability far below the 2^-53 resolution of a draw. Probability masses are
    computed relative to that of the lowest count, so large rates remain numerically stable.
    """
    rate, count = F.col("rate"), F.col("count")
    half_width = 10 * F.sqrt(rate) + 20
    counts = F.sequence(
        F.greatest(F.floor(rate - half_width), F.lit(0)), F.ceil(rate + half_width)
    )
    terms = rates.filter(rate > 0).select(
        _source_key(), rate, F.posexplode(counts).alias("step", "count")
    )
    by_source = Window.partitionBy("origin")
    cumulative = by_source.orderBy("count")
    masses = terms.withColumn(
        "mass",
        F.exp(F.sum(F.when(F.col("step") > 0, F.log(rate / count))).over(cumulative)),
    )
    masses = masses.fillna(1.0, "mass")
    cum_probs = masses.withColumn(
        "level", F.sum("mass").over(cumulative) / F.sum("mass").over(by_source)
    )
    cdf = F.sort_array(F.collect_list("level")).alias("cdf")
    return cum_probs.groupBy("origin", "rate").agg(F.min("count").alias("lowest"), cdf)


def _source_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return F.struct("source").alias("origin")
