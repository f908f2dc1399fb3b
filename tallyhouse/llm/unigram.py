"""A unigram language model with additive smoothing, used as the baseline for other language models.

A text is tokenized into ASCII-lowercased words plus one end token. A token seen ``c`` times in a training set of
``N`` tokens with vocabulary size ``V`` has probability ``(c + 0.5) / (N + 0.5 * (V + 1))``.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import map_batches, split_batches
from tallyhouse.llm.columns import text_bytes
from tallyhouse.llm.scoring import BatchScores, sum_log_probabilities
from tallyhouse.llm.staging import staged

# Words are never empty, so this cannot collide with one.
END_TOKEN = b""
# Limits on the broadcast cache: number of tokens, and bytes per token.
CACHED_TOKENS = 2**18
_MAX_CACHED_TOKEN_BYTES = 32


def count_tokens(docs: DataFrame) -> DataFrame:
    """Return each distinct token as a binary ``item``, with its count ``n`` across all rows."""

    def count_batch_tokens(batches):
        for batch in split_batches(batches, "text", 2**22):
            yield pa.record_batch(
                pc.value_counts(_tokenize(batch["text"])[1]).flatten(), ["item", "n"]
            )

    counts = map_batches(
        docs.select(text_bytes().alias("text")),
        count_batch_tokens,
        "item binary, n bigint",
    )
    return staged(counts.groupBy("item").agg(F.sum("n").alias("n")))


def score(
    docs: DataFrame, counts: DataFrame, cached_tokens: int = CACHED_TOKENS
) -> DataFrame:
    """Compute the log10 probability ``score`` of each distinct ``document``.

    The result also includes ``n_tokens``, ``n_known`` and ``train_tokens``. A null or empty text contains only the
    end token. ``cached_tokens`` limits the broadcast size and does not affect the result.
    """
    magnitude = F.floor(F.log2("n"))
    # Safe to collect: there are at most 63 log2 buckets.
    buckets = (
        counts.groupBy(magnitude.alias("magnitude"))
        .agg(F.count("*"), F.sum("n"))
        .collect()
    )
    vocab_size = sum(size for _, size, _ in buckets)
    n_tokens = sum(tokens for _, _, tokens in buckets)
    denominator = n_tokens + 0.5 * (vocab_size + 1)
    log_p = F.log10((F.col("n") + 0.5) / denominator).alias("log_p")

    top_buckets = [
        m
        for m, _, _ in buckets
        if sum(n for other, n, _ in buckets if other >= m) <= cached_tokens
    ]
    frequent = counts.filter(
        magnitude.isin(top_buckets) & (F.length("item") <= _MAX_CACHED_TOKEN_BYTES)
    )
    cache = docs.sparkSession.sparkContext.broadcast(
        frequent.select("item", log_p).toArrow()
    )

    def create_scorer():
        cached_vocab = cache.value["item"].combine_chunks()
        log_probs = np.append(cache.value["log_p"].to_numpy(), 0)

        def score_batch(texts: pa.Array) -> Iterator[BatchScores]:
            row_indices, tokens = _tokenize(texts)
            cache_idx = pc.index_in(tokens, cached_vocab).fill_null(-1).to_numpy()
            yield BatchScores(
                row_indices,
                log_probs[cache_idx],
                cache_idx < 0,
                tokens.filter(cache_idx < 0),
            )

        return score_batch

    sums = sum_log_probabilities(
        docs, create_scorer, "binary", lambda _: counts.select("item", log_p)
    )
    oov_log_p = (F.col("n_items") - F.col("n_known")) * math.log10(0.5 / denominator)
    return sums.select(
        "document",
        F.col("n_items").alias("n_tokens"),
        "n_known",
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        (F.col("log_p") + oov_log_p).alias("score"),
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return the source row index and the bytes of every token."""
    split = pc.ascii_split_whitespace(
        pc.ascii_lower(texts.cast(pa.string(), safe=False))
    )
    words = split.flatten().cast(pa.binary())
    is_word = pc.binary_length(words).to_numpy() > 0
    row_indices = np.append(
        split.value_parent_indices().to_numpy()[is_word], np.arange(len(texts))
    )
    return row_indices, pa.concat_arrays(
        [words.filter(is_word), pa.repeat(END_TOKEN, len(texts))]
    )
