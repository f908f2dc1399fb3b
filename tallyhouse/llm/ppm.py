"""Text scoring with prediction by partial matching (PPM; Cleary and Witten, 1984), pretrained on a whole corpus.

A text is encoded as its UTF-8 bytes, with A to Z lowercased, plus an end symbol. Each symbol is predicted from the
longest *context* of preceding bytes seen in training. If the symbol never followed that context, the model
*escapes* to the next shorter one, and finally to a uniform distribution. The escape count is the number of distinct
symbols in the context (method C; Moffat, 1990). After an escape, that context's symbols are *excluded* from the
shorter contexts, since they have already been ruled out.

The context trie is stored as two tables and may be of any size. A *gram* is an n-gram (a context and its next
symbol) packed into one integer with the newest symbol in the low bits, so masking off the oldest symbol gives
the parent context.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.batches import map_batches, split_batches
from tallyhouse.llm.columns import text_bytes
from tallyhouse.llm.scoring import BatchScores, sum_log_probabilities
from tallyhouse.llm.staging import staged
from tallyhouse.operators.skew import skew_aware_join

# A byte is encoded as its value plus 1. START pads the context before a text and is never predicted.
END, START = 257, 258
N_SYMBOLS = 257
SYMBOL_BITS = 9
MAX_ORDER = 6
# Number of slots (a prime) in the broadcast cache of frequent n-grams. Each slot takes 16 bytes.
CACHE_SLOTS = 2_097_143

_COUNT_BATCH_SIZE = 2**21
_SCORE_BATCH_SIZE = 2**16


@dataclass(frozen=True)
class ContextTrie:
    """A trained model. Both tables can be written out and used on other documents.

    Attributes:
        order: The number of symbols in the longest contexts.
        edges: Each ``gram`` seen, at every ``order``, with its count ``n`` and the ``log_p`` of its symbol.
        nodes: Each ``context`` with the ``log_escape`` to add to the ``log_p`` that its parent gives a symbol.
    """

    order: int
    edges: DataFrame
    nodes: DataFrame


def train(docs: DataFrame, order: int = 4) -> ContextTrie:
    """Train a PPM model by counting each symbol in all its contexts. Empty input gives a uniform model."""
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 0 to {MAX_ORDER}")

    def count_ngrams(batches):
        for batch in split_batches(batches, "text"):
            for _, ngrams in _iter_ngrams(batch["text"], order, _COUNT_BATCH_SIZE):
                yield pa.record_batch(
                    list(np.unique(ngrams, return_counts=True)), ["gram", "n"]
                )

    partial_counts = map_batches(
        docs.select(text_bytes().alias("text")), count_ngrams, "gram bigint, n bigint"
    )
    full_order_counts = partial_counts.groupBy("gram").agg(F.sum("n").alias("n"))
    by_ngram = _explode_orders(full_order_counts, order).groupBy(
        "order", _truncate_ngram("order").alias("gram")
    )
    context_window = Window.partitionBy("context")
    edges = (
        by_ngram.agg(F.sum("n").alias("n"))
        .withColumn("context", F.shiftright("gram", SYMBOL_BITS))
        .withColumn("total", F.sum(F.col("n") + 1).over(context_window))
    )
    edges = staged(edges.withColumn("log_p", F.log10(F.col("n") / F.col("total"))))

    parents = edges.select(
        F.col("gram").alias("parent"),
        F.col("n").alias("excluded"),
        F.col("total").alias("whole"),
    )
    joined = edges.withColumn("parent", _truncate_ngram("order - 1")).join(
        parents, "parent", "left"
    )
    joined = joined.fillna({"excluded": 1, "whole": N_SYMBOLS})
    # A parent contains every symbol of its child, so exclusion scales its remaining probabilities by the same factor.
    escape_prob = F.count("*") / F.max("total")
    exclusion_factor = F.try_divide(F.max("whole"), F.max("whole") - F.sum("excluded"))
    nodes = joined.groupBy("context").agg(
        F.log10(escape_prob * exclusion_factor).alias("log_escape")
    )
    return ContextTrie(
        order, edges.select("order", "gram", "n", "log_p"), staged(nodes)
    )


def score(
    docs: DataFrame, trie: ContextTrie, cache_slots: int = CACHE_SLOTS
) -> DataFrame:
    """Return the log10 probability (``score``) and code length (``bits_per_byte``) of each distinct ``document``.

    The end symbol counts as a byte, so empty text also gets a score. Each slot of a broadcast cache holds the most
    frequent n-gram that hashes to it. Cache misses are joined against the trie, so ``cache_slots`` does not affect
    the result. Very long texts are scored in full, in bounded batches of n-grams.
    """
    order = trie.order
    by_slot = trie.edges.filter(F.col("order") == order).groupBy(
        F.col("gram") % cache_slots
    )
    frequent = by_slot.agg(F.max(F.struct("n", "gram", "log_p")).alias("top")).select(
        "top.gram", "top.log_p"
    )
    cache = docs.sparkSession.sparkContext.broadcast(frequent.toArrow())

    def make_scorer():
        cache_keys = np.zeros(cache_slots, np.int64)
        log_ps = np.zeros(cache_slots)
        ngrams = cache.value["gram"].to_numpy()
        cache_keys[ngrams % cache_slots], log_ps[ngrams % cache_slots] = (
            ngrams,
            cache.value["log_p"].to_numpy(),
        )

        def score_batch(texts: pa.Array) -> Iterator[BatchScores]:
            for rows, ngrams in _iter_ngrams(texts, order, _SCORE_BATCH_SIZE):
                slot = ngrams - ngrams // cache_slots * cache_slots
                is_rare = cache_keys[slot] != ngrams
                yield BatchScores(
                    rows, log_ps[slot], is_rare, pa.array(ngrams[is_rare])
                )

        return score_batch

    sums = sum_log_probabilities(
        docs,
        make_scorer,
        "bigint",
        lambda ngrams: compute_log_probabilities(ngrams, trie),
    )
    bits = -F.col("log_p") / math.log10(2) / F.col("n_items")
    return sums.select(
        "document", F.col("log_p").alias("score"), bits.alias("bits_per_byte")
    )


def compute_log_probabilities(ngrams: DataFrame, trie: ContextTrie) -> DataFrame:
    """Compute the ``log_p`` of each distinct ``item``, a full-order n-gram, from its context's path in the trie."""
    path = _explode_orders(
        staged(ngrams.select("item").distinct()).withColumn("gram", F.col("item")),
        trie.order,
    )
    path = path.withColumn("gram", _truncate_ngram("order")).withColumn(
        "context", F.shiftright("gram", SYMBOL_BITS)
    )
    steps = skew_aware_join(path, trie.nodes, "context", "left")
    steps = skew_aware_join(
        steps, trie.edges.select("gram", "log_p"), "gram", "left", like=path
    )
    log_p = F.aggregate(
        F.sort_array(F.collect_list(F.struct("order", "log_p", "log_escape"))),
        F.lit(-math.log10(N_SYMBOLS)),
        lambda parent_log_p, step: F.coalesce(
            step["log_p"], step["log_escape"] + parent_log_p, parent_log_p
        ),
    )
    return staged(steps.groupBy("item").agg(log_p.alias("log_p")))


def _explode_orders(ngrams: DataFrame, order: int) -> DataFrame:
    return ngrams.withColumn("order", F.explode(F.sequence(F.lit(0), F.lit(order))))


def _truncate_ngram(order: str) -> Column:
    return F.expr(f"gram & ~shiftleft(-1L, {SYMBOL_BITS} * ({order} + 1))")


def _iter_ngrams(
    texts: pa.Array, order: int, batch_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row index and packed n-gram of every symbol in ``texts``, in batches of about ``batch_size``."""
    texts = texts.to_pylist()
    ends = np.cumsum([len(text) for text in texts])
    symbols = np.frombuffer(b"".join(texts).lower(), np.uint8) + np.int16(1)
    symbols = np.insert(
        symbols,
        np.repeat(ends, order + 1),
        np.tile([END, *[START] * order], len(texts)),
    )
    # Rotate the trailing START padding to the front, where it pads the first text.
    symbols, first_row = np.roll(symbols, order), 0
    for offset in range(order, len(symbols), batch_size):
        targets = symbols[offset : offset + batch_size]
        ngrams = np.zeros(len(targets), np.int64)
        for lag in range(order, -1, -1):
            ngrams <<= SYMBOL_BITS
            ngrams |= symbols[offset - lag : offset - lag + len(targets)]
        is_predicted = targets != START
        end_indices = np.flatnonzero(targets[is_predicted] == END)
        sizes = np.diff(
            end_indices + 1, prepend=0, append=np.count_nonzero(is_predicted)
        )
        yield np.repeat(first_row + np.arange(len(sizes)), sizes), ngrams[is_predicted]
        first_row += len(end_indices)
