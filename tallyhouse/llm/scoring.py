"""Per-document aggregation of log probabilities for models that are too large to broadcast.

Frequent items (words or n-grams) are scored map-side from a broadcast table of bounded size. This removes most
rows, including the hot keys, before any shuffle. The remaining rare items are joined to the full model.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.batches import map_batches, split_batches
from tallyhouse.llm.columns import DOCUMENT_KEY_TYPE, document_key, text_bytes
from tallyhouse.llm.staging import staged
from tallyhouse.operators.skew import skew_aware_join


class BatchScores(NamedTuple):
    """Map-side scores for a chunk of the items in a batch of texts.

    Attributes:
        rows: Each item's row index within the batch.
        log_p: Each item's log probability, ignored where ``is_rare`` is true.
        is_rare: A mask of the items missing from the broadcast table.
        rare_items: The items selected by ``is_rare``.
    """

    rows: np.ndarray
    log_p: np.ndarray
    is_rare: np.ndarray
    rare_items: pa.Array


def sum_log_probabilities(
    docs: DataFrame,
    make_scorer: Callable[[], Callable[[pa.Array], Iterator[BatchScores]]],
    item_type: str,
    model: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Sum ``log_p`` per distinct ``document``, counting all items (``n_items``) and scored items (``n_known``).

    Args:
        make_scorer: Called once per task. Returns the function that scores a batch of binary texts.
        model: Takes the rare items and returns a table with the ``log_p`` of each ``item`` it can score.
    """
    ddl = f"document {DOCUMENT_KEY_TYPE}, item {item_type}, n bigint, log_p double"
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def score_partition(batches):
        score_batch = make_scorer()
        for batch in split_batches(batches, "text", 2**22):
            counts = np.zeros(len(batch), np.int64)
            sums = np.zeros(len(batch))
            rare_tables = []
            for rows, log_p, is_rare, rare_items in score_batch(batch["text"]):
                counts += np.bincount(rows[~is_rare], minlength=len(batch))
                sums += np.bincount(rows, np.where(is_rare, 0, log_p), len(batch))
                rare_tables.append(pa.table({"row": rows[is_rare], "item": rare_items}))
            yield pa.record_batch(
                [batch["document"], pa.nulls(len(batch)), counts, sums], schema=schema
            )
            rare_counts = (
                pa.concat_tables(rare_tables)
                .group_by(["row", "item"], use_threads=False)
                .aggregate([([], "count_all")])
            )
            for chunk in rare_counts.to_batches():
                doc_keys = batch["document"].take(chunk["row"])
                yield pa.record_batch(
                    [doc_keys, chunk["item"], chunk["count_all"], pa.nulls(len(chunk))],
                    schema=schema,
                )

    texts = docs.select(document_key(), text_bytes().alias("text"))
    partials = staged(map_batches(texts, score_partition, ddl))
    frequent_scores = partials.where(F.col("item").isNull())
    rare = partials.where(F.col("item").isNotNull()).drop("log_p")
    rare_scores = skew_aware_join(rare, model(rare), "item", "left").withColumn(
        "log_p", F.col("n") * F.col("log_p")
    )
    # Each row of ``docs`` emits exactly one null-item row, so dividing by their count corrects for duplicate rows.
    n_copies = F.count_if(F.col("item").isNull())
    n_known = F.sum(F.when(F.col("log_p").isNotNull(), F.col("n")))
    return (
        frequent_scores.unionByName(rare_scores)
        .groupBy("document")
        .agg(
            (F.sum("n") / n_copies).cast("long").alias("n_items"),
            (n_known / n_copies).cast("long").alias("n_known"),
            (F.sum("log_p") / n_copies).alias("log_p"),
        )
    )
