"""Near-duplicate document detection using 64-bit SimHash fingerprints and pivot distance tables.

Each distinct fingerprint gets a row of Hamming distances to ``N_PIVOTS`` reference fingerprints. By the triangle
inequality, the largest difference between two rows is a lower bound on the distance between their fingerprints. Pairs
are pruned by that bound (LAESA; Micó, Oncina and Vidal, 1994), and only the remaining candidates are compared bitwise.

Searching one table for the whole corpus would take quadratic time, so it is sharded with no loss of recall: two near
fingerprints agree on at least one of ``max_distance + 1`` disjoint sets of bits, and therefore share a shard.
A shard with more than ``capacity`` fingerprints is split recursively on its remaining bits.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import map_batches, rebatch_by_key, with_computed_columns
from tallyhouse.llm.columns import document_key, pack_row, text_bytes, unpack_row
from tallyhouse.llm.components import connected_components
from tallyhouse.operators.skew import skew_aware_join
from tallyhouse.sources.scratch import materialize

HASH_SEED = 42
N_PIVOTS = 32
# Maximum number of fingerprints per pivot distance table.
CAPACITY = 1024

_PIVOTS = np.array(
    [xxhash.xxh64_intdigest(b"pivot", seed) for seed in range(N_PIVOTS)], np.uint64
)
_HASHES_PER_BATCH = 2**15
_ROWS_PER_BATCH = 2**12


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Return the SimHash of ``text`` as a signed integer: the bits set in more than half of its XXH64 shingle hashes.

    ASCII letters are lowercased first. A text shorter than one shingle is a single shingle; one with no words returns 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for batch_start in range(0, len(hashes), _HASHES_PER_BATCH):
        bits = np.unpackbits(
            hashes[batch_start : batch_start + _HASHES_PER_BATCH].view(np.uint8)
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are connected if they differ in at most ``max_distance`` bits, so all texts without words form one
    group. A null ``doc_id`` is grouped like any other, but is the ``component_id`` only if the group has no other id.
    Very long texts are not truncated: one task holds all their words, and only the fingerprint is shuffled.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    grouped = skew_aware_join(
        fingerprints,
        _find_group_representatives(fingerprints, max_distance),
        "fingerprint",
    )
    return grouped.select(
        "document.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``: the one with the smallest ``doc_id``."""
    representatives = _find_group_representatives(
        _compute_fingerprints(docs, shingle_words), max_distance
    ).select(F.col("leader").alias("document"))
    retained_docs = pack_row(docs, document=document_key()).join(
        representatives.distinct(), "document", "left_semi"
    )
    return unpack_row(retained_docs.dropDuplicates(["document"]))


def find_near_pairs(
    fingerprints: DataFrame, max_distance: int = 2, capacity: int = CAPACITY
) -> DataFrame:
    """Return each pair (``a``, ``b``) within ``max_distance``, once per shared shard. Fingerprints must be unique."""
    if not 0 <= max_distance < 64 or capacity < 2**max_distance:
        raise ValueError(
            "max_distance must be from 0 to 63, and capacity at least 2 to its power"
        )

    def search_shards(batches):
        for batch in rebatch_by_key(batches, "shard", _ROWS_PER_BATCH):
            for pairs in _search_tables(
                batch["shard"].to_numpy(), batch["fingerprint"].to_numpy(), max_distance
            ):
                yield pa.record_batch(list(pairs), ["a", "b"])

    shards = _assign_shards(
        fingerprints.select("fingerprint"), max_distance + 1, capacity
    )
    return map_batches(
        shards.repartition("shard").sortWithinPartitions("shard"),
        search_shards,
        "a bigint, b bigint",
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return the ``document`` key and ``fingerprint`` of every row."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def fingerprint_text(text):
        return (fingerprint(text, shingle_words),)

    return materialize(
        with_computed_columns(
            docs,
            text_bytes(),
            fingerprint_text,
            "fingerprint bigint",
            keep=[document_key()],
        )
    )


def _find_group_representatives(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Map each distinct ``fingerprint`` to its group's representative (``leader``), the first document in the group."""
    sort_key = F.struct(F.col("document.doc_id").isNull().alias("lacks_id"), "document")
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    labels = connected_components(
        find_near_pairs(distinct_fingerprints, max_distance)
    ).toDF("fingerprint", "label")
    labelled = distinct_fingerprints.join(labels, "fingerprint", "left").withColumn(
        "label", F.coalesce("label", "fingerprint")
    )
    labelled = materialize(labelled)
    representatives = labelled.groupBy("label").agg(
        F.min("first")["document"].alias("leader")
    )
    return materialize(
        skew_aware_join(labelled, representatives, "label").select(
            "fingerprint", "leader"
        )
    )


def _assign_shards(fingerprints: DataFrame, n_bands: int, capacity: int) -> DataFrame:
    """Assign each fingerprint to its shards. The shard key is a hash of a bit ``mask`` and the masked fingerprint."""
    pending, masks, assigned = (
        fingerprints.withColumn("mask", F.lit(0).cast("long")),
        [0],
        None,
    )
    while True:
        extended_masks = {mask: _extend_mask(mask, n_bands) for mask in masks}
        mask_lookup = F.map_from_arrays(
            F.lit(masks), F.lit(list(extended_masks.values()))
        ).cast("map<bigint, array<bigint>>")
        pending = pending.select(
            "fingerprint", F.explode(mask_lookup[F.col("mask")]).alias("mask")
        )
        pending = pending.withColumn(
            "shard", F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
        )
        oversized = materialize(
            pending.groupBy("shard", "mask").count().filter(F.col("count") > capacity)
        )
        within_capacity = skew_aware_join(
            pending, oversized.select("shard"), "shard", "left_anti"
        ).select("shard", "fingerprint")
        assigned = (
            within_capacity if assigned is None else assigned.union(within_capacity)
        )
        # The number of masks collected is bounded by the distance, not by the data size.
        masks = [mask for (mask,) in oversized.select("mask").distinct().collect()]
        if not masks:
            return assigned
        pending = materialize(
            skew_aware_join(pending, oversized.select("shard"), "shard", "left_semi")
        )


def _extend_mask(mask: int, n_bands: int) -> list[int]:
    """Extend ``mask`` with each of ``n_bands`` disjoint sets of its unset bits, returning signed integers."""
    unset_bits = [
        bit
        for bit in (*(1 << position for position in range(63)), -(1 << 63))
        if not mask & bit
    ]
    return [mask + sum(unset_bits[band::n_bands]) for band in range(n_bands)]


def _search_tables(shards: np.ndarray, fingerprints: np.ndarray, max_distance: int):
    """Yield near pairs per shard, sorting by distance to the first pivot so that only nearby rows are compared."""
    distances = np.bitwise_count(
        fingerprints.view(np.uint64)[:, None] ^ _PIVOTS
    ).astype(np.int8)
    order = np.lexsort((distances[:, 0], shards))
    shards = shards[order]
    fingerprints = fingerprints[order]
    distances = distances[order]
    rows = np.arange(len(order))
    for gap in range(1, len(order)):
        rows = rows[rows + gap < len(order)]
        rows = rows[
            (shards[rows] == shards[rows + gap])
            & (distances[rows + gap, 0] - distances[rows, 0] <= max_distance)
        ]
        if not len(rows):
            return
        candidates = rows[
            np.abs(distances[rows] - distances[rows + gap]).max(axis=1) <= max_distance
        ]
        a = fingerprints[candidates]
        b = fingerprints[candidates + gap]
        is_near = np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance
        if is_near.any():
            yield a[is_near], b[is_near]
