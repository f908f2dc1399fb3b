"""Co-locate identical text windows in one task without shuffling a row per window.

A *window* is a fixed number of consecutive bytes or words. Its *anchor* is the minimum hash of its short n-grams
(winnowing; Schleimer et al., 2003), so identical windows have the same anchor. Adjacent windows usually share
an anchor, and the text covered by such a run of windows is a *segment*. Every window is in exactly one segment.

1. Shuffle only the anchors to find those that occur more than once. Other segments cannot contain a repeat.
2. Extract the remaining segments and deduplicate them before the shuffle.
3. Handle skew: a common line gives one anchor many distinct segments. Split those into single windows, each
   anchored by its own hash, so that no anchor has more than ``capacity`` distinct segments.

Anchors only determine partitioning. Matches are found by searching the segment text itself, and are joined
back to every copy of a segment on a 128-bit key: its anchor and a digest.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    Batches,
    expand_counts,
    map_batches,
    split_batches,
    rebatch_by_key,
)
from tallyhouse.llm.columns import text_bytes, variant_hash
from tallyhouse.llm.staging import staged
from tallyhouse.operators.skew import skew_aware_join

# Maximum number of distinct segments per anchor in a task.
CAPACITY = 1024

_POSITION_COLUMNS = ["doc_id", "variant", "start"]
_POSITION_DDL = "doc_id bigint, variant bigint, start bigint"
_SEGMENT_DDL = f"{_POSITION_DDL}, anchor bigint, text binary"
_SEGMENTS_PER_BLOCK = 512
_SEGMENTS_PER_BATCH = 2**14
_WINDOWS_PER_BATCH = 2**15
_REMEMBERED_TWINS = 2**18


@dataclass(frozen=True)
class TextUnit:
    """The unit of window length: how to ``split`` text into units, ``join`` them, and map them to integer ``codes``."""

    split: Callable[[bytes], Sequence]
    join: Callable[[Sequence], bytes]
    codes: Callable[[Sequence], np.ndarray]
    separator: bytes


BYTES = TextUnit(bytes, bytes, lambda text: np.frombuffer(text, np.uint8), b"")
WORDS = TextUnit(
    bytes.split,
    b" ".join,
    lambda words: np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64),
    b" ",
)


@dataclass(frozen=True)
class SegmentBlock:
    """All distinct segments for a set of anchors, sorted by anchor and then by first occurrence."""

    anchors: np.ndarray
    texts: list[bytes]
    first_doc_ids: np.ndarray
    recurs: np.ndarray


# Takes a block and returns one row per match: segment, offset, length, source segment, source offset.
BlockSearchFn = Callable[[SegmentBlock], np.ndarray]


def find_matches(
    docs: DataFrame,
    unit: TextUnit,
    window: int,
    search: BlockSearchFn,
    capacity: int = CAPACITY,
) -> DataFrame:
    """Run ``search`` on the distinct segments and return its matches for every occurrence of each segment.

    Each row means that the ``length`` units at ``doc_id``, ``variant`` and ``start`` (zero-based) equal those at
    ``source``, a struct of the same three fields. Rows with a null ``doc_id`` are ignored.
    """
    if window < 1 or capacity < 1:
        raise ValueError("window and capacity must be positive")

    def search_blocks(batches):
        for batch in rebatch_by_key(batches, "anchor", _SEGMENTS_PER_BLOCK):
            doc_ids, variants, starts = (
                field.to_numpy() for field in batch["first"].flatten()
            )
            recurs = batch["recurs"].to_numpy(zero_copy_only=False)
            matches = search(
                SegmentBlock(
                    batch["anchor"].to_numpy(),
                    batch["text"].to_pylist(),
                    doc_ids,
                    recurs,
                )
            )
            segment, offset, length, source, source_offset = (
                np.asarray(matches, np.int64).reshape(-1, 5).T
            )
            source_position = [
                doc_ids[source],
                variants[source],
                starts[source] + source_offset,
            ]
            columns = {
                "offset": offset,
                "length": length,
                "source": pa.StructArray.from_arrays(
                    source_position, _POSITION_COLUMNS
                ),
            }
            yield _take_rows(batch, ["anchor", "digest"], segment, columns)

    segments = _find_shared_segments(docs, unit, window, capacity)
    position = F.struct(*_POSITION_COLUMNS)
    distinct_segments = segments.groupBy("anchor", "digest", "text").agg(
        F.min(position).alias("first"),
        (F.min(position) != F.max(position)).alias("recurs"),
    )
    blocks = distinct_segments.repartition("anchor").sortWithinPartitions(
        "anchor", "first"
    )
    ddl = f"anchor bigint, digest bigint, offset bigint, length bigint, source struct<{_POSITION_DDL}>"
    joined = skew_aware_join(
        segments.drop("text"),
        staged(map_batches(blocks, search_blocks, ddl)),
        ["anchor", "digest"],
    )
    return joined.select(
        "doc_id",
        "variant",
        (F.col("start") + F.col("offset")).alias("start"),
        "length",
        "source",
    )


def _find_shared_segments(
    docs: DataFrame, unit: TextUnit, window: int, capacity: int
) -> DataFrame:
    """Return the position, ``anchor``, ``text`` and ``digest`` of each segment occurrence with a repeated anchor."""
    texts = docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"),
        variant_hash(),
        F.lit(0).cast("long").alias("start"),
        text_bytes().alias("text"),
    )
    segments = _extract_candidate_segments(
        texts, unit, window, gram=max(1, window * 8 // 25)
    )
    segment_counts = segments.groupBy("anchor").agg(
        F.count_distinct("digest").alias("kinds")
    )
    hot_anchors = staged(
        segment_counts.filter(F.col("kinds") > capacity).select("anchor")
    )
    if hot_anchors.isEmpty():
        return segments
    hot_segments = skew_aware_join(segments, hot_anchors, "anchor", "left_semi").select(
        *_POSITION_COLUMNS, "text"
    )
    windows = _extract_candidate_segments(hot_segments, unit, window, gram=window)
    return skew_aware_join(segments, hot_anchors, "anchor", "left_anti").unionByName(
        windows
    )


def _extract_candidate_segments(
    texts: DataFrame, unit: TextUnit, window: int, gram: int
) -> DataFrame:
    """Extract the segments of ``texts`` that may contain a repeat, anchored on n-grams of length ``gram``."""
    ddl = f"{_POSITION_DDL}, offset bigint, count bigint, anchor bigint, is_twin boolean, is_witness boolean"
    # A run's partition depends on the preceding rows, so a retried task must see them in the same order.
    runs = map_batches(
        texts.sortWithinPartitions(_POSITION_COLUMNS),
        lambda batches: _emit_anchor_runs(batches, unit, window, gram),
        ddl,
    )
    window_spec = Window.partitionBy(
        F.when(F.col("is_witness"), F.col("anchor")).otherwise(
            F.expr("doc_id ^ variant")
        )
    )
    shared_runs = runs.withColumn("met", F.count("*").over(window_spec)).filter(
        F.col("is_twin") | (F.col("met") > 1)
    )
    runs_by_text = staged(
        shared_runs.groupBy(_POSITION_COLUMNS).agg(
            F.collect_set(F.struct("offset", "count", "anchor")).alias("runs")
        )
    )
    # Sorted by offset, overlapping segments compress to little more than the text itself.
    with_runs = texts.join(runs_by_text, _POSITION_COLUMNS).withColumn(
        "runs", F.sort_array("runs")
    )
    segments = map_batches(
        with_runs, lambda batches: _slice_segments(batches, unit, window), _SEGMENT_DDL
    )
    return staged(segments.withColumn("digest", F.xxhash64("text")))


def _emit_anchor_runs(
    batches: Batches, unit: TextUnit, window: int, gram: int
) -> Iterator[pa.RecordBatch]:
    """Yield each run of windows that share an anchor. ``is_twin`` flags anchors known to repeat within this task.

    Those runs need no cross-task check, so a task shuffles only one representative (``is_witness``) by a hot anchor.
    The cache of repeated anchors is bounded. An evicted anchor emits another representative, which matches the first.
    """
    repeated_anchors = set()
    for batch in split_batches(batches, "text"):
        if len(repeated_anchors) > _REMEMBERED_TWINS:
            repeated_anchors.clear()
        codes = [unit.codes(unit.split(text)) for text in batch["text"].to_pylist()]
        rows, offsets, counts, anchors, may_self_repeat = _compute_anchor_runs(
            codes, window, gram
        )
        unique_anchors, first_indices, inverse, frequencies = np.unique(
            anchors, return_index=True, return_inverse=True, return_counts=True
        )
        is_cached = np.fromiter(
            map(repeated_anchors.__contains__, unique_anchors.tolist()), bool
        )
        repeated_anchors.update(unique_anchors[frequencies > 1].tolist())
        is_representative = np.zeros(len(anchors), bool)
        is_representative[first_indices[~is_cached]] = True
        columns = {"offset": offsets, "count": counts, "anchor": anchors}
        flags = {
            "is_twin": (is_cached | (frequencies > 1))[inverse] | may_self_repeat,
            "is_witness": is_representative,
        }
        yield _take_rows(batch, _POSITION_COLUMNS, rows, columns | flags)


def _slice_segments(
    batches: Batches, unit: TextUnit, window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the segment covered by each of a text's ``runs``."""
    for batch in split_batches(batches, "text"):
        units = [unit.split(text) for text in batch["text"].to_pylist()]
        parent_rows, _ = expand_counts(batch["runs"].value_lengths().to_numpy())
        runs = np.stack(
            [
                parent_rows,
                *(field.to_numpy() for field in batch["runs"].flatten().flatten()),
            ]
        )
        for batch_start in range(0, len(parent_rows), _SEGMENTS_PER_BATCH):
            rows, offsets, counts, anchors = runs[
                :, batch_start : batch_start + _SEGMENTS_PER_BATCH
            ]
            bounds = zip(
                rows.tolist(),
                offsets.tolist(),
                (offsets + counts + window - 1).tolist(),
            )
            segment_texts = pa.array(
                [unit.join(units[row][start:end]) for row, start, end in bounds],
                pa.binary(),
            )
            columns = {
                "start": batch["start"].to_numpy()[rows] + offsets,
                "anchor": anchors,
                "text": segment_texts,
            }
            yield _take_rows(batch, ["doc_id", "variant"], rows, columns)


def _compute_anchor_runs(
    texts: list[np.ndarray], window: int, gram: int
) -> tuple[np.ndarray, ...]:
    """Return each run's text index, first window, window count and anchor. A run depends only on its own text.

    A final array flags runs that may repeat internally: the anchor persists after its n-gram leaves the window.
    """
    codes = np.concatenate(texts)
    bounds = np.cumsum([0, *map(len, texts)])
    max_run_length = window - gram + 1
    change_points = [np.empty(0, np.int64)]
    anchor_values = [np.empty(0, np.uint64)]
    may_self_repeat = np.zeros(len(codes), bool)
    for batch_start in range(0, len(codes) - window + 1, _WINDOWS_PER_BATCH):
        gram_hashes = _sliding_reduce(
            codes[batch_start : batch_start + _WINDOWS_PER_BATCH + window]
            + np.uint64(1),
            gram,
            _combine_hashes,
        )
        anchors = _sliding_reduce(gram_hashes, max_run_length, np.minimum)
        change_offsets = np.flatnonzero(
            np.append(batch_start == 0, anchors[1:] != anchors[:-1])
        )
        change_points.append(batch_start + change_offsets)
        anchor_values.append(anchors[change_offsets])
        may_self_repeat[batch_start + 1 : batch_start + len(anchors)] = (
            gram_hashes[: len(anchors) - 1] == anchors[1:]
        )
    change_points = np.concatenate(change_points)
    anchor_values = np.concatenate(anchor_values).view(np.int64)

    starts = np.union1d(change_points, bounds)
    rows = np.searchsorted(bounds, starts[:-1], "right") - 1
    counts = np.maximum(
        np.minimum(starts[1:], bounds[rows + 1] - window + 1) - starts[:-1], 0
    )
    # Split long runs, since periodic text can keep the same anchor indefinitely.
    run, chunk = expand_counts(-(-counts // max_run_length))
    anchors = anchor_values[np.searchsorted(change_points, starts[run], "right") - 1]
    rows = rows[run]
    starts = starts[run] + chunk * max_run_length
    counts = np.minimum(counts[run] - chunk * max_run_length, max_run_length)
    return (
        rows,
        starts - bounds[rows],
        counts,
        anchors,
        np.logical_or.reduceat(may_self_repeat, starts),
    )


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values with ``combine``, doubling the covered width on each pass."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    mixed += right
    return mixed


def _take_rows(
    batch: pa.RecordBatch,
    column_names: list[str],
    indices: np.ndarray,
    extra_columns: dict,
) -> pa.RecordBatch:
    return pa.record_batch(
        {name: batch[name].take(indices) for name in column_names} | extra_columns
    )
