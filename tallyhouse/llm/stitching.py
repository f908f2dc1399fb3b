"""Extend the longest common prefix (LCP) interval tree past the segment boundaries where sharding truncates it.

A *group* is all occurrences of the ``length`` bytes at ``source``. Each step fetches the bytes that follow them, up to
the group's lookahead (``reach``). A document's occurrences with identical continuations form a *branch*, overlapping
branches share one text *fragment* (``piece``), and identical fragments are deduplicated. Their sorted branches extend
the group's suffix array, and the same stack scan finds every nested interval. An interval that spans the full lookahead
becomes a group in the next step, with a longer lookahead. A group too large for one task is retried with a shorter one.

Intervals are shuffled as rank ranges. A line repeated n times therefore shuffles n intervals, and its
n²/2 occurrences are only expanded by the tasks that emit the result.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sized
from functools import cmp_to_key, partial, reduce
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.batches import Batches, expand_counts, map_batches, split_batches
from tallyhouse.llm.columns import text_bytes, variant_hash
from tallyhouse.llm.staging import staged
from tallyhouse.operators.sizes import get_shuffle_partitions
from tallyhouse.operators.skew import skew_aware_join
from tallyhouse.sources.scratch import create_scratch_folder, short_lived_scratch

# Sentinel for a preceding byte that does not exist, or that differs between the suffixes of an interval.
LEFT_DIVERSE = -1

# Takes the LCP array and the byte preceding each suffix, and yields the maximal intervals.
IntervalScanFn = Callable[[list[int], list[int]], Iterator[tuple[int, int, int]]]
Rows = Iterable[dict]

_INITIAL_LOOKAHEAD = 512
_LOOKAHEAD_GROWTH = 8
_BYTES_PER_GROUP = 2**24
_BRANCHES_PER_GROUP = 2**18
_VALUES_PER_BATCH = 2**18
# Spark reads thousands of rows at once, but never across row groups.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 2**22,
    "parquet.block.row.count.limit": 2**10,
}

_DOCUMENT_KEY = ["doc_id", "variant"]
_SOURCE_DDL = "source struct<doc_id bigint, variant bigint, start bigint>"
_REPEAT_DDL = f"{_SOURCE_DDL}, length bigint, doc_id bigint, variant bigint"
_CANDIDATE_DDL = f"{_REPEAT_DDL}, reach bigint, starts array<bigint>"
_FRAGMENT_DDL = f"{_CANDIDATE_DDL}, text binary, offsets array<int>, lefts array<int>, firsts array<int>, counts array<int>"
_RANKED_DDL = f"piece string, ranks array<int>, intervals array<struct<low int, high int, further int, {_SOURCE_DDL}>>"


def extend_to_maximal_repeats(
    docs: DataFrame,
    get_roots: Callable[[], DataFrame],
    scan: IntervalScanFn,
    capacity: int,
) -> DataFrame:
    """Find every maximal repeat that has one of the root groups as a prefix. No root may be a prefix of another.

    ``get_roots()`` returns ``source``, ``length``, ``doc_id``, ``variant`` and ``start`` for every occurrence. The result
    has one row per repeat and document, with an ascending ``starts`` array instead of ``start``.
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.col("doc_id").cast("long"), variant_hash(), text_bytes().alias("text")
    ).dropDuplicates(_DOCUMENT_KEY)
    pending_folder = create_scratch_folder(spark)
    steps = []
    with short_lived_scratch():
        candidates = _with_texts(get_roots(), texts)
        pending = _with_texts(
            _filter_left_diverse_roots(candidates), candidates, pending_folder
        )

    while not steps or not pending.isEmpty():
        step_folder = create_scratch_folder(spark)
        pending_folder = create_scratch_folder(spark)
        with short_lived_scratch():
            ready, deferred = _extract_fragments(pending, capacity)
            steps.append(
                staged(
                    _with_intervals(ready, scan),
                    step_folder,
                    **_SMALL_ROW_GROUP_OPTIONS,
                )
            )
            pending = _with_texts(
                _build_next_groups(steps[-1], deferred), pending, pending_folder
            )

    # The staged files are small however many rows they expand to, so file size must not determine parallelism.
    repartitioned = reduce(DataFrame.union, steps).repartition(
        get_shuffle_partitions(docs), "group", *_DOCUMENT_KEY
    )
    return _map_rows(
        repartitioned, partial(_emit_repeats, unfinished=False), _CANDIDATE_DDL
    ).drop("reach")


def _with_texts(
    rows: DataFrame, texts: DataFrame, folder: str | None = None
) -> DataFrame:
    """Collect ``rows`` into an ``items`` array per document and join one copy of that document's ``text``."""
    items = rows.groupBy(_DOCUMENT_KEY).agg(
        F.collect_list(F.struct(rows.drop(*_DOCUMENT_KEY).columns)).alias("items")
    )
    return staged(
        items.join(texts.select(*_DOCUMENT_KEY, "text").hint("merge"), _DOCUMENT_KEY),
        folder,
        **_SMALL_ROW_GROUP_OPTIONS,
    )


def _filter_left_diverse_roots(candidates: DataFrame) -> DataFrame:
    """Keep left-diverse roots. If the same byte precedes all occurrences of a group, no extension of it is maximal."""
    occurrences = staged(
        map_batches(
            candidates, _with_preceding_byte, f"{_REPEAT_DDL}, start bigint, left int"
        )
    )
    groups = occurrences.groupBy("source", "length").agg(
        F.min("left").alias("least"), F.max("left").alias("most")
    )
    left_diverse = groups.where(f"least = {LEFT_DIVERSE} OR least != most")
    occurrences = skew_aware_join(
        occurrences, left_diverse, ["source", "length"], "left_semi", inflates=True
    )
    roots = occurrences.groupBy("source", "length", *_DOCUMENT_KEY).agg(
        F.sort_array(F.collect_set("start")).alias("starts")
    )
    return roots.withColumn("reach", F.lit(_INITIAL_LOOKAHEAD))


def _extract_fragments(
    pending: DataFrame, capacity: int
) -> tuple[DataFrame, DataFrame]:
    """Return the fragments of groups that fit in a task, and of oversized groups. ``group`` and ``piece`` are hash keys."""
    group_key = F.md5(
        F.concat_ws(" ", "source.doc_id", "source.variant", "source.start", "length")
    )
    key_prefix = F.concat(
        "group", F.col("offsets").cast("string"), F.col("lefts").cast("string")
    )
    fragment_key = F.sha2(F.concat(key_prefix.cast("binary"), "text"), 256).substr(
        1, 32
    )
    fragments = (
        _map_rows(pending, _iter_fragments, _FRAGMENT_DDL)
        .withColumn("group", group_key)
        .withColumn("piece", fragment_key)
    )
    fragments = staged(fragments, **_SMALL_ROW_GROUP_OPTIONS)
    oversized = staged(_find_oversized_groups(fragments, capacity))
    if oversized.isEmpty():
        return fragments, fragments.limit(0)
    return skew_aware_join(fragments, oversized, "group", "left_anti"), skew_aware_join(
        fragments, oversized, "group", "left_semi"
    )


def _find_oversized_groups(pieces: DataFrame, capacity: int) -> DataFrame:
    """Find groups whose distinct fragments exceed the per-task limits. Groups with a one-byte lookahead are exempt."""
    size_exprs = (
        "xxhash64(text) AS kind",
        "length(text) AS n_bytes",
        "size(offsets) AS n_branches",
    )
    is_oversized = (
        (F.count_distinct("kind") > capacity)
        | (F.sum("n_bytes") > _BYTES_PER_GROUP)
        | (F.sum("n_branches") > _BRANCHES_PER_GROUP)
    )
    distinct_fragments = (
        pieces.where("reach > 1").selectExpr("group", "piece", *size_exprs).distinct()
    )
    return (
        distinct_fragments.groupBy("group")
        .agg(is_oversized.alias("is_crowded"))
        .where("is_crowded")
        .select("group")
    )


def _with_intervals(pieces: DataFrame, scan: IntervalScanFn) -> DataFrame:
    """Return one row per group and document, with the ranks of its starts and the intervals containing them in ``parts``."""
    first_occurrence = F.min(
        F.struct(
            *_DOCUMENT_KEY, "reach", "text", "offsets", "lefts", "firsts", "counts"
        )
    )
    deduplicated = pieces.groupBy("group", "piece").agg(
        first_occurrence.alias("first"), (F.count("*") > 1).alias("recurs")
    )
    sorted_fragments = (
        deduplicated.select("group", "piece", "recurs", "first.*")
        .repartition("group")
        .sortWithinPartitions("group")
    )
    ranked = staged(
        _map_rows(sorted_fragments, partial(_rank_fragments, scan=scan), _RANKED_DDL),
        **_SMALL_ROW_GROUP_OPTIONS,
    )
    keys = ["group", "length", "reach", *_DOCUMENT_KEY]
    joined = skew_aware_join(
        pieces.select(*keys, "piece", "starts", "counts"),
        ranked,
        "piece",
        inflates=True,
    )
    return joined.groupBy(keys).agg(
        F.collect_list(F.struct("starts", "counts", "ranks", "intervals")).alias(
            "parts"
        )
    )


def _build_next_groups(step: DataFrame, deferred: DataFrame) -> DataFrame:
    """Return the unfinished intervals of ``step`` with a longer lookahead, plus the ``deferred`` groups with a shorter one."""
    unfinished = step.where(
        "exists(flatten(parts.intervals), one -> one.further = reach)"
    )
    extended = _map_rows(
        unfinished, partial(_emit_repeats, unfinished=True), _CANDIDATE_DDL
    )
    retries = deferred.groupBy(
        "source",
        "length",
        F.expr(f"reach div {_LOOKAHEAD_GROWTH}").alias("reach"),
        *_DOCUMENT_KEY,
    )
    retries = retries.agg(
        F.sort_array(F.flatten(F.collect_list("starts"))).alias("starts")
    )
    return extended.withColumn("reach", F.col("reach") * _LOOKAHEAD_GROWTH).unionByName(
        retries
    )


def _map_rows(rows: DataFrame, function: Callable[[Rows], Rows], ddl: str) -> DataFrame:
    """Apply ``function`` to each partition's rows, emitting small batches however much output one row produces."""
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches):
        buffer, size = [], 0
        for row in function(
            chain.from_iterable(batch.to_pylist() for batch in batches)
        ):
            buffer.append(row)
            size += sum(
                len(value) if isinstance(value, Sized) else 1 for value in row.values()
            )
            if size >= _VALUES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, size = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return map_batches(rows, process_partition, schema)


def _with_preceding_byte(batches: Batches) -> Batches:
    """Explode each document's ``items`` into one row per occurrence, with the preceding byte as ``left``."""
    for batch in split_batches(batches, "text"):
        texts = batch["text"].to_pylist()
        parent_rows, _ = expand_counts(batch["items"].value_lengths().to_numpy())
        items = batch["items"].flatten()
        start = items.field("start").to_numpy()
        preceding = np.frombuffer(b"".join([b" ", *texts]), np.uint8)[
            np.cumsum([0, *map(len, texts)])[parent_rows] + start
        ]
        columns = {name: items.field(name) for name in ("source", "length")}
        columns |= {name: batch[name].take(parent_rows) for name in _DOCUMENT_KEY}
        yield pa.record_batch(
            columns
            | {
                "start": start,
                "left": np.where(start > 0, preceding.astype(np.int32), LEFT_DIVERSE),
            }
        )


def _iter_fragments(documents: Rows) -> Rows:
    """Yield one fragment per run of overlapping branches. ``counts`` gives the number of ``starts`` in each branch."""
    for document in documents:
        text = memoryview(document["text"])
        for item in document["items"]:
            shifted_text, lookahead, starts_by_hash = (
                text[item["length"] :],
                item["reach"],
                defaultdict(list),
            )
            for start in item["starts"]:
                starts_by_hash[
                    xxhash.xxh3_128_digest(shifted_text[start : start + lookahead])
                ].append(start)
            # Read each branch at its last start, so that only the end of a periodic span is needed.
            branches = sorted(starts_by_hash.values(), key=itemgetter(-1))
            split_points = (
                i
                for i in range(1, len(branches))
                if branches[i][-1] - branches[i - 1][-1] >= lookahead
            )
            for low, high in pairwise([0, *split_points, len(branches)]):
                run = branches[low:high]
                preceding_sets = (
                    {text[start - 1] if start else LEFT_DIVERSE for start in starts}
                    for starts in run
                )
                yield item | {
                    "doc_id": document["doc_id"],
                    "variant": document["variant"],
                    "starts": list(chain.from_iterable(run)),
                    "text": bytes(shifted_text[run[0][-1] : run[-1][-1] + lookahead]),
                    "offsets": [starts[-1] - run[0][-1] for starts in run],
                    "lefts": [
                        preceding.pop() if len(preceding) == 1 else LEFT_DIVERSE
                        for preceding in preceding_sets
                    ],
                    "firsts": [starts[0] for starts in run],
                    "counts": [len(starts) for starts in run],
                }


def _rank_fragments(pieces: Rows, scan: IntervalScanFn) -> Rows:
    """Yield each fragment's branch ranks within its group, and the maximal intervals that contain any of them."""
    for _, group in groupby(pieces, itemgetter("group")):
        yield from _rank_group(list(group), scan)


def _rank_group(pieces: list[dict], scan: IntervalScanFn) -> Rows:
    lookahead = pieces[0]["reach"]
    # Branches are indexed in corpus order, so the lowest index in an interval is its source.
    branches = sorted(
        (
            (fragment["doc_id"], fragment["variant"], first_start),
            fragment_idx,
            local_idx,
        )
        for fragment_idx, fragment in enumerate(pieces)
        for local_idx, first_start in enumerate(fragment["firsts"])
    )

    def get_continuation(branch: int) -> bytes:
        _, fragment_idx, local_idx = branches[branch]
        offset = pieces[fragment_idx]["offsets"][local_idx]
        return pieces[fragment_idx]["text"][offset : offset + lookahead]

    # Continuations overlap, so slice them per comparison instead of holding them all in memory.
    sort_key = cmp_to_key(
        lambda a, b: -1 if get_continuation(a) < get_continuation(b) else 1
    )
    results = [
        {
            "piece": fragment["piece"],
            "ranks": [0] * len(fragment["firsts"]),
            "intervals": [],
        }
        for fragment in pieces
    ]
    entries, last_ranks = [], {}
    for branch in sorted(range(len(branches)), key=sort_key):
        _, fragment_idx, local_idx = branches[branch]
        fragment, results[fragment_idx]["ranks"][local_idx] = pieces[fragment_idx], len(
            entries
        )
        # A branch with multiple occurrences gets two entries in the scan.
        for _ in range(
            2 if fragment["recurs"] or fragment["counts"][local_idx] > 1 else 1
        ):
            entries.append(
                (
                    branch,
                    fragment_idx,
                    fragment["lefts"][local_idx],
                    last_ranks.get(fragment_idx, -1),
                )
            )
            last_ranks[fragment_idx] = len(entries) - 1

    order, fragment_indices, preceding, previous_ranks = np.array(entries).T.copy()
    # Add one so that the group itself is an interval even if its branches diverge immediately.
    lcp = [
        _common_prefix_length(*pair) + 1
        for pair in pairwise(map(get_continuation, order.tolist()))
    ]
    for length, low, high in scan([*lcp, 0], preceding.tolist()):
        interval = (low, high, length - 1, branches[order[low:high].min()][0])
        for fragment_idx in fragment_indices[low:high][
            previous_ranks[low:high] < low
        ].tolist():
            results[fragment_idx]["intervals"].append(interval)
    return results


def _emit_repeats(rows: Rows, unfinished: bool) -> Rows:
    """Yield intervals with their starts per document: those spanning the full lookahead if ``unfinished``, else the rest."""
    for row in rows:
        parts = row.pop("parts")
        intervals = {
            (interval["low"], interval["high"]): interval
            for part in parts
            for interval in part["intervals"]
            if (interval["further"] == row["reach"]) == unfinished
        }
        if not intervals:
            continue
        ranks = np.concatenate(
            [np.repeat(part["ranks"], part["counts"]) for part in parts]
        )
        order = np.argsort(ranks, kind="stable")
        starts = np.concatenate([part["starts"] for part in parts])[order]
        for interval, (low, high) in zip(
            intervals.values(), np.searchsorted(ranks[order], list(intervals)).tolist()
        ):
            interval_starts = np.sort(starts[low:high], kind="stable")
            yield row | {
                "source": interval["source"],
                "length": row["length"] + interval["further"],
                "starts": interval_starts,
            }


def _common_prefix_length(left: bytes, right: bytes) -> int:
    size = min(len(left), len(right))
    if left[:size] == right[:size]:
        return size
    return int(
        (
            np.frombuffer(left, np.uint8, size) != np.frombuffer(right, np.uint8, size)
        ).argmax()
    )
