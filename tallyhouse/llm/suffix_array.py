"""Find repeated byte strings using the longest common prefix (LCP) interval tree of an enhanced suffix array.

The suffix array is sharded: ``segments`` sends all suffixes that begin with the same ``min_length`` bytes to one
block, each truncated at the end of its segment. A task sorts a block's suffixes and computes the LCP array and
the byte preceding each suffix. A single stack-based scan then visits every interval of suffixes with a common
prefix (Abouelhoda, Kurtz and Ohlebusch, 2004). Such a prefix cannot be extended to the right. If the preceding
bytes differ it cannot be extended to the left either: it is a maximal repeat, and the interval contains all of its
occurrences, not only those that are adjacent in the array.

Texts are UTF-8 bytes, and repeats never cross document boundaries. Rows with the same ``doc_id`` and text count
as one document, not as repeats of each other. Rows with a null ``doc_id`` are excluded from matching.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import expand_counts
from tallyhouse.llm.segments import BYTES, CAPACITY, SegmentBlock, find_matches
from tallyhouse.llm.spans import remove_matches
from tallyhouse.llm.stitching import LEFT_DIVERSE, extend_to_maximal_repeats


def remove_repeats(
    docs: DataFrame, min_length: int = 100, capacity: int = CAPACITY
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` bytes that also starts earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or at a lower offset in the same one, even if the two
    overlap. Returns one row per input row, with ``doc_id``, ``n_bytes``, ``n_removed``, the removed ``spans``
    and the ``kept`` bytes, which may contain partial characters. A very long text is searched in segments like
    any other, but a single task removes its spans, using a few dozen times its size in memory.
    """
    matches = find_matches(
        docs,
        BYTES,
        min_length,
        partial(_find_duplicate_occurrences, min_length=min_length),
        capacity,
    )
    duplicates = matches.filter(
        F.col("source") < F.struct("doc_id", "variant", "start")
    )
    return remove_matches(docs, duplicates, BYTES).withColumnRenamed(
        "n_units", "n_bytes"
    )


def find_maximal_repeats(
    docs: DataFrame,
    min_length: int = 100,
    capacity: int = CAPACITY,
    by_document: bool = False,
) -> DataFrame:
    """Find all maximal repeats of at least ``min_length`` bytes, with one row per occurrence (``doc_id``, ``start``).

    A repeat is identified by its ``length`` and ``source``, the position of its first occurrence. Repeats nest, so the
    result can be far larger than the corpus: a line repeated n times yields n repeats with n²/2 occurrences.
    With ``by_document``, returns one row per repeat and document instead, with an ascending ``starts`` array.
    """
    search = partial(_find_outermost_occurrences, min_length=min_length)
    get_roots = partial(find_matches, docs, BYTES, min_length, search, capacity)
    start_col = "starts" if by_document else F.explode("starts").alias("start")
    return extend_to_maximal_repeats(
        docs, get_roots, maximal_intervals, capacity
    ).select("source", "length", "doc_id", start_col)


def maximal_intervals(
    shared: list[int], preceding: list[int]
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(length, low, high)`` for each rank interval that is a maximal repeat, children before their parent.

    ``shared`` is the LCP array: the length of each suffix's common prefix with the next, and 0 for the last.
    """
    stack = [(0, 0, LEFT_DIVERSE)]
    for rank, (depth, left_byte) in enumerate(zip(shared, preceding)):
        low = rank
        while stack and stack[-1][0] >= depth:
            length, low, interval_left_byte = stack.pop()
            if left_byte != interval_left_byte:
                left_byte = LEFT_DIVERSE
            if length > depth and left_byte == LEFT_DIVERSE:
                yield length, low, rank + 1
        stack.append((depth, low, left_byte))


@dataclass(frozen=True)
class _Occurrences:
    """A block's suffixes, indexed in corpus order, and one row per occurrence of each repeat.

    A repeated segment has one suffix per window, plus a placeholder (``is_stand_in``) for its later copies.
    """

    segment: np.ndarray
    offset: np.ndarray
    is_stand_in: np.ndarray
    suffix: np.ndarray
    length: np.ndarray
    first: np.ndarray

    def as_matches(self, indices: np.ndarray) -> np.ndarray:
        suffix = self.suffix[indices]
        first = self.first[indices]
        columns = self.segment[suffix], self.offset[suffix], self.length[indices]
        return np.column_stack([*columns, self.segment[first], self.offset[first]])


def _find_occurrences(block: SegmentBlock, min_length: int) -> _Occurrences:
    sizes = np.fromiter(map(len, block.texts), np.int64)
    n_windows = sizes - min_length + 1
    segment, offset = expand_counts(n_windows + block.recurs)
    is_placeholder = offset == n_windows[segment]
    offset[is_placeholder] = 0

    text = np.frombuffer(b"".join(block.texts), np.uint8)
    starts = (np.cumsum(sizes) - sizes)[segment] + offset
    order, lcp = _sort_suffixes(text, starts, sizes[segment] - offset)
    lcp[lcp < min_length] = 0
    preceding = np.where(offset > 0, text[starts - 1].astype(np.int16), LEFT_DIVERSE)[
        order
    ]

    # Skip subtrees where the same byte precedes every suffix, since they contain no maximal repeat.
    subtree = np.cumsum(lcp == 0) - (lcp == 0)
    is_left_diverse = (lcp > 0) & (
        (preceding == LEFT_DIVERSE) | (preceding != np.roll(preceding, -1))
    )
    scan_mask = np.bincount(subtree, is_left_diverse)[subtree] > 0
    intervals = list(
        maximal_intervals(lcp[scan_mask].tolist(), preceding[scan_mask].tolist())
    )
    length, low, high = np.array(intervals, np.int64).reshape(-1, 3).T

    repeat_idx, occurrence_idx = expand_counts(high - low)
    suffix = order[scan_mask][low[repeat_idx] + occurrence_idx]
    first = np.minimum.reduceat(suffix, np.flatnonzero(occurrence_idx == 0))
    return _Occurrences(
        segment, offset, is_placeholder, suffix, length[repeat_idx], first[repeat_idx]
    )


def _sort_suffixes(
    text: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the LCP array, which holds each suffix's common prefix length with the next."""
    width = int(lengths.max())
    keys = sliding_window_view(np.pad(text, (0, width + 4)), width + 4)[starts]
    keys *= np.tri(width + 1, width + 4, -1, np.uint8)[lengths]
    # Append the length as a tiebreaker, so a suffix sorts before one that continues with zero bytes.
    keys[:, width:] = lengths.astype(">u4").view(np.uint8).reshape(-1, 4)
    order = np.argsort(keys.view(f"S{width + 4}").ravel(), kind="stable")
    keys, lengths = keys[order], lengths[order]
    mismatches = keys[1:] != keys[:-1]
    mismatches[:, width] = True
    return order, np.append(
        np.minimum(mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1])), 0
    )


def _find_outermost_occurrences(block: SegmentBlock, min_length: int) -> np.ndarray:
    """Return all occurrences of the outermost intervals. Parents come last, so take each suffix's last row."""
    occurrences = _find_occurrences(block, min_length)
    suffix, reverse_index = np.unique(occurrences.suffix[::-1], return_index=True)
    return occurrences.as_matches(
        len(occurrences.suffix) - 1 - reverse_index[~occurrences.is_stand_in[suffix]]
    )


def _find_duplicate_occurrences(block: SegmentBlock, min_length: int) -> np.ndarray:
    """Return each repeat's occurrences after the first, excluding those contained in another such occurrence."""
    occurrences = _find_occurrences(block, min_length)
    duplicates = np.flatnonzero(occurrences.suffix != occurrences.first)
    # Children come before parents, so the first row of a suffix is its longest repeat.
    suffix, index = np.unique(occurrences.suffix[duplicates], return_index=True)
    longest = duplicates[index]
    copy_id = 2 * occurrences.segment[suffix] + occurrences.is_stand_in[suffix]
    ends = (
        copy_id * 2 * min_length
        + occurrences.offset[suffix]
        + occurrences.length[longest]
    )
    return occurrences.as_matches(
        longest[np.diff(np.maximum.accumulate(ends), prepend=-1) > 0]
    )
