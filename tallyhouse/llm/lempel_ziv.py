"""Detect passages copied from earlier documents, using word-level relative Lempel-Ziv parsing.

A document's reference is all text with a smaller ``doc_id``. ``segments`` partitions that reference into blocks,
one per anchor, and routes each document segment to the only block that can contain its windows; it would have no
long factor against any other block. A task indexes a block with a suffix automaton, document by document, and
parses each segment against the text indexed before it (Kuruppu, Puglisi and Zobel, 2010).

The parse is greedy: a factor is extended for as long as it matches the reference. That alone would miss a passage
that starts in one factor and ends in the next, so at each boundary the new factor is extended backwards as far as
the reference allows. The factors of at least ``min_words`` words then cover exactly the copied windows.

A passage repeated within one ``doc_id`` does not count as a copy. Rows with a null ``doc_id`` are ignored.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.segments import CAPACITY, WORDS, SegmentBlock, find_matches
from tallyhouse.llm.spans import remove_matches


def find_long_factors(
    docs: DataFrame, min_words: int = 50, capacity: int = CAPACITY
) -> DataFrame:
    """Return each factor's ``doc_id``, ``start`` and ``length`` in words, and its ``source`` in an earlier document.

    A long passage is returned as several overlapping factors, one for each block that contains part of it.
    """
    factors = find_matches(
        docs, WORDS, min_words, partial(_factorize_block, min_words=min_words), capacity
    )
    return factors.filter(F.col("source.doc_id") < F.col("doc_id"))


def remove_copied_passages(
    docs: DataFrame, min_words: int = 50, capacity: int = CAPACITY
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also occurs in a document with a smaller ``doc_id``.

    Returns one row per input row, with ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` of word
    positions, and the ``kept`` words joined by single spaces. A very long text is parsed in segments like any other,
    but is tokenized by a single task, which needs a few dozen times the text's size in memory.
    """
    result = remove_matches(docs, find_long_factors(docs, min_words, capacity), WORDS)
    return result.withColumnRenamed("n_units", "n_words").withColumn(
        "kept", F.col("kept").cast("string")
    )


class SuffixAutomaton:
    """A suffix automaton that accepts every word-level substring of the texts added so far.

    A state represents the substrings that share the same end positions. It stores its transitions (``_moves``), its
    maximum length (``_longest``), its suffix link (``_shorter``), and one occurrence's text id and end (``_end``).
    """

    def __init__(self):
        self._moves = [{}]
        self._longest = [0]
        self._shorter = [None]
        self._end = [None]

    def add(self, text_id: int, words: Sequence[bytes]) -> None:
        """Index a text. Its id never equals a word, so it acts as a separator that stops matches spanning texts."""
        transitions = self._moves
        max_lengths = self._longest
        suffix_links = self._shorter
        ends = self._end
        last = len(transitions) - 1
        for position, word in enumerate([*words, text_id], start=1):
            state, last = last, len(transitions)
            transitions.append({})
            max_lengths.append(max_lengths[state] + 1)
            suffix_links.append(0)
            ends.append((text_id, position))
            while (
                state is not None
                and (target := transitions[state].setdefault(word, last)) == last
            ):
                state = suffix_links[state]
            if state is None:
                continue
            if max_lengths[target] == max_lengths[state] + 1:
                suffix_links[last] = target
                continue
            # Only the target's shorter substrings also end here, so split them off into a cloned state.
            clone = len(transitions)
            transitions.append(transitions[target].copy())
            max_lengths.append(max_lengths[state] + 1)
            suffix_links.append(suffix_links[target])
            ends.append(ends[target])
            suffix_links[target] = suffix_links[last] = clone
            while state is not None and transitions[state][word] == target:
                transitions[state][word] = clone
                state = suffix_links[state]

    def factors(
        self, words: Sequence[bytes], min_words: int
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(start, length, source text id, source start)`` for each greedy factor of at least ``min_words``."""
        transitions, state, length = self._moves, 0, 0
        for position, word in enumerate([*words, None]):
            if word not in transitions[state]:
                if length >= min_words:
                    text_id, end = self._end[state]
                    yield position - length, length, text_id, end - length
                # At a boundary, keep the factor's longest suffix that is followed by the new word in the reference.
                while state and word not in transitions[state]:
                    state = self._shorter[state]
                length = self._longest[state]
            if word in transitions[state]:
                state = transitions[state][word]
                length = length + 1


def _factorize_block(block: SegmentBlock, min_words: int) -> list[tuple[int, ...]]:
    anchors = block.anchors.tolist()
    doc_ids = block.first_doc_ids.tolist()
    words = [text.split() for text in block.texts]
    # Later duplicates of a segment have the segment itself in their reference, so each is a single factor.
    factors = [
        (row, 0, len(words[row]), row, 0) for row in block.recurs.nonzero()[0].tolist()
    ]
    for _, rows in groupby(range(len(words)), anchors.__getitem__):
        reference, pending = SuffixAutomaton(), []
        for _, doc_rows in groupby(rows, doc_ids.__getitem__):
            for row in pending:
                reference.add(row, words[row])
            pending = list(doc_rows)
            factors += [
                (row, *factor)
                for row in pending
                for factor in reference.factors(words[row], min_words)
            ]
    return factors
