"""Exact counts of selected phrases in a corpus, computed in one pass that shuffles only those phrases.

Text is lower-cased (ASCII only) and split into clauses at line breaks and at ``.,;:!?``. A phrase is a sequence of
words within a clause, tokenized on spaces and tabs and joined by single spaces. A phrase table has the columns
``lang``, ``phrase``, ``size`` (in words) and ``a`` (the count).

Tasks select the phrases to count with a Bloom filter, whose size is fixed however many phrases it holds. A false
positive admits an extra phrase, but with all of its occurrences, so every returned count is exact.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator
from itertools import repeat
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import Batches, map_batches
from tallyhouse.llm.staging import staged

# Each Bloom filter takes 8 MB.
BLOOM_FILTER_BITS = 2**26

_CLAUSE_DELIMITERS = b".,;:!?\n\v\f\r"
_CLAUSE_DELIMITER_PATTERN = re.compile(b"[%s]" % _CLAUSE_DELIMITERS)
_NORMALIZATION_TABLE = bytes.maketrans(
    f"{ascii_uppercase}\t".encode() + _CLAUSE_DELIMITERS,
    f"{ascii_lowercase} ".encode() + b"\n" * len(_CLAUSE_DELIMITERS),
)
# The seed of Spark's ``xxhash64``, which hashes each subsequent argument using the previous hash as the seed.
_SEED = 42
_CHUNK_BYTES = 2**21
_ROWS_PER_BATCH = 2**16
_COUNTS_DDL = "lang binary, phrase binary, size int, a bigint"


def phrase_prefix(n_words: Column) -> Column:
    """Return the first ``n_words`` words of ``phrase``."""
    return F.call_function("substring_index", F.col("phrase"), F.lit(" "), n_words)


def phrase_suffix(n_words: Column) -> Column:
    """Return the last ``n_words`` words of ``phrase``."""
    return phrase_prefix(-n_words)


def build_bloom_filter(
    phrases: DataFrame, n_bits: int = BLOOM_FILTER_BITS
) -> Broadcast:
    """Broadcast a Bloom filter of ``phrases``. ``n_bits``, a power of two of at least 64, bounds the data collected."""

    def mix_word_hash(key: Column, position: Column) -> Column:
        word_hash = F.xxhash64(
            "lang", F.substring_index(phrase_prefix(position + 1), " ", -1)
        )
        return key.bitwiseXOR(
            F.call_function("shiftrightunsigned", word_hash, _position_shift(position))
        )

    key = F.aggregate(
        F.sequence(F.lit(0), F.col("size") - 1), F.lit(0).cast("bigint"), mix_word_hash
    )
    bit_indices = phrases.select(key.bitwiseAND(n_bits - 1).alias("place"))
    masks = (
        bit_indices.groupBy(F.expr("place div 64"))
        .agg(F.expr("bit_or(shiftleft(1L, int(place % 64)))"))
        .toArrow()
    )
    bits = np.zeros(n_bits // 64, "<i8")
    bits[masks[0].to_numpy()] = masks[1].to_numpy()
    return phrases.sparkSession.sparkContext.broadcast(bits.view(np.uint8))


def count_words(texts: DataFrame, min_count: int) -> DataFrame:
    """Count words occurring at least ``min_count`` times per ``lang``. The empty phrase (size 0) counts all words."""

    def count_chunk(chunk: TokenizedChunk) -> Batches:
        yield from chunk.rows(pa.array([b""]), 0, pa.array([len(chunk.ids)]))
        yield from chunk.rows(chunk.vocabulary, 1, pa.array(np.bincount(chunk.ids)))

    return _count_phrases(texts, count_chunk, min_count)


def count_extensions(
    texts: DataFrame,
    frontier: Broadcast,
    sizes: Collection[int],
    frequent: Broadcast,
    min_count: int,
) -> DataFrame:
    """Count one-word extensions, left or right, of ``frontier`` phrases, keeping those that reach ``min_count``.

    Args:
        sizes: The sizes of the frontier's phrases.
        frequent: A Bloom filter of all words that reach ``min_count`` and, unless the frontier holds single words,
            all such bigrams. A phrase containing any other word or bigram cannot reach it, and is not shuffled.
    """

    def count_chunk(chunk: TokenizedChunk) -> Batches:
        keys = hashes = chunk.word_hashes()
        is_candidate = np.ones(len(keys), bool)
        for size in range(1, max(sizes) + 1):
            if size <= 2:
                is_candidate &= _might_contain(frequent.value, keys)
            is_candidate = is_candidate[:-1] & is_candidate[1:] & chunk.continues[size:]
            if size in sizes:
                starts = np.flatnonzero(is_candidate)
                matched = _might_contain(frontier.value, keys[starts]) | _might_contain(
                    frontier.value, keys[starts + 1]
                )
                yield from chunk.count(starts[matched], size + 1)
            keys = keys[:-1] ^ (hashes[size:] >> np.uint64(_position_shift(size)))

    return _count_phrases(texts, count_chunk, min_count)


class TokenizedChunk:
    """Complete clauses of one language, encoded as word ``ids``. ``continues`` is false for a clause's first word."""

    def __init__(self, lang: bytes, texts: list[bytes]):
        data = np.frombuffer(
            b"\n".join([b"", *texts, b""]).translate(_NORMALIZATION_TABLE), np.uint8
        )
        is_break = data == ord("\n")
        in_word = ~is_break & (data != ord(" "))
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts, ends = boundaries[::2], boundaries[1::2]
        offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data[in_word])]
        words = pa.Array.from_buffers(
            pa.binary(), len(starts), buffers
        ).dictionary_encode()

        continues = np.ones(len(starts) + 1, bool)
        continues[np.searchsorted(starts, np.flatnonzero(is_break))] = False
        self.lang = lang
        self.vocabulary = words.dictionary
        self.continues = continues[:-1]
        self.ids = words.indices.to_numpy()

    def word_hashes(self) -> np.ndarray:
        """Return Spark's ``xxhash64(lang, word)`` for each word, in order."""
        seeds = repeat(xxhash.xxh64_intdigest(self.lang, _SEED))
        distinct = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh64_intdigest, distinct, seeds), np.uint64)[
            self.ids
        ]

    def count(self, starts: np.ndarray, size: int) -> Batches:
        """Count the occurrences of each distinct ``size``-word phrase that begins at ``starts``."""
        ngrams = pa.table(
            {str(position): self.ids[starts + position] for position in range(size)}
        )
        distinct = ngrams.group_by(ngrams.column_names, use_threads=False).aggregate(
            [([], "count_all")]
        )
        words = (
            self.vocabulary.take(distinct[name].combine_chunks())
            for name in ngrams.column_names
        )
        return self.rows(
            pc.binary_join_element_wise(*words, b" "), size, distinct["count_all"]
        )

    def rows(self, phrases: pa.Array, size: int, counts: pa.Array) -> Batches:
        """Convert phrases and their counts to record batches with the phrase table schema."""
        lang, size = (
            pa.repeat(value, len(phrases))
            for value in (self.lang, pa.scalar(size, pa.int32()))
        )
        return pa.table(
            [lang, phrases, size, counts], ["lang", "phrase", "size", "a"]
        ).to_batches(_ROWS_PER_BATCH)


def _count_phrases(
    texts: DataFrame, count_chunk: Callable[[TokenizedChunk], Batches], min_count: int
) -> DataFrame:
    def count_partition(batches):
        for chunk in _iter_chunks(batches):
            yield from count_chunk(chunk)

    counts = map_batches(
        texts.selectExpr("binary(lang) AS lang", "binary(text) AS text"),
        count_partition,
        _COUNTS_DDL,
    )
    phrases = counts.selectExpr(
        "string(lang) AS lang", "string(phrase) AS phrase", "size", "a"
    )
    return staged(
        phrases.groupBy("lang", "phrase", "size")
        .agg(F.sum("a").alias("a"))
        .filter(F.col("a") >= min_count)
    )


def _iter_chunks(batches: Batches) -> Iterator[TokenizedChunk]:
    buffers, buffered_bytes = defaultdict(list), 0
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            for part in _split_text(text):
                buffers[lang].append(part)
                buffered_bytes += len(part) + 1
                if buffered_bytes >= _CHUNK_BYTES:
                    yield from map(TokenizedChunk, buffers, buffers.values())
                    buffers, buffered_bytes = defaultdict(list), 0
    yield from map(TokenizedChunk, buffers, buffers.values())


def _split_text(text: bytes) -> Iterator[bytes]:
    """Split a text into parts of about ``_CHUNK_BYTES``, only at clause boundaries so that no phrase is split."""
    start = 0
    while delimiter := _CLAUSE_DELIMITER_PATTERN.search(text, start + _CHUNK_BYTES):
        yield text[start : delimiter.start()]
        start = delimiter.end()
    yield text[start:]


def _might_contain(bloom_filter: np.ndarray, keys: np.ndarray) -> np.ndarray:
    bit_indices = keys.view(np.int64) & (8 * len(bloom_filter) - 1)
    return (
        bloom_filter[bit_indices >> 3] >> (bit_indices & 7).astype(np.uint8) & 1
    ).view(bool)


def _position_shift(position: Column | int) -> Column | int:
    """Return the bit shift for the word hash at ``position``, which makes the phrase hash sensitive to word order."""
    return position * 9 % 37
