"""Byte-level BPE using tiktoken and a local rank file. Rows are processed independently, with no shuffle."""

import base64
import os
import re
from collections.abc import Iterator, Sequence

import numpy as np
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import with_computed_columns
from tallyhouse.llm.columns import text_bytes

# Pre-tokenization pattern. Merges apply within each match: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Equivalent to SPLIT_PATTERN. tiktoken's regex engine pushes a backtracking entry for each repetition before a
# lookahead and fails at a million entries, so this version consumes whitespace in fixed-size blocks.
_STACK_SAFE_PATTERN = SPLIT_PATTERN.replace(
    r"\s+(?!\S)", r"(?:\s{4096})*\s{1,4096}(?!\S)"
)

# Boundaries that no match or lookahead crosses: the start of a whitespace run and, for text without
# whitespace, punctuation following a Latin letter, a digit, a kana or a common Chinese character.
_SAFE_BOUNDARY = re.compile(
    r"(?<=\S)[ \t\r\n]|(?<=[0-9A-Za-zぁ-んァ-ン一-龥])[!-/:-@、。，]"
)

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
CHUNK_CHARS = 2**14
# Capped because the vocabulary is broadcast. The largest public vocabularies are a tenth of this size.
MAX_RANK_FILE_BYTES = 2**26


def load_encoding(rank_file: str | None = None) -> tiktoken.Encoding:
    """Load an encoding, without special tokens, from a file with one base64 token and its rank per line.

    Defaults to ``DEFAULT_RANK_FILE`` in the ``TOKENIZER_DIR`` directory. The file is read on the driver and
    broadcast later, so executors do not need access to it.
    """
    rank_file = rank_file or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE
    )
    if os.path.getsize(rank_file) > MAX_RANK_FILE_BYTES:
        raise ValueError(f"{rank_file} is too large to be a vocabulary")
    with open(rank_file, "rb") as lines:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in filter(None, map(bytes.split, lines))
        }
    if any(bytes([value]) not in ranks for value in range(256)):
        raise ValueError(
            f"{rank_file} is not a byte-level vocabulary: some bytes have no rank"
        )
    return tiktoken.Encoding(
        str(rank_file),
        pat_str=_STACK_SAFE_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


def encode(
    docs: DataFrame, encoding: tiktoken.Encoding, keep: Sequence[str] = ("*",)
) -> DataFrame:
    """Return ``keep`` plus the full text's ``token_ids``. Null text has no tokens; invalid UTF-8 is read as U+FFFD."""
    broadcast_encoding = docs.sparkSession.sparkContext.broadcast(encoding)

    def tokenize(text):
        return (_encode_text(text, broadcast_encoding.value),)

    return with_computed_columns(
        docs, text_bytes(), tokenize, "token_ids array<int>", keep
    )


def decode(df: DataFrame, encoding: tiktoken.Encoding) -> DataFrame:
    """Add a ``decoded`` column with the raw bytes of ``token_ids``, which may start or end mid-character.

    The result is null if the array is null or contains a null or out-of-vocabulary ID.
    """
    broadcast_encoding = df.sparkSession.sparkContext.broadcast(encoding)

    def decode_tokens(token_ids):
        try:
            return (broadcast_encoding.value.decode_bytes(token_ids),)
        except (KeyError, OverflowError, TypeError):
            return (None,)

    return with_computed_columns(
        df, F.col("token_ids"), decode_tokens, "decoded binary"
    )


def round_trip(docs: DataFrame, encoding: tiktoken.Encoding) -> DataFrame:
    """Encode and decode each document in a single pass, returning ``doc_id``, ``token_ids`` and ``decoded``."""
    broadcast_encoding = docs.sparkSession.sparkContext.broadcast(encoding)

    def encode_and_decode(text):
        token_ids = _encode_text(text, broadcast_encoding.value)
        return token_ids, broadcast_encoding.value.decode_bytes(token_ids.tolist())

    return with_computed_columns(
        docs,
        text_bytes(),
        encode_and_decode,
        "token_ids array<int>, decoded binary",
        ["doc_id"],
    )


def split_at_safe_boundaries(text: str, chunk_size: int = CHUNK_CHARS) -> Iterator[str]:
    """Split ``text`` at the first safe boundary after every ``chunk_size`` characters, preserving its tokenization."""
    start = 0
    while boundary := _SAFE_BOUNDARY.search(text, start + chunk_size):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def _encode_text(text: bytes, encoding: tiktoken.Encoding) -> np.ndarray:
    chunks = split_at_safe_boundaries(text.decode(errors="replace"))
    return np.concatenate(
        [np.array(encoding.encode_ordinary(chunk), np.int32) for chunk in chunks]
    )
