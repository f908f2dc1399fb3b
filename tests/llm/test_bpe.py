import pytest
import regex
import tiktoken
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm import bpe, queries
from tests.llm.corpus import (
    TEXTS_DDL,
    sha256_hex,
    utf8,
    with_conflicting_columns,
    write_documents,
)
from tests.support import to_multiset, make_dataframe


@pytest.fixture(scope="module")
def encoding():
    return bpe.load_encoding()


@given(
    st.text(" \n\t\r\x1c\x85\u00a0'stlAé7.,!の一。🎬", max_size=60), st.integers(1, 9)
)
def test_chunking_at_safe_boundaries_preserves_pretokenization(text, chunk_size):
    chunks = list(bpe.split_at_safe_boundaries(text, chunk_size))
    pretokens = [
        pretoken
        for chunk in chunks
        for pretoken in regex.findall(bpe.SPLIT_PATTERN, chunk)
    ]
    assert pretokens == regex.findall(bpe.SPLIT_PATTERN, text)


@pytest.mark.parametrize(
    "text", ["some words " * 9000, "日本語の文です。" * 9000, "a,b;" * 9000], ids=len
)
def test_long_texts_are_split_into_bounded_chunks(text):
    assert max(map(len, bpe.split_at_safe_boundaries(text))) < bpe.CHUNK_CHARS + 20


def test_token_round_trip_matches_unchunked_encoding(spark, corpus_dir, texts, plain):
    expected = [
        (
            doc_id,
            len(token_ids),
            sha256_hex(" ".join(map(str, token_ids))),
            sha256_hex(utf8(text)),
        )
        for doc_id, text in texts
        for token_ids in [plain.encode_ordinary(text or "")]
    ]
    assert to_multiset(queries.token_round_trip(spark, corpus_dir)) == to_multiset(
        expected
    )


@pytest.fixture(scope="module")
def plain(encoding):
    """Build a reference encoding with the same vocabulary and the unmodified published split pattern."""
    ranks = {
        token: encoding.encode_single_token(token)
        for token in encoding.token_byte_values()
    }
    return tiktoken.Encoding(
        "plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


# Unicode versions differ on whether U+0558 is a letter.
@pytest.mark.parametrize(
    "text", ["слово7ещё'll" * 25_000 + "я" * 5000, "я\u0558'" * 90_000 + "s"], ids=len
)
def test_long_text_without_safe_boundary_matches_reference_tokens(
    spark, tmp_path, plain, text
):
    assert list(bpe.split_at_safe_boundaries(text)) == [text]
    result_df = queries.token_round_trip(spark, write_documents(tmp_path, [(1, text)]))
    assert result_df.first().ids_sha256 == sha256_hex(
        " ".join(map(str, plain.encode_ordinary(text)))
    )


@pytest.mark.parametrize("n", [1, 2, 3, 4095, 4096, 4097, 4098, 8192, 8193, 20_001])
def test_whitespace_splitting_matches_published_pattern(encoding, plain, n):
    for text in (
        "x" + (whitespace * n)[:n] + suffix
        for whitespace in ("\n", " \u00a0\n\n")
        for suffix in ("", "y", "'s")
    ):
        assert encoding.encode_ordinary(text) == plain.encode_ordinary(text)


def test_decode_restores_bytes_and_preserves_other_columns(spark, encoding):
    rows = [
        (1, "a <|endoftext|> 🎬"),
        (1, "a <|endoftext|> 🎬"),
        (None, None),
        (2, "x" + "\n" * 1_200_000 + "y"),
    ]
    docs_df = with_conflicting_columns(spark, rows)
    decoded_df = bpe.decode(
        bpe.encode(docs_df.withColumn("token_ids", F.lit("mine")), encoding), encoding
    )
    assert decoded_df.columns == [*docs_df.columns, "token_ids", "decoded"]
    assert to_multiset(decoded_df, "doc_id", "decoded", "value") == to_multiset(
        [(doc_id, utf8(text), "mine") for doc_id, text in rows]
    )


def test_decode_handles_partial_characters_and_returns_null_for_unknown_ids(
    spark, encoding
):
    first_token_id, *_ = encoding.encode_ordinary("🎬")
    tokens_df = make_dataframe(
        spark,
        "token_ids array<int>",
        [([first_token_id],), ([],), (None,), ([None],), ([-1],), ([10**6],)],
    )
    expected = [(encoding.decode_single_token_bytes(first_token_id),), (b"",)] + [
        (None,)
    ] * 4
    assert to_multiset(bpe.decode(tokens_df, encoding), "decoded") == to_multiset(
        expected
    )


def test_invalid_utf8_is_replaced(spark, encoding):
    # The text is intentionally invalid UTF-8.
    docs_df = make_dataframe(spark, TEXTS_DDL, [(1, "")]).withColumn(
        "text", F.unhex(F.lit("61FF")).cast("string")
    )
    assert to_multiset(bpe.round_trip(docs_df, encoding), "decoded") == to_multiset(
        [("a\ufffd".encode(),)]
    )


def test_rejects_vocabulary_with_missing_byte_tokens(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_encoding(str(tmp_path / "ranks"))
