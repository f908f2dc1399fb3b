"""Text column expressions, and helpers for passing input columns through an operator without name collisions."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII whitespace, matching Python's ``bytes.split()``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DOCUMENT_KEY_TYPE = "struct<doc_id bigint, variant bigint>"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary")


def variant_hash() -> Column:
    """Return a 64-bit hash to distinguish texts sharing a ``doc_id``. Rows matching on both are the same document."""
    return F.xxhash64(text_or_empty()).alias("variant")


def document_key() -> Column:
    """Combine ``doc_id`` and ``variant`` into a null-safe join key."""
    # Match the type read back from Parquet. A cast in the join condition would cause an extra shuffle afterwards.
    return F.struct("doc_id", variant_hash()).cast(DOCUMENT_KEY_TYPE).alias("document")


def lower_ascii(text: Column) -> Column:
    """Lowercase only the ASCII letters in ``text``."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def pack_row(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Pack all input columns into a ``row`` struct so that ``temp_cols`` can be added without name collisions."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in temp_cols.items())
    )


def unpack_row(df: DataFrame, *added_cols: str) -> DataFrame:
    """Restore the columns packed by ``pack_row`` and append ``added_cols``, replacing any with the same name."""
    passthrough_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_cols
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols), *added_cols
    )
