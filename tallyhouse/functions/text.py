"""Normalization, comparison and formatting of user-entered text."""

import re
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions import column

# Unicode's three blocks of combining diacritics. Excludes vowel signs and voicing marks, which distinguish words.
_ACCENT = "[\u0300-\u036f\u1ab0-\u1aff\u1dc0-\u1dff]"
_LETTER_ACCENTS = rf"(?<=\p{{L}}){_ACCENT}+"


@cache
def _build_unaccent_mapping() -> tuple[str, str]:
    """Return the precomposed lowercase accented letters and their base letters, as strings for ``translate``."""
    base_letters = {
        "ς": "σ"
    }  # Lowercasing picks between the two sigmas by position in the word.
    for letter in map(chr, range(0xC0, 0x10000)):
        decomposed = unicodedata.normalize("NFD", letter)
        if (
            decomposed[1:]
            and decomposed[0].isalpha()
            and letter == letter.lower()
            and re.fullmatch(f"{_ACCENT}+", decomposed[1:])
        ):
            base_letters[letter] = decomposed[0]
    return "".join(base_letters), "".join(base_letters.values())


def normalize_text(text: Column | str) -> Column:
    """Lowercase text and strip accents from its letters to build a key for matching, grouping and sorting.

    Whitespace and all other differences are preserved. Unlike a collated column, the key is a plain string, so it
    sorts by code point and Spark can hash it. Accent removal is skipped for ASCII text.
    """
    text = column(text)
    lowercased = F.lower(text)
    unaccented = F.translate(
        F.regexp_replace(lowercased, _LETTER_ACCENTS, ""), *_build_unaccent_mapping()
    )
    return F.when(F.octet_length(text) == F.length(text), lowercased).otherwise(
        unaccented
    )


def normalize_text_sql(expr: str) -> str:
    """Return the SQL equivalent of ``normalize_text`` applied to a SQL expression."""
    accented, unaccented = _build_unaccent_mapping()
    return f"translate(regexp_replace(lower({expr}), r'{_LETTER_ACCENTS}', ''), '{accented}', '{unaccented}')"


def equals_normalized(text: Column | str, literal: str) -> Column:
    """Check whether ``text`` equals ``literal``, ignoring case and accents. Returns null for null text."""
    return normalize_text(text) == normalize_text(F.lit(literal))


def format_template(template: str, *values: Column | str) -> Column:
    """Replace each ``{}`` placeholder in ``template`` with a column value. Returns null if any value is null."""
    prefix, *suffixes = template.split("{}")
    parts = [F.lit(prefix)]
    for value, suffix in zip(values, suffixes, strict=True):
        parts += [column(value).cast("string"), F.lit(suffix)]
    return F.concat(*parts)
