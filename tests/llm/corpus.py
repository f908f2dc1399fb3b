"""Small synthetic corpora with realistic defects: duplicates, shared passages, low-quality text and edge cases."""

import random
from hashlib import sha256

from tallyhouse.llm.tables import DOCUMENTS
from tests.support import make_dataframe, write_tables

TEXTS_DDL = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "ÉCOLE école İ ẞ \u00a0 \u2003 \x1c \x85 stay\u00a0whole",
    "zero \x00 bytes \x00\x00" * 30,
    "\x00" * 130,
    "🎬" * 70,
    "a" * 700,
    "la " * 400,
    "same line\n" * 40 + "same line\r\n \n \n",
]

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row value variant document start anchor digest stratum shares good level address token origin draw first n "
    "size weight count label leader item order"
).split()


def random_text(rng, n_words):
    syllables = [
        "ta",
        "ren",
        "mo",
        "sil",
        "ku",
        "é",
        "pra",
        "vo",
        "ñe",
        "ix",
        "Do",
        "ul",
    ]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + ["\n", ".  ", "\t"]) for word in words
    )


def apply_random_edits(rng, text, n_edits):
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(1000)}"
    return " ".join(words)


def make_texts(seed=0, long_words=30_000):
    """Return ``(doc_id, text)`` rows in random id order, ending with a duplicate row and two rows with null ids."""
    rng = random.Random(seed)
    originals = [random_text(rng, rng.randrange(20, 400)) for _ in range(25)]
    passage = random_text(rng, 70)
    line = random_text(rng, 14)
    long_text = random_text(rng, long_words)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *originals,
        *originals[:3],
        long_text,
        long_text[len(long_text) // 2 :] + passage,
    ]
    texts += [apply_random_edits(rng, originals[4], 2) for _ in range(12)] + [
        originals[5].replace(" ", "\n ")
    ]
    texts += [
        random_text(rng, 30) + shared + random_text(rng, 45)
        for shared in (passage, line)
        for _ in range(12)
    ]
    texts += [passage + random_text(rng, 3) + passage] + [originals[6]] * 40
    ids = rng.sample([*range(-20, 400), *range(2**40, 2**40 + 50)], len(texts))
    rows = list(zip(ids, texts))
    return [
        *rows,
        rows[2 * len(EDGE_CASE_TEXTS) + 9],
        (None, originals[7]),
        (None, None),
    ]


def with_conflicting_columns(spark, rows, ddl=TEXTS_DDL):
    extra_columns = [*CONFLICTING_COLUMNS, "`a.b`"]
    extended_rows = [(*row, *["mine"] * len(extra_columns)) for row in rows]
    return make_dataframe(
        spark,
        ", ".join([ddl, *(f"{name} string" for name in extra_columns)]),
        extended_rows,
    )


def write_documents(data_dir, rows, **extra_fields):
    documents = [
        {"doc_id": doc_id, "text": text, **extra_fields} for doc_id, text in rows
    ]
    for part in range(3):
        write_tables(data_dir, {DOCUMENTS: documents[part::3]})
    return str(data_dir)


def utf8(text):
    return (text or "").encode()


def sha256_hex(value):
    return sha256(value if isinstance(value, bytes) else value.encode()).hexdigest()
