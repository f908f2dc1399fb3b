import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import merkle, queries
from tallyhouse.llm.tables import DOCUMENTS
from tallyhouse.sources.warehouse import SourceConflict
from tests.event_log import logged_work
from tests.llm.corpus import EDGE_CASE_TEXTS, sha256_hex, with_conflicting_columns
from tests.support import to_multiset, make_dataframe, write_tables


def leaf_hash(row):
    return sha256_hex(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_reference_tree(nodes, arity):
    """Return the Merkle root and each node's inclusion proof as (left siblings, right siblings) per level."""
    proofs, span = [[] for _ in nodes], 1
    while len(nodes) > 1:
        for index, proof in enumerate(proofs):
            position = index // span
            group_start = position - position % arity
            proof.append(
                (nodes[group_start:position], nodes[position + 1 : group_start + arity])
            )
        nodes, span = [
            sha256_hex("".join(nodes[i : i + arity]))
            for i in range(0, len(nodes), arity)
        ], span * arity
    return nodes[0], proofs


def brute_force(rows, arity=3):
    """Return the expected Merkle root and a ``(row, subroot, proof)`` tuple for each row."""
    by_source = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], leaf_hash(row))
    ):
        by_source[row[1]].append(row)
    sources = sorted(
        by_source, key=lambda source: (source is not None, (source or "").encode())
    )
    trees = [
        build_reference_tree([leaf_hash(row) for row in by_source[source]], arity)
        for source in sources
    ]
    root, subroot_proofs = build_reference_tree(
        [subroot for subroot, _ in trees], arity
    )
    return root, [
        (row, subroot, proof + subroot_proof)
        for source, (subroot, proofs), subroot_proof in zip(
            sources, trees, subroot_proofs
        )
        for row, proof in zip(by_source[source], proofs)
    ]


def make_rows(source_sizes):
    """Generate ``merkle.FIELDS`` rows, adding a null ID, a duplicate row and a duplicate ID to the largest source."""
    rng = random.Random(5)
    names = [
        "web",
        None,
        "",
        "+",
        "Z",
        "é",
        "ｚ",
        "🎬",
        *map(str, range(len(source_sizes))),
    ]
    sources = [name for name, size in zip(names, source_sizes) for _ in range(size)]
    ids = rng.sample([*range(-50, 5000), 2**40], len(sources))
    rows = [
        (
            doc_id,
            source,
            rng.choice(["en", "", None]),
            rng.choice([7, -1, None]),
            rng.choice(EDGE_CASE_TEXTS),
        )
        for doc_id, source in zip(ids, sources)
    ]
    return [*rows, rows[0], (None, *rows[0][1:]), (*rows[0][:4], "long\n" * 300_000)]


DOCUMENTS_DDL = "doc_id bigint, source string, lang string, n_chars bigint, text string"


def assert_equals_brute_force(manifest, rows, arity=3):
    root, entries = brute_force(rows, arity)
    actual = [
        (
            row.doc_id,
            row.source,
            row.leaf,
            row.subroot,
            str([tuple(step) for step in row.proof]),
            row.verified,
        )
        for row in merkle.verify(manifest.entries, root).collect()
    ]
    assert manifest.root == root
    assert to_multiset(actual) == to_multiset(
        (*row[:2], leaf_hash(row), subroot, str(proof), True)
        for row, subroot, proof in entries
    )
    assert to_multiset(manifest.subroots) == to_multiset(
        {(row[1], subroot) for row, subroot, _ in entries}
    )


@pytest.mark.parametrize(
    ("arity", "tile_rows"), [(3, 9), (2, 4), (5, 5), (3, merkle.TILE_ROWS)]
)
def test_tree_is_independent_of_tile_size(spark, as_if_large, arity, tile_rows):
    rows = make_rows([241, 1, 2, 3, 4, 9, 10, 27, 28, 82])
    docs = with_conflicting_columns(spark, rows, DOCUMENTS_DDL).repartition(3)
    assert_equals_brute_force(
        merkle.build_manifest(docs, arity=arity, tile_rows=tile_rows), rows, arity
    )


@pytest.mark.parametrize("rows", [[(None,) * 5], make_rows([1])])
def test_single_row_or_source_hash_is_the_root(spark, rows):
    assert_equals_brute_force(
        merkle.build_manifest(make_dataframe(spark, DOCUMENTS_DDL, rows)), rows
    )


def test_empty_table_has_no_root(spark):
    manifest = merkle.build_manifest(make_dataframe(spark, DOCUMENTS_DDL, []))
    assert (
        manifest.root is None
        and manifest.entries.isEmpty()
        and manifest.subroots.isEmpty()
    )


def test_manifest_preserves_extra_columns_and_partitions_by_tile(spark, as_if_large):
    docs = with_conflicting_columns(spark, make_rows([30]), DOCUMENTS_DDL).withColumn(
        "tags", F.create_map(F.lit("a"), "doc_id")
    )
    with logged_work(spark) as metrics:
        entries = merkle.build_manifest(docs, keep=["*"], tile_rows=3).entries.toArrow()
    assert (
        entries.schema.names == [*docs.columns, "leaf", "subroot", "proof"]
        and len(entries) == 33
    )
    assert "tile" in metrics.shuffle_keys and not any(
        "Python" in step or "Arrow" in step for step in metrics.steps
    )


def test_verification_against_stored_manifest_flags_only_modified_rows(spark, tmp_path):
    rows = [dict(zip(merkle.FIELDS, row)) for row in make_rows([20, 5])[:25]]
    manifest = queries.dataset_manifest(
        spark, write_tables(tmp_path, {DOCUMENTS: rows})
    )
    rows[3]["text"], rows[22]["lang"] = "changed for the test", "xx"
    modified_df = make_dataframe(spark, DOCUMENTS, rows).join(
        manifest.select("doc_id", "proof"), "doc_id"
    )
    result = merkle.verify(modified_df, manifest.first().root, merkle.leaf_hash())
    assert to_multiset(result.filter("NOT verified"), "doc_id") == to_multiset(
        [rows[3], rows[22]], "doc_id"
    )


def make_leaf_entries(spark, rows):
    return make_dataframe(
        spark,
        "doc_id bigint, source string, leaf string",
        [(*row[:2], leaf_hash(row)) for row in rows],
    )


def test_audit_reports_status_of_each_doc_id(spark):
    def make_row(doc_id, text="a", source="web"):
        return doc_id, source, "en", 1, text

    unchanged = [
        make_row(None, None, None),
        make_row(1, "long\n" * 300_000),
        make_row(2),
        make_row(2),
    ]
    listed = [
        *unchanged,
        make_row(3, None),
        make_row(4),
        make_row(5),
        make_row(6),
        make_row(6),
        make_row(7),
    ]
    delivered = [
        *unchanged,
        make_row(3, ""),
        make_row(4, source="books"),
        make_row(6),
        make_row(7),
        make_row(7),
        make_row(8),
    ]
    docs = make_dataframe(spark, DOCUMENTS_DDL, delivered).withColumns(
        dict.fromkeys(["leaf", "status", "n_listed"], F.lit("mine"))
    )
    assert to_multiset(
        merkle.audit_delivery(
            docs, make_leaf_entries(spark, listed), brute_force(listed)[0]
        )
    ) == to_multiset(
        [
            (None, 1, 1, 1, "intact"),
            (1, 1, 1, 1, "intact"),
            (2, 2, 2, 2, "intact"),
            (3, 1, 1, 0, "altered"),
            (4, 1, 1, 0, "altered"),
            (5, 1, 0, 0, "missing"),
            (6, 2, 1, 1, "missing"),
            (7, 1, 2, 1, "surplus"),
            (8, 0, 1, 0, "surplus"),
        ]
    )


def test_audit_detects_row_dropped_from_both_data_and_manifest(spark):
    rows = [(doc_id, "web", "en", 1, "a") for doc_id in range(3)]
    with pytest.raises(SourceConflict, match="root"):
        merkle.audit_delivery(
            make_dataframe(spark, DOCUMENTS_DDL, rows[1:]),
            make_leaf_entries(spark, rows[1:]),
            brute_force(rows)[0],
        )


def test_audit_of_empty_input_is_empty(spark):
    assert merkle.audit_delivery(
        make_dataframe(spark, DOCUMENTS_DDL, []), make_leaf_entries(spark, []), None
    ).isEmpty()
