import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyhouse.sources.loading import load_rows
from tallyhouse.sources.scratch import (
    materialize,
    create_scratch_folder,
    short_lived_scratch,
)
from tallyhouse.sources.snapshot import IDS_PER_PARTITION
from tallyhouse.sources.tables import CatalogSource, FolderSource, SchemaMismatch, Table
from tallyhouse.sources.warehouse import (
    MANIFEST_FILE,
    ConcurrentChange,
    Warehouse,
    open_tables,
)
from tests.support import (
    to_multiset,
    list_file_mtimes,
    make_dataframe,
    settings,
    stopped,
    write_tables,
)

ITEMS = Table("items", "id bigint, label string", key=("id",))
NOTES = Table("notes", "note_id bigint, n bigint", serial="note_id")
LOG = Table("log", "n bigint")
TAGS = Table(
    "tags",
    "tag_id bigint, item_id bigint, text string",
    key=("tag_id",),
    serial="tag_id",
    required=("text",),
    max_lengths={"text": 3},
    parents={"item_id": ITEMS},
)


@pytest.fixture
def source_dir(spark, tmp_path):
    return write_tables(
        tmp_path / "source data", {ITEMS: [(1, "a"), (2, "b"), (3, None)]}
    )


@pytest.fixture
def warehouse(spark, tmp_path, source_dir):
    return Warehouse(spark, tmp_path / "ware house", source_dir)


def write_and_publish(warehouse, method_name, *args):
    txn = warehouse.begin()
    getattr(txn, method_name)(*args)
    txn.publish()


def make_notes(spark, *values):
    return make_dataframe(spark, "n bigint", [(value,) for value in values])


def test_interrupted_transaction_commits_nothing_and_retries_are_idempotent(
    spark, warehouse
):
    def run_job():
        txn = warehouse.begin("job", "monday")
        if not txn.done:
            txn.merge(ITEMS, make_dataframe(spark, ITEMS, [(1, "new")]))
            txn.append(NOTES, make_notes(spark, 7))
            txn.publish()

    with stopped():
        run_job()
    assert to_multiset(warehouse.read(ITEMS)) == to_multiset(
        [(1, "a"), (2, "b"), (3, None)]
    )
    assert warehouse.read(NOTES).isEmpty()

    run_job()
    run_job()
    reopened = open_tables(spark, warehouse.root)
    assert to_multiset(reopened.read(ITEMS)) == to_multiset(
        [(1, "new"), (2, "b"), (3, None)]
    )
    assert to_multiset(reopened.read(NOTES), "n") == to_multiset([(7,)])


def test_last_write_wins_per_key_and_table_remains_plain_parquet(spark, warehouse):
    with settings(spark, {IDS_PER_PARTITION: "2"}):
        upserts_df = make_dataframe(
            spark, ITEMS, [(1, None), (4, "d"), (-(2**63), "low")]
        )
        write_and_publish(
            warehouse,
            "merge",
            ITEMS,
            upserts_df,
            make_dataframe(spark, "id bigint", [(2,)]),
        )
    write_and_publish(
        warehouse, "append", ITEMS, make_dataframe(spark, ITEMS, [(2, "back")])
    )
    write_and_publish(
        warehouse,
        "merge",
        ITEMS,
        None,
        make_dataframe(spark, "id bigint", [(4,), (99,)]),
    )
    expected = to_multiset([(-(2**63), "low"), (1, None), (2, "back"), (3, None)])
    assert (
        to_multiset(warehouse.read(ITEMS))
        == to_multiset(spark.read.parquet(*warehouse.folders(ITEMS)))
        == expected
    )


def test_small_batches_rewrite_only_affected_partitions_and_do_not_grow_manifest(
    spark, warehouse
):
    def read_manifest_structure():
        return json.loads(
            Path(warehouse.root.removeprefix("file:"), MANIFEST_FILE).read_text(),
            parse_int=lambda _: 0,
        )

    def run_batch(batch_id):
        txn = warehouse.begin("batch", batch_id)
        if not txn.done:
            txn.merge(ITEMS, make_dataframe(spark, ITEMS, [(300 + batch_id, "new")]))
            txn.append(LOG, make_notes(spark, batch_id))
            txn.publish()
        return read_manifest_structure() | {"last_run": None}

    with settings(spark, {IDS_PER_PARTITION: "100"}):
        write_and_publish(warehouse, "replace", ITEMS, spark.range(400))
    folders_before = set(warehouse.folders(ITEMS))
    manifest_structures = [run_batch(batch_id) for batch_id in [*range(40), 0, 39]]
    assert manifest_structures[0] == manifest_structures[-1]
    assert (
        len(folders_before) == 4
        and len(folders_before & set(warehouse.folders(ITEMS))) == 3
    )
    assert to_multiset(warehouse.read(ITEMS), "label") == {("new",): 40, (None,): 360}
    assert to_multiset(warehouse.read(LOG)) == to_multiset(zip(range(40)))


def test_rows_from_interrupted_append_are_never_visible(spark, warehouse):
    write_and_publish(warehouse, "append", LOG, make_notes(spark, 1))
    with stopped():
        write_and_publish(warehouse, "append", LOG, make_notes(spark, 2))
    write_and_publish(warehouse, "append", LOG, make_notes(spark, 3))
    assert to_multiset(warehouse.read(LOG)) == to_multiset([(1,), (3,)])


def test_empty_changes_write_nothing(spark, warehouse, tmp_path):
    write_and_publish(warehouse, "append", NOTES, make_notes(spark, 1))
    mtimes_before = list_file_mtimes(tmp_path)
    write_and_publish(warehouse, "append", NOTES, make_notes(spark))
    write_and_publish(warehouse, "merge", ITEMS, make_dataframe(spark, ITEMS, []))
    write_and_publish(warehouse, "delete_where", NOTES, F.col("n") > 1)
    assert list_file_mtimes(tmp_path) == mtimes_before


def test_schema_evolution_adds_and_preserves_new_columns(spark, warehouse):
    write_and_publish(
        warehouse,
        "merge",
        ITEMS,
        make_dataframe(spark, "id bigint, size int", [(1, 5)]),
    )
    write_and_publish(
        warehouse, "append", ITEMS, make_dataframe(spark, ITEMS, [(4, "d")])
    )
    assert to_multiset(warehouse.read(ITEMS)) == to_multiset(
        [(1, None, 5), (2, "b", None), (3, None, None), (4, "d", None)]
    )


def test_write_rejects_column_type_change(spark, warehouse):
    with pytest.raises(SchemaMismatch, match="cannot write id:double to id:bigint"):
        write_and_publish(
            warehouse, "append", ITEMS, make_dataframe(spark, "id double", [(0.5,)])
        )


def test_rows_can_be_appended_to_a_partitioned_source(spark, tmp_path):
    make_dataframe(spark, ITEMS, [(1, "a"), (2, "b")]).write.partitionBy(
        "label"
    ).parquet(str(tmp_path / "items.parquet"))
    warehouse = Warehouse(spark, tmp_path / "out", tmp_path)
    write_and_publish(
        warehouse, "append", ITEMS, make_dataframe(spark, ITEMS, [(3, "c")])
    )
    write_and_publish(warehouse, "delete_where", ITEMS, F.col("id") == 1)
    assert to_multiset(warehouse.read(ITEMS)) == to_multiset([(2, "b"), (3, "c")])
    assert FolderSource(spark, str(tmp_path)).read(ITEMS).count() == 2


def test_delete_rewrites_only_affected_folders_and_ids_are_not_reused(spark, warehouse):
    write_and_publish(warehouse, "append", NOTES, make_notes(spark, 1, 2))
    write_and_publish(warehouse, "append", NOTES, make_notes(spark, None, 30, 40))
    unaffected_folder, affected_folder = warehouse.folders(NOTES)
    used_ids = [note_id for (note_id,) in to_multiset(warehouse.read(NOTES), "note_id")]
    assert len(used_ids) == 5

    write_and_publish(warehouse, "delete_where", NOTES, F.col("n") > 10)
    write_and_publish(warehouse, "append", NOTES, make_notes(spark, 5))
    assert {unaffected_folder, affected_folder} & set(warehouse.folders(NOTES)) == {
        unaffected_folder
    }
    assert to_multiset(warehouse.read(NOTES), "n") == to_multiset(
        [(1,), (2,), (None,), (5,)]
    )
    assert warehouse.read(NOTES).filter("n = 5").first().note_id > max(used_ids)


def test_concurrent_writer_is_rejected(spark, warehouse):
    first_txn = warehouse.begin()
    second_txn = warehouse.begin()
    first_txn.append(ITEMS, make_dataframe(spark, ITEMS, [(4, "d")]))
    second_txn.append(NOTES, make_notes(spark, 1))
    first_txn.publish()
    with pytest.raises(ConcurrentChange):
        second_txn.publish()
    assert [warehouse.read(table).count() for table in (ITEMS, NOTES)] == [4, 0]


def test_transaction_rejects_second_merge_into_same_table(spark, warehouse):
    txn = warehouse.begin()
    txn.merge(ITEMS, make_dataframe(spark, ITEMS, [(1, "x")]))
    with pytest.raises(ValueError, match="twice"):
        txn.merge(ITEMS, make_dataframe(spark, ITEMS, [(1, "y")]))


def test_load_quarantines_invalid_rows_with_first_violated_constraint(spark, warehouse):
    first_batch = [
        (1, 1, "a"),
        (1, 1, "a"),
        (2, None, "🎬🎬🎬"),
        (None, 9, None),
        (3, 9, None),
        (4, 1, "long"),
        (5, 9, "e"),
    ]
    load_rows(warehouse, TAGS, make_dataframe(spark, TAGS, first_batch), "first")
    load_rows(warehouse, TAGS, make_dataframe(spark, TAGS, first_batch), "first")
    load_rows(
        warehouse,
        TAGS,
        make_dataframe(spark, TAGS, [(2, 2, "z"), (4, 1, "d")]),
        "second",
    )
    assert to_multiset(warehouse.read(TAGS)) == to_multiset(
        [(1, 1, "a"), (2, None, "🎬🎬🎬"), (4, 1, "d")]
    )
    assert to_multiset(
        warehouse.read(TAGS.quarantine), "tag_id", "violation"
    ) == to_multiset(
        [
            (1, "repeated"),
            (None, "null_key"),
            (3, "null_text"),
            (4, "long_text"),
            (5, "unknown_item"),
            (2, "repeated"),
        ]
    )


def test_load_generates_surrogate_keys_for_rows_without_ids(spark, warehouse):
    load_rows(warehouse, TAGS, make_dataframe(spark, TAGS, [(40, 1, "a")]), "first")
    load_rows(
        warehouse,
        TAGS,
        make_dataframe(spark, "item_id bigint, text string", [(1, "b"), (1, "b")]),
        "second",
    )
    ids = sorted(tag_id for (tag_id,) in to_multiset(warehouse.read(TAGS), "tag_id"))
    assert len(ids) == 3 and ids[0] == 40


def test_schema_mismatch_is_rejected(spark, source_dir):
    with pytest.raises(
        SchemaMismatch,
        match="id should be int, is bigint; size should be int, is missing",
    ):
        FolderSource(spark, source_dir).read_verified(
            Table("items", "id int, size int")
        )


def test_tables_can_be_read_from_a_catalog(spark):
    make_dataframe(
        spark, "ID int, other int, label string", [(1, 2, "a")]
    ).write.saveAsTable("default.items")
    items_df = ITEMS.verify(CatalogSource(spark, "default").read(ITEMS))
    assert to_multiset(items_df) == to_multiset([(1, "a")])


def test_scratch_uses_checkpoint_dir_and_short_lived_folders_are_cleaned_up(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    materialized_df = materialize(spark.range(3))
    with short_lived_scratch():
        folder = create_scratch_folder(spark)
        assert (
            folder.startswith(checkpoint_dir)
            and Path(folder.removeprefix("file:")).is_dir()
        )
    assert not Path(folder.removeprefix("file:")).exists()
    assert materialized_df.count() == 3
