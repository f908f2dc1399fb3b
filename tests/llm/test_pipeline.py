import inspect
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyhouse.llm import bpe, queries
from tallyhouse.llm.staging import staged
from tallyhouse.llm.tables import DOCUMENTS, LABELLED_EMBEDDINGS, LABELS, PAGES
from tallyhouse.sources.warehouse import SourceConflict
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, with_conflicting_columns
from tests.support import to_multiset, list_file_mtimes, stopped, write_tables

ENTRY_POINTS = [
    function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
]


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    tables = DOCUMENTS, LABELS, PAGES, LABELLED_EMBEDDINGS
    return write_tables(tmp_path_factory.mktemp("empty"), dict.fromkeys(tables, ()))


@pytest.mark.parametrize("entry_point", [*ENTRY_POINTS, corpus_pipeline.run])
def test_empty_tables_produce_empty_results(spark, empty_dir, entry_point):
    assert entry_point(spark, empty_dir).collect() == []


@pytest.fixture
def odd_docs(spark, as_if_large):
    texts = [*EDGE_CASE_TEXTS, random_text(random.Random(0), 20_000)] * 2
    rows = [
        (i % len(EDGE_CASE_TEXTS) or None, text, None, None, None)
        for i, text in enumerate(texts)
    ]
    return with_conflicting_columns(spark, rows + rows, DOCUMENTS.ddl).withColumn(
        "tags", F.create_map("row", "doc_id")
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stage_preserves_input_schema(spark, empty_dir, odd_docs, stage):
    result = staged(stage(spark, odd_docs, empty_dir))
    assert result.dtypes == odd_docs.dtypes
    columns = "doc_id", "text", "row", "tags"
    assert (
        set()
        < set(to_multiset(result, *columns))
        <= set(to_multiset(odd_docs, *columns))
    )


def test_tokenization_round_trips_edge_case_rows(spark, empty_dir, odd_docs):
    encoding = bpe.load_encoding()
    encoded = corpus_pipeline.encode_tokens(spark, odd_docs, empty_dir).collect()
    decoded = [(row.doc_id, encoding.decode(row.token_ids)) for row in encoded]
    assert to_multiset(decoded) == to_multiset(
        odd_docs.select("doc_id", F.ifnull("text", F.lit("")))
    )


def test_interrupted_run_resumes_only_with_unchanged_input(spark, tmp_path):
    rng = random.Random(2)
    documents = [
        (doc_id, random_text(rng, 60), "en", "web", None) for doc_id in range(30)
    ]
    data_dir = write_tables(tmp_path / "in", {DOCUMENTS: documents[1:], LABELS: []})
    out_dir = tmp_path / "out"
    with stopped(at_publish=3):
        corpus_pipeline.run(spark, data_dir, str(out_dir))
    mtimes_before = list_file_mtimes(out_dir / "simhash_near_dedup")
    assert not corpus_pipeline.run(spark, data_dir, str(out_dir)).isEmpty()
    assert mtimes_before and mtimes_before == list_file_mtimes(
        out_dir / "simhash_near_dedup"
    )
    with pytest.raises(SourceConflict, match="other documents"):
        corpus_pipeline.run(
            spark, write_tables(data_dir, {DOCUMENTS: documents[:1]}), str(out_dir)
        )


def test_pipeline_applies_all_stages(spark, tmp_path):
    rng = random.Random(1)
    clean_texts = {doc_id: random_text(rng, 60) for doc_id in range(400)}
    # The email address is synthetic test data.
    texts = {
        doc_id: text + "write to ann@mail.example.org" * (doc_id % 2)
        for doc_id, text in clean_texts.items()
    }
    texts |= {1000 + i: texts[i].replace(" ", "  ") for i in range(100)}
    texts |= {
        2000 + i: random_text(rng, 60).replace(" ", "### ") for i in range(60)
    } | {3000: None, 3001: "la " * 50}
    documents = [
        (doc_id, text, "en", "large" if doc_id % 10 else "small", None)
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, int(doc_id < 2000)) for doc_id in texts if doc_id < 2030]

    encoded = corpus_pipeline.run(
        spark, write_tables(tmp_path, {DOCUMENTS: documents, LABELS: labels})
    ).collect()
    encoding = bpe.load_encoding()
    for row in encoded:
        assert encoding.decode(row.token_ids) == clean_texts[
            row.doc_id
        ] + "write to [EMAIL]" * (row.doc_id % 2)
        assert row.n_tokens == len(row.token_ids)
    assert len(encoded) == pytest.approx(400, rel=0.15)
    assert sum(row.source == "small" for row in encoded) == pytest.approx(100, rel=0.3)
