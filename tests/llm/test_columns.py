import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import simhash, suffix_array, unigram
from tallyhouse.llm.queries import token_round_trip
from tallyhouse.llm.tables import DOCUMENTS
from tallyhouse.sources.tables import SchemaMismatch, Table
from tests.llm.corpus import TEXTS_DDL
from tests.support import to_multiset, make_dataframe, write_tables


@pytest.fixture(scope="module")
def look_alikes(spark):
    """Return two texts whose 32-bit hashes collide, as expected once a few hundred thousand texts share an id."""
    texts_df = spark.range(400_000).select(
        F.md5(F.col("id").cast("string")).alias("text")
    )
    collisions_df = (
        texts_df.groupBy(F.hash("text"))
        .agg(F.collect_list("text").alias("texts"))
        .filter(F.size("texts") == 2)
    )
    return collisions_df.first().texts


def test_hash_collision_does_not_merge_texts_with_null_ids(spark, look_alikes):
    docs_df = make_dataframe(spark, TEXTS_DDL, [(None, text) for text in look_alikes])
    assert to_multiset(simhash.drop_near_duplicates(docs_df)) == to_multiset(docs_df)
    token_counts = unigram.count_tokens(
        make_dataframe(spark, TEXTS_DDL, [(1, look_alikes[0])])
    )
    assert to_multiset(unigram.score(docs_df, token_counts), "n_known") == to_multiset(
        [(2,), (1,)]
    )


def test_remove_repeats_preserves_distinct_text_with_same_id_and_hash(
    spark, look_alikes
):
    duplicate_text, unique_text = look_alikes
    result_df = suffix_array.remove_repeats(
        make_dataframe(
            spark,
            TEXTS_DDL,
            [(1, duplicate_text), (2, duplicate_text), (2, unique_text)],
        ),
        32,
    )
    assert to_multiset(result_df, "doc_id", "kept") == to_multiset(
        [(1, duplicate_text.encode()), (2, b""), (2, unique_text.encode())]
    )


@pytest.mark.parametrize(("n_files", "bad"), [(1, 0), (2, 0), (2, 1), (40, 23)])
def test_file_missing_text_column_raises_schema_mismatch(spark, tmp_path, n_files, bad):
    mismatched_table = Table(DOCUMENTS.name, DOCUMENTS.ddl.replace("text ", "body "))
    for file_index in range(n_files):
        write_tables(
            tmp_path,
            {
                mismatched_table if file_index == bad else DOCUMENTS: [
                    {"doc_id": file_index}
                ]
            },
        )
    with pytest.raises(SchemaMismatch, match="lacks text"):
        token_round_trip(spark, str(tmp_path))
