import math
import random

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import inner_products, queries
from tallyhouse.llm.tables import EMBEDDINGS
from tests.event_log import logged_work
from tests.llm.corpus import with_conflicting_columns
from tests.support import to_multiset, make_dataframe, write_tables

VECTORS_DDL = "vec_id bigint, vector array<bigint>"


def brute_force(query_vectors, candidates, k):
    for query_id, query in query_vectors.items():
        scores = (
            (-sum(x * y for x, y in zip(query, candidate)), vec_id)
            for vec_id, candidate in candidates.items()
        )
        top_k = sorted(pair for pair in scores if pair[1] != query_id)[:k]
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, start=1)
        )


def test_best_inner_products_matches_brute_force(spark, tmp_path):
    rng = random.Random(0)
    valid_embeddings = {
        vec_id: [rng.gauss(0, 0.2) for _ in range(8)] for vec_id in range(-45, 200)
    }
    valid_embeddings |= {vec_id: valid_embeddings[0] for vec_id in range(200, 300)} | {
        300: [0.0] * 8,
        320: [],
        340: [1.0],
        341: [-0.001] * 9,
    }
    invalid_rows = [
        (400, None),
        (420, [1.0, None]),
        (440, [math.nan]),
        (460, [math.inf]),
        (None, [9.0]),
    ]
    data_dir = write_tables(
        tmp_path,
        {
            EMBEDDINGS: [
                *valid_embeddings.items(),
                (20, valid_embeddings[20]),
                *invalid_rows,
            ]
        },
    )
    vectors = {
        vec_id: [math.floor(64 * x) for x in vector]
        for vec_id, vector in valid_embeddings.items()
    }
    expected = brute_force(
        {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 20 == 0},
        vectors,
        20,
    )
    result_df = queries.best_inner_products(spark, data_dir)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert to_multiset(result_df) == to_multiset(expected)


@pytest.mark.parametrize(
    ("k", "band_components", "scales"),
    [(3, 4, [1, 3, 50]), (900, 800, [1]), (5, 400, [2**28])],
)
def test_top_k_is_exact_with_bands_ties_and_scores_beyond_float_precision(
    spark, as_if_large, k, band_components, scales
):
    rng = random.Random(k)

    def generate_vector(scale):
        return [rng.randint(-2, 3) * scale + rng.randint(0, 1) for _ in range(4)]

    candidates = {vec_id: generate_vector(rng.choice(scales)) for vec_id in range(700)}
    query_vectors = {
        vec_id: generate_vector(rng.choice(scales)) for vec_id in range(690, 720)
    }
    input_dfs = (
        with_conflicting_columns(spark, rows.items(), VECTORS_DDL)
        for rows in (query_vectors, candidates)
    )
    assert to_multiset(
        inner_products.top_inner_products(*input_dfs, k, band_components)
    ) == to_multiset(brute_force(query_vectors, candidates, k))


def test_supports_finite_vectors_of_any_magnitude_or_dimension(spark, tmp_path):
    embeddings = {
        0: [1.0, 1.0],
        1: [5e7, 0.0],
        2: [2.0, 0.0],
        3: [1e300, -1e300],
        4: [0.0, 3.0, 1e30],
        5: [1.0, 4.0],
    }
    embeddings |= {
        6: [],
        7: [1.0],
        20: [1.0, 1.0, 0.0, *[0.5] * 20_000],
        21: [0.25] * 30_000,
        40: [0.0, 0.0],
    }
    vectors = {
        vec_id: [math.floor(64 * x) for x in vector]
        for vec_id, vector in embeddings.items()
    }
    expected = brute_force(
        {vec_id: vectors[vec_id] for vec_id in (0, 20, 40)}, vectors, 20
    )
    data_dir = write_tables(tmp_path, {EMBEDDINGS: embeddings.items()})
    assert to_multiset(queries.best_inner_products(spark, data_dir)) == to_multiset(
        expected
    )


def test_overflow_raises_only_for_returned_scores(spark):
    queries_df = make_dataframe(spark, VECTORS_DDL, [(0, [2**40])])
    candidates_df = make_dataframe(spark, VECTORS_DDL, [(1, [-(2**40)]), (2, [5])])
    assert to_multiset(
        inner_products.top_inner_products(queries_df, candidates_df, 1)
    ) == to_multiset([(0, 1, 2, 5 * 2**40)])
    with pytest.raises(Exception, match="vectors 0 and 1 does not fit"):
        inner_products.top_inner_products(queries_df, candidates_df, 2).collect()


@pytest.fixture
def waves(monkeypatch):
    """Record the number of bands processed in each search round."""
    band_counts = []
    original_tiles = inner_products._tiles
    monkeypatch.setattr(
        inner_products,
        "_tiles",
        lambda *args: band_counts.append(args[0].count()) or original_tiles(*args),
    )
    return band_counts


def test_shuffle_does_not_grow_with_band_count_when_norm_bound_prunes_nothing(
    spark, waves
):
    rng = random.Random(0)
    vectors = {vec_id: rng.choices([-1, 1], k=24) for vec_id in range(400)}
    query_vectors = {vec_id: vectors[vec_id] for vec_id in range(200)}

    def count_shuffled_rows(band_size):
        input_dfs = (
            make_dataframe(spark, VECTORS_DDL, rows.items())
            for rows in (query_vectors, vectors)
        )
        with logged_work(spark) as metrics:
            result_df = inner_products.top_inner_products(
                *input_dfs, 3, band_components=24 * band_size
            )
        assert to_multiset(result_df) == to_multiset(
            brute_force(query_vectors, vectors, 3)
        )
        return metrics.rows_shuffled

    assert count_shuffled_rows(10) < 1.25 * count_shuffled_rows(40)
    assert waves == [1, 8, 31, 1, 8, 1]


def test_score_threshold_from_one_round_prunes_later_rounds(spark, waves):
    # The largest-norm candidates are orthogonal to the query, so its score threshold is 0 after the first band.
    candidates = {
        vec_id: [0, 2000 - vec_id] if vec_id < 5 else [1000 - vec_id, 0]
        for vec_id in range(500)
    }
    query_vectors = {-1: [1, 0]}
    input_dfs = (
        make_dataframe(spark, VECTORS_DDL, rows.items())
        for rows in (query_vectors, candidates)
    )
    result_df = inner_products.top_inner_products(*input_dfs, 2, band_components=2 * 5)
    assert to_multiset(result_df) == to_multiset(
        brute_force(query_vectors, candidates, 2)
    )
    assert waves == [1, 8]


def test_bounds_prune_nearly_all_inner_products(monkeypatch):
    vectors = (
        np.random.default_rng(0).normal(size=(20_000, 16)) * np.geomspace(100, 1, 16)
    ).astype(np.int64)
    record_batch = pa.record_batch(
        {
            "vec_id": range(20_000),
            "vector": vectors.tolist(),
            "floor": [1 - 2**63] * 20_000,
        }
    )
    axes = inner_products.PrincipalAxes(16, np.eye(16), 6)
    product_counts = []
    query_vectors, band = (
        inner_products.Vectors(batch.to_struct_array(), axes)
        for batch in (record_batch[:50], record_batch)
    )
    original_products = query_vectors.products
    monkeypatch.setattr(
        query_vectors,
        "products",
        lambda *args: product_counts.append(len(args[0])) or original_products(*args),
    )
    query_batch = inner_products.QueryBatch(query_vectors, k=10)
    query_batch.visit(band)
    products = vectors[:50] @ vectors.T
    np.fill_diagonal(products, products.min())
    assert (
        query_batch.hits()["score"].to_pylist()
        == (-np.sort(-products)[query_vectors.ids, :10]).ravel().tolist()
    )
    assert sum(product_counts) < 0.01 * products.size
