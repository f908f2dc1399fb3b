import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.hnsw import HnswGraph
from tallyhouse.llm.vector_dedup import SearchConfig, near_duplicate_vectors
from tests.event_log import logged_work
from tests.llm.corpus import CONFLICTING_COLUMNS
from tests.support import assert_matches_sql, to_multiset, make_dataframe, settings

INPUT_DDL = "vec_id bigint, embedding array<double>, label int"


def brute_force(rows, threshold=0.93):
    groups = defaultdict(list)
    neighbours = [[] for _ in rows]
    for index, (_, vector, label) in enumerate(rows):
        if (
            label is not None
            and vector
            and None not in vector
            and all(map(math.isfinite, vector))
            and any(vector)
        ):
            groups[label, len(vector)].append(index)
    for members in map(np.array, groups.values()):
        unit_vectors = np.array(
            [
                np.divide(rows[index][1], math.hypot(*rows[index][1]))
                for index in members
            ]
        )
        for index, is_similar in zip(
            members, unit_vectors @ unit_vectors.T >= threshold
        ):
            neighbours[index] = members[is_similar & (members != index)].tolist()
    component_ids = {}
    for start in (index for index in range(len(rows)) if index not in component_ids):
        component, frontier = {start}, {start}
        while (
            frontier := {
                neighbour for index in frontier for neighbour in neighbours[index]
            }
            - component
        ):
            component |= frontier
        ids = [rows[index][0] for index in component if rows[index][0] is not None]
        component_ids |= dict.fromkeys(component, min(ids, default=None))
    return [
        (row[0], len(neighbours[i]), component_ids[i], row[0] == component_ids[i])
        for i, row in enumerate(rows)
    ]


def make_clustered_rows(n, dim, n_labels, noise_std=0.25, seed=0):
    """Generate small clusters around random centres, with cosine similarities above and below the threshold."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(n // 3, dim))
    cluster_ids = rng.integers(n // 3, size=n)
    vectors = centres[cluster_ids] + noise_std * rng.normal(size=(n, dim))
    return list(
        zip(
            rng.permutation(n).tolist(),
            vectors.tolist(),
            (cluster_ids % n_labels).tolist(),
        )
    )


def make_edge_case_rows():
    nan, inf = float("nan"), float("inf")
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [inf, 1.0]] * 2
    extreme = [
        [1e300, 1e300],
        [1e-300, 1e-300],
        [1.0, 1.0],
        [-1.0, -1.0],
        [1.0, 1.0, 0.0],
        [3.0],
        [5.0],
        [1.0] * 5000,
    ]
    # Adjacent vectors on this arc are linked but its endpoints are not, so the component requires transitive closure.
    arc = [[math.cos(0.3 * step), 0.0, 0.0, math.sin(0.3 * step)] for step in range(12)]
    rows = [
        (2**40 - i, vector, 0)
        for i, vector in enumerate(invalid + extreme + arc + extreme[-2:] * 20)
    ]
    return [
        *rows,
        rows[-1],
        (None, [2.0], 0),
        (None, [2.0], 1),
        (-5, [3.0], None),
        (-6, [3.0], None),
        (-5, [7.0], 0),
    ]


@pytest.mark.parametrize("shard_components", [2**22, 64 * 30])
def test_links_and_components_match_brute_force(
    spark, as_if_large, scalable_plans, shard_components
):
    rows = make_clustered_rows(330, 16, 2) + make_edge_case_rows()
    conflicting_columns = {
        name: F.lit("mine")
        for name in [*CONFLICTING_COLUMNS, "shard", "family"]
        if name != "label"
    }
    df = make_dataframe(spark, INPUT_DDL, rows).withColumns(
        conflicting_columns | {"node": F.create_map(F.lit(1), "label")}
    )
    result = near_duplicate_vectors(df, shard_components=shard_components)
    assert to_multiset(result.drop("recall")) == to_multiset(brute_force(rows))


@pytest.mark.parametrize("n_tasks", ["1", "8"])
def test_empty_shards_do_not_affect_links(spark, n_tasks):
    rows = [
        (10 * label + i, [1.0, i / 100], label) for label in range(3) for i in range(4)
    ]
    with settings(spark, {"spark.sql.shuffle.partitions": n_tasks}):
        result = near_duplicate_vectors(
            make_dataframe(spark, INPUT_DDL, rows), shard_components=64
        )
        assert to_multiset(result.drop("recall")) == to_multiset(brute_force(rows))


def test_beam_width_increases_when_recall_is_below_target(spark):
    rows = make_clustered_rows(6000, 48, 1)
    expected_links = {vec_id: n_links for vec_id, n_links, *_ in brute_force(rows)}

    def measure_recall(config):
        result = near_duplicate_vectors(
            make_dataframe(spark, INPUT_DDL, rows), config, shard_components=64 * 3100
        ).toArrow()
        assert all(
            n_links <= expected_links[vec_id]
            for vec_id, n_links in to_multiset(result, "vec_id", "n_links")
        )
        assert min(result["recall"].to_pylist()) >= config.min_recall
        return sum(result["n_links"].to_pylist()) / sum(expected_links.values())

    assert (
        measure_recall(SearchConfig(first_beam=2, min_recall=0))
        < 0.99
        < measure_recall(SearchConfig(first_beam=2))
    )
    assert measure_recall(SearchConfig(first_beam=2, widest_beam=2)) == 1


def test_skewed_cluster_retains_all_links_without_shuffling_pairs(spark, as_if_large):
    rng = np.random.default_rng(1)
    dense_cluster = (rng.normal(size=16) + 0.05 * rng.normal(size=(1000, 16))).tolist()
    rows = make_clustered_rows(1500, 16, 3) + [
        (2000 + i, vector, 0)
        for i, vector in enumerate(dense_cluster + dense_cluster[:1] * 500)
    ]
    with logged_work(spark) as metrics:
        result = near_duplicate_vectors(
            make_dataframe(spark, INPUT_DDL, rows), shard_components=64 * 600
        )
        cluster_rows = to_multiset(
            result.filter("vec_id >= 2000"), "n_links", "component_id"
        )
    assert cluster_rows == {
        (n_links, component): 1500
        for _, n_links, component, _ in brute_force(rows)[-1:]
    }
    assert metrics.rows_shuffled < 40 * len(rows)


def test_hnsw_graph_is_layered_and_finds_nearest_neighbours():
    vectors = np.random.default_rng(2).normal(size=(3200, 12))
    index_vectors, query_vectors = np.split(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True), [3000]
    )
    graph = HnswGraph(index_vectors)
    assert [
        (graph.links[:, layer_offset] >= 0).sum() for layer_offset in (0, 32, 48)
    ] == [3000, 188, 12]
    nodes, _ = HnswGraph(index_vectors, graph.links).nearest(query_vectors, 32)
    exact_neighbours = np.argsort(-query_vectors @ index_vectors.T, axis=1)[:, :10]
    assert (
        np.mean(
            [
                np.isin(expected, actual).mean()
                for expected, actual in zip(exact_neighbours, nodes)
            ]
        )
        > 0.98
    )


@pytest.mark.parametrize("rows", [[], [(None, None, None)], [(4, [1.0], 1)]])
def test_handles_empty_and_single_row_tables(spark, rows):
    assert to_multiset(
        near_duplicate_vectors(make_dataframe(spark, INPUT_DDL, rows))
    ) == to_multiset((*row, None) for row in brute_force(rows))


def test_near_duplicate_embeddings_match_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    result = queries.near_duplicate_embeddings(spark, data_dir).drop("recall")
    assert_matches_sql(queries.near_duplicate_embeddings, result, data_dir)
