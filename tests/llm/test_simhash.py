import random
from itertools import combinations

import pytest
import xxhash

from tallyhouse.llm import queries, simhash
from tallyhouse.llm.components import connected_components
from tests.llm.corpus import (
    apply_random_edits,
    random_text,
    utf8,
    with_conflicting_columns,
    write_documents,
)
from tests.support import to_multiset, make_dataframe


def reference_fingerprint(text):
    words = utf8(text).lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


def pairs_within_hamming_distance(fingerprints, max_distance):
    return {
        (a, b)
        for a, b in combinations(sorted(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    }


def test_near_duplicates_match_brute_force(spark, tmp_path, texts):
    rng = random.Random(0)
    revisions = [random_text(random.Random(1), 1500)]
    while len(revisions) < 40:
        revisions.append(apply_random_edits(rng, revisions[-1], 1))
    rows = texts + list(enumerate(revisions, start=1000))
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = reference_components(
        fingerprints, pairs_within_hamming_distance(fingerprints, 2)
    )
    assert any(
        (a ^ b).bit_count() > 2
        for component in components.values()
        for a, b in combinations(component, 2)
    )

    def get_component_id(fingerprint):
        return min(
            doc_id
            for doc_id, other in doc_fingerprints
            if other in components[fingerprint] and doc_id is not None
        )

    expected = [
        (doc_id, f"{fingerprint:016x}", get_component_id(fingerprint))
        for doc_id, fingerprint in doc_fingerprints
    ]
    assert to_multiset(
        queries.near_duplicates(spark, write_documents(tmp_path, rows))
    ) == to_multiset(expected)


@pytest.mark.parametrize(("distance", "capacity"), [(2, 40), (5, 1024)])
def test_finds_all_near_pairs_with_pivots_and_skewed_shards(
    spark, as_if_large, distance, capacity
):
    rng = random.Random(distance)
    centres = [0, -1, rng.getrandbits(63)]
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(range(63), n % 4))
        for centre in centres
        for n in range(200)
    }
    fingerprints |= {-(2**63), 2**63 - 1}
    pairs = simhash.find_near_pairs(
        make_dataframe(spark, "fingerprint bigint", zip(fingerprints)),
        distance,
        capacity,
    )
    assert {
        tuple(sorted(pair)) for pair in to_multiset(pairs)
    } == pairs_within_hamming_distance(fingerprints, distance)


def test_connected_components_of_path_and_star_graphs(spark, as_if_large):
    edges = [(node, node + 1) for node in range(100)] + [
        (500, node) for node in range(501, 700)
    ]
    edges += [(-1, -2), (-2, -1), (-5, -5)]
    actual = {}
    for node, label in connected_components(
        make_dataframe(spark, "a bigint, b bigint", edges)
    ).collect():
        actual.setdefault(label, []).append(node)
    expected = set(
        reference_components({node for edge in edges for node in edge}, edges).values()
    )
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))
    assert all(label in nodes for label, nodes in actual.items())


def test_deduplication_keeps_one_row_per_component(spark):
    rng = random.Random(2)
    text_a, text_b, text_c = (random_text(rng, 80) for _ in range(3))
    expected = [(3, text_a), (3, text_b), (None, text_c), (7, None)]
    duplicates = [
        (3, text_a),
        (4, text_a.replace("Do", "DO").replace(" ", "\t")),
        (None, text_a),
        (8, ""),
        (9, " "),
    ]
    result = simhash.drop_near_duplicates(
        with_conflicting_columns(spark, duplicates + expected)
    )
    assert to_multiset(result) == to_multiset(with_conflicting_columns(spark, expected))
