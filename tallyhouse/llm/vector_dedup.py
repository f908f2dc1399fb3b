"""Near-duplicate detection for embeddings, using HNSW graphs with recall checks.

Identical vectors are counted and collapsed into one *node*. The nodes of a label are hash-partitioned into *shards* of
bounded size, and each shard gets a graph (see ``hnsw``), stored as a table. Every shard is then compared with every
shard of its label, including itself: the nodes of one query the graph of the other. This runs in *rounds* that each
shuffle a few copies of the index, so neither a task nor the disk has to handle a large label all at once. A label with
``m`` shards takes ``m / 2`` searches per node.

Before a block of queries is searched, recall is measured against brute force, using a sample of the queries and
synthetic probes just within the threshold of a node. The beam width doubles until recall is high enough. All candidate
matches are verified in double precision. Matching pairs (*links*) are never shuffled: each task returns only link
counts and a spanning forest over the same nodes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import Batches, map_batches, group_batches_by_key
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.hnsw import HnswGraph
from tallyhouse.llm.staging import staged
from tallyhouse.operators.sizes import get_shuffle_partitions
from tallyhouse.operators.skew import skew_aware_join
from tallyhouse.sources.scratch import materialize

# Approximate limit on vector components per shard (32 MB). Each vector counts as at least 64 components.
SHARD_COMPONENTS = 2**22

_SHARDS_PER_ROUND = 2
_QUERIES_PER_RECALL_CHECK = 8192
_RECALL_SAMPLE_SIZE = 128
_PROBES = 512
_MAX_CELLS_PER_CHUNK = 2**20
# The graph uses single precision, so candidates within this margin of the threshold are also verified.
_TOLERANCE = 1e-4
_MATCH_SCHEMA = "node binary, partner binary, n_links bigint, recall double"


@dataclass(frozen=True)
class SearchConfig:
    """Similarity threshold and recall settings for the nearest-neighbour search.

    Attributes:
        threshold: Minimum cosine similarity for a link.
        min_recall: Fraction of the true links that every recall check must find.
        first_beam: Initial beam width for each shard.
        widest_beam: Maximum beam width. A shard that still fails its recall check falls back to brute force.
    """

    threshold: float = 0.93
    min_recall: float = 0.995
    first_beam: int = 32
    widest_beam: int = 512


def near_duplicate_vectors(
    df: DataFrame,
    search: SearchConfig = SearchConfig(),
    shard_components: int = SHARD_COMPONENTS,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id``, a ``kept`` flag and the measured ``recall`` for every row.

    Rows are linked if they have the same ``label`` and their ``embedding``s have the same length and a cosine
    similarity at or above the threshold. A connected component is identified by its smallest id, and rows with that id
    are kept. ``recall`` is the lowest measured for the vector's shard, or null if there was nothing to search.

    A row has no links if its label or vector is null, or the vector is empty, zero or contains a null or non-finite
    element. Duplicate rows link to each other and are all returned. A null id is linked like any other, but is the
    component id only if the component has no other id. Other columns are not read.
    """
    if not -1 <= search.threshold <= 1 or search.first_beam < 1:
        raise ValueError("the threshold must be a cosine, and the beam positive")
    keyed = materialize(_with_node_keys(df))
    by_node = keyed.dropna(subset="node").groupBy("node", "family", "vector")
    nodes = materialize(
        by_node.agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
    )

    index = _build_index(_assign_shards(nodes, shard_components), search)
    totals = index.select("node", "n_links", "recall")
    labels = connected_components(_matches_to_edges(index))
    max_offset = (index.agg(F.max("n_shards")).first()[0] or 0) // 2
    for offset in range(1, max_offset + 1, _SHARDS_PER_ROUND):
        matches = staged(
            map_batches(
                _build_search_round(index, offset),
                partial(_search_round, search=search),
                _MATCH_SCHEMA,
            )
        )
        combined = totals.union(matches.select(totals.columns)).groupBy("node")
        totals = materialize(
            combined.agg(
                F.sum("n_links").alias("n_links"), F.min("recall").alias("recall")
            )
        )
        labels = connected_components(_matches_to_edges(matches).union(labels))

    linked = (
        nodes.select("node", "copies", "first_id")
        .join(totals, "node", "left")
        .join(labels, "node", "left")
    )
    linked = materialize(linked.withColumn("label", F.coalesce("label", "node")))
    with_min_id = skew_aware_join(
        linked,
        linked.groupBy("label").agg(F.min("first_id").alias("smallest")),
        "label",
    )
    component_id = F.coalesce("smallest", "vec_id")
    return skew_aware_join(
        keyed.select("vec_id", "node"), with_min_id, "node", "left"
    ).select(
        "vec_id",
        (F.zeroifnull(F.col("copies") - 1) + F.zeroifnull("n_links")).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        "recall",
    )


class ShardIndex:
    """In-memory index for one shard: its HNSW graph and the links found so far for its nodes."""

    def __init__(self, batch: pa.RecordBatch, search: SearchConfig):
        self._nodes = batch["node"]
        self._copies = batch["copies"].to_numpy()
        self._units = _units(batch["vector"])
        self.graph = HnswGraph(
            self._units,
            _matrix(batch["links"]) if "links" in batch.schema.names else None,
        )
        self._search = search
        self._beam = search.first_beam
        self._recall = 1.0
        self._n_links = np.zeros(len(batch), np.int64)
        self._roots = np.arange(len(batch))
        self._audit(self._probes())

    def link_own(self) -> None:
        """Find links within the shard. Each pair is counted once, when its higher-indexed node is the query."""
        for query, node in self._audited_links(self._units):
            query, node = query[query > node], node[query > node]
            np.add.at(self._n_links, query, self._copies[node])
            np.add.at(self._n_links, node, self._copies[query])
            self._unite(query, node)

    def link(self, query_batch: pa.RecordBatch) -> pa.RecordBatch:
        """Query this shard with another shard's nodes, and return results for those with at least one link."""
        n_links = np.zeros(len(query_batch), np.int64)
        partners = np.zeros(len(query_batch), np.int64)
        copies = query_batch["copies"].to_numpy()
        for query, node in self._audited_links(_units(query_batch["vector"])):
            np.add.at(n_links, query, self._copies[node])
            np.add.at(self._n_links, node, copies[query])
            partners[query] = node
            self._unite(partners[query], node)
        return self._findings(query_batch["node"], partners, n_links).filter(
            n_links > 0
        )

    def findings(self) -> pa.RecordBatch:
        """Return each node in the shard with ``n_links`` and its union-find root (possibly itself) as ``partner``."""
        return self._findings(self._nodes, self._roots, self._n_links)

    def _findings(
        self, nodes: pa.Array, partners: np.ndarray, n_links: np.ndarray
    ) -> pa.RecordBatch:
        columns = [
            nodes,
            self._nodes.take(partners),
            n_links,
            np.full(len(nodes), self._recall),
        ]
        return pa.record_batch(columns, ["node", "partner", "n_links", "recall"])

    def _audited_links(
        self, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for start in range(0, len(queries), _QUERIES_PER_RECALL_CHECK):
            # Nodes are sorted by hash, so a prefix is a random sample.
            self._audit(queries[start : start + _RECALL_SAMPLE_SIZE])
            yield from (
                (start + query, node)
                for query, node in self._links(
                    queries[start : start + _QUERIES_PER_RECALL_CHECK]
                )
            )

    def _links(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield verified (query, node) index pairs in bounded chunks, keeping each query's pairs in one chunk.

        A query whose entire beam matches may have any number of additional links, so it falls back to brute force.
        """
        brute_force_idx = np.arange(len(queries))
        if self._beam <= self._search.widest_beam:
            nodes, cosines = self.graph.nearest(queries, self._beam)
            is_candidate = cosines >= self._search.threshold - _TOLERANCE
            brute_force_idx = np.flatnonzero(is_candidate.all(axis=1))
            is_candidate[brute_force_idx] = False
            for chunk in _iter_chunks(
                np.flatnonzero(is_candidate.any(axis=1)), self._beam * queries.shape[1]
            ):
                row, col = np.nonzero(is_candidate[chunk])
                query, node = chunk[row], nodes[chunk[row], col]
                is_link = (
                    np.einsum("ij,ij->i", queries[query], self._units[node])
                    >= self._search.threshold
                )
                yield query[is_link], node[is_link]
        for chunk in _iter_chunks(brute_force_idx, len(self._units)):
            row, node = np.nonzero(self._is_link(queries[chunk]))
            yield chunk[row], node

    def _is_link(self, queries: np.ndarray) -> np.ndarray:
        return queries @ self._units.T >= self._search.threshold

    def _audit(self, queries: np.ndarray) -> None:
        """Double the beam width until recall, macro-averaged over the queries, reaches ``min_recall``."""
        expected = np.concatenate(
            [
                self._is_link(chunk).sum(axis=1)
                for chunk in _iter_chunks(queries, len(self._units))
            ]
        )
        queries, expected = queries[expected > 0], expected[expected > 0]
        while len(queries) and self._beam <= self._search.widest_beam:
            found = sum(
                np.bincount(query, minlength=len(queries))
                for query, _ in self._links(queries)
            )
            if (recall := np.mean(found / expected)) >= self._search.min_recall:
                self._recall = min(self._recall, recall)
                return
            self._beam *= 2

    def _probes(self) -> np.ndarray:
        """Rotate random nodes to just within the threshold, giving worst-case queries even if no real links exist."""
        rng = np.random.default_rng(0)
        cosine = min(self._search.threshold + _TOLERANCE, 1)
        sample = self._units[
            rng.integers(len(self._units), size=min(_PROBES, len(self._units)))
        ]
        orthogonal = rng.normal(size=sample.shape)
        orthogonal -= np.einsum("ij,ij->i", orthogonal, sample)[:, None] * sample
        orthogonal /= np.maximum(
            np.linalg.norm(orthogonal, axis=1, keepdims=True), np.finfo(float).tiny
        )
        return cosine * sample + np.sqrt(1 - cosine**2) * orthogonal

    def _unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Vectorized union-find: attach larger roots to smaller ones and compress paths until each pair is merged."""
        while (differ := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[differ]]
            right = self._roots[right[differ]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self._roots[self._roots]) != self._roots).any():
                self._roots = grandparents


def _with_node_keys(df: DataFrame) -> DataFrame:
    """Key each row by ``family`` (label and vector length) and ``node`` (a hash, null if the row cannot link)."""
    vector = F.col("embedding").cast("array<double>")
    is_valid_vector = F.forall(vector, lambda x: F.abs(x) < float("inf")) & F.exists(
        vector, lambda x: x != 0
    )
    family = F.to_json(F.struct("label", F.size(vector).alias("length")))
    digest = F.unhex(F.sha2(F.concat(family, vector.cast("string")), 256).substr(1, 32))
    node = F.when(F.col("label").isNotNull() & is_valid_vector, digest).alias("node")
    return df.select(
        F.col("vec_id").cast("bigint"),
        node,
        family.alias("family"),
        vector.alias("vector"),
    )


def _assign_shards(nodes: DataFrame, shard_components: int) -> DataFrame:
    """Add each node's ``shard`` and its family's ``n_shards``, dropping single-node families."""
    n_shards = F.ceil(F.sum(F.greatest(F.size("vector"), F.lit(64))) / shard_components)
    families = nodes.groupBy("family").agg(
        F.count("*").alias("n"), F.least(n_shards, F.count("*")).alias("n_shards")
    )
    joined = skew_aware_join(
        nodes.drop("first_id"),
        materialize(families.filter("n > 1").drop("n")),
        "family",
    )
    return joined.withColumn("shard", F.pmod(F.xxhash64("node"), "n_shards"))


def _build_index(sharded: DataFrame, search: SearchConfig) -> DataFrame:
    """Build each shard's graph and return every node with its adjacency list ``links`` and intra-shard matches."""
    columns = sharded.drop("node").columns

    def index_shards(batches):
        for _, shard_batches in group_batches_by_key(batches, "family", "shard"):
            batch = pa.concat_batches(list(shard_batches))
            shard = ShardIndex(batch, search)
            shard.link_own()
            matches = shard.findings()
            links = shard.graph.links
            adjacency = pa.ListArray.from_arrays(
                np.arange(0, links.size + 1, links.shape[1]), links.ravel()
            )
            names = [*matches.schema.names, "links", *columns]
            table = pa.table(
                [*matches.columns, adjacency, *batch.select(columns).columns], names
            )
            yield from table.to_batches(len(table) * 2**21 // table.nbytes + 1)

    schema = f"{_MATCH_SCHEMA}, links array<int>, {sharded.select(columns).schema.toNullable().toDDL()}"
    return staged(map_batches(_repartition_by_shard(sharded), index_shards, schema))


def _build_search_round(index: DataFrame, start_offset: int) -> DataFrame:
    """Return each shard's nodes, followed by query nodes from the shards starting ``start_offset`` back in the ring."""
    indexed = index.filter(F.col("n_shards") >= 2 * start_offset)
    offset = F.explode(
        F.sequence(F.lit(start_offset), F.lit(start_offset + _SHARDS_PER_ROUND - 1))
    )
    # Avoid comparing shards on opposite sides of the ring twice.
    queries = indexed.withColumn("gap", offset).filter(
        "2 * gap < n_shards OR (2 * gap = n_shards AND shard < gap)"
    )
    node_cols = "family", "node", "copies", "vector"
    combined = indexed.selectExpr(
        *node_cols, "shard", "links", "false AS is_visitor"
    ).union(queries.selectExpr(*node_cols, "(shard + gap) % n_shards", "NULL", "true"))
    return _repartition_by_shard(combined, "is_visitor")


def _search_round(batches: Batches, search: SearchConfig) -> Batches:
    for _, shard_batches in group_batches_by_key(batches, "family", "shard"):
        groups = group_batches_by_key(shard_batches, "is_visitor")
        # Hash partitioning can leave a shard empty, in which case its queries have nothing to search.
        (only_queries,), index_batches = next(groups)
        if not only_queries:
            shard = ShardIndex(pa.concat_batches(list(index_batches)), search)
            for _, query_batches in groups:
                yield from map(shard.link, query_batches)
            yield shard.findings()


def _repartition_by_shard(df: DataFrame, *sort_cols: str) -> DataFrame:
    # An explicit partition count stops AQE from coalescing shards, which are small but expensive to process.
    return df.repartition(
        get_shuffle_partitions(df), "family", "shard"
    ).sortWithinPartitions("family", "shard", *sort_cols, "node")


def _matches_to_edges(matches: DataFrame) -> DataFrame:
    return matches.filter("node != partner").selectExpr("node AS a", "partner AS b")


def _matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _units(vectors: pa.ListArray) -> np.ndarray:
    matrix = _matrix(vectors)
    # Scaling by a power of two is exact, and prevents overflow and underflow when the components are squared.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _iter_chunks(rows: np.ndarray, cells_per_row: int) -> Iterator[np.ndarray]:
    chunk_size = max(_MAX_CELLS_PER_CHUNK // cells_per_row, 1)
    return (
        rows[start : start + chunk_size] for start in range(0, len(rows), chunk_size)
    )
