"""Merkle manifests: a root hash that commits to a whole dataset, and a short inclusion proof for each row.

Each source has a tree over its rows, and a top-level tree combines the sources' *subroots*. On every level, each group
of ``arity`` consecutive nodes (the last may have fewer, even one) is hashed into a parent. All of it is Spark SQL.

A node is stored on the row of its first leaf, so on level ``l`` its siblings are a multiple of ``arity ** l`` rows
away. Lag and lead columns at those fixed offsets fetch them, masked by the node's child index and its group's size,
and the row of a group's first child computes the parent hash. A window partition holds one *tile*: the rows of a
subtree a few levels high. One shuffle therefore builds several levels, and no task gets a whole source. Tile roots
form the rows of the next layer, and proofs propagate down the layers the same way, so a full proof is never shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import column
from tallyhouse.llm.columns import unpack_row
from tallyhouse.operators.history import running_total
from tallyhouse.operators.ranking import number_rows
from tallyhouse.sources.scratch import materialize, short_lived_scratch
from tallyhouse.sources.warehouse import SourceConflict

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# Maximum rows per tile. Up to this size, Spark buffers a window partition in a plain array.
TILE_ROWS = 4096

_PROOF_TYPE = "array<struct<before array<string>, after array<string>>>"
_TILE_KEY = ["tree", "tile"]


@dataclass(frozen=True)
class Manifest:
    """The hashes of a dataset, all SHA-256 in lower-case hex.

    Attributes:
        root: The hash to publish, or None if there are no rows.
        subroots: Each ``source`` with its ``subroot``. Two versions of a source are equal if their subroots match.
        entries: Each row's ``leaf``, ``subroot`` and ``proof``: for every level up to the root, the siblings
            ``before`` and ``after`` the row's ancestor.
    """

    root: str | None
    subroots: DataFrame
    entries: DataFrame


def leaf_hash(fields: Sequence[Column | str] = FIELDS) -> Column:
    """Hash a row. Each field is encoded as ``<number of bytes>:<text>``, or as ``-`` if it is null."""
    texts = [column(field).cast("string") for field in fields]
    length_prefixed = (
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        for text in texts
    )
    return F.sha2(
        F.concat(*(F.coalesce(value, F.lit("-")) for value in length_prefixed)), 256
    )


def compute_root_from_proof(
    leaf: Column | str, proof: Column | str = "proof"
) -> Column:
    """Compute the root hash from a leaf and its inclusion proof."""
    return F.aggregate(
        proof,
        column(leaf),
        lambda node, step: _hash_nodes(step["before"], node, step["after"]),
    )


def verify(
    entries: DataFrame, root: str | None, leaf: Column | str = "leaf"
) -> DataFrame:
    """Add ``folded_root``, computed from ``leaf`` and its proof, and ``verified``, true if it matches ``root``."""
    with_root = entries.withColumn("folded_root", compute_root_from_proof(leaf))
    return with_root.withColumn(
        "verified", (F.col("folded_root") == root).eqNullSafe(True)
    )


def build_manifest(
    docs: DataFrame,
    fields: Sequence[Column | str] = FIELDS,
    keep: Sequence[Column | str] = ("doc_id", "source"),
    arity: int = 3,
    tile_rows: int = TILE_ROWS,
    leaf: Column | None = None,
) -> Manifest:
    """Build a manifest from ``fields`` or from precomputed ``leaf`` hashes. Entries begin with the ``keep`` columns.

    Within a ``source``, rows are sorted by ``doc_id``, nulls first, then by hash; duplicate rows each get a leaf.
    Sources are sorted in byte order, null first. A single node is its own root. Null and empty fields hash
    differently. Texts are read once and never shuffled, so a long text only adds hashing cost.
    """
    if not 2 <= arity <= tile_rows:
        raise ValueError("arity must be from 2 to tile_rows")
    # This key is never null and preserves the sort order of the sources.
    tree_key = F.coalesce(F.concat(F.lit("+"), "source"), F.lit("")).alias("tree")
    leaf = leaf_hash(fields) if leaf is None else leaf
    leaves = materialize(
        docs.select(
            tree_key, "doc_id", leaf.alias("node"), F.struct(*keep).alias("row")
        )
    )
    n_sources, max_leaves = (
        leaves.groupBy("tree").count().agg(F.count("*"), F.max("count")).first()
    )

    numbered = running_total(
        leaves, "tree", ["doc_id", "node"], F.lit(1), "place"
    ).drop("doc_id")
    lower = _layers(numbered, max_leaves or 0, arity, tile_rows)
    subroots = _get_tile_roots(lower[-1]).select(F.col("tree").alias("below"), "node")
    upper = _layers(
        number_rows(subroots, ["below"]).withColumn("tree", F.lit("")),
        n_sources,
        arity,
        tile_rows,
    )
    (root,) = _get_tile_roots(upper[-1]).select("node").first() or [None]

    upper_proofs = _with_proofs(upper).selectExpr(
        "below AS tree", "0L AS tile", "node AS subroot", "proof AS onward"
    )
    entries = unpack_row(
        _with_proofs(lower, upper_proofs).withColumnRenamed("node", "leaf"),
        "leaf",
        "subroot",
        "proof",
    )
    source = F.when(F.col("below") != "", F.expr("substr(below, 2)")).alias("source")
    return Manifest(
        root, subroots.select(source, F.col("node").alias("subroot")), entries
    )


def audit_delivery(
    docs: DataFrame,
    entries: DataFrame,
    root: str | None,
    fields: Sequence[Column | str] = FIELDS,
    arity: int = 3,
) -> DataFrame:
    """Reconcile delivered rows against a published ``root``. Each ``doc_id`` on either side gets a ``status``.

    A proof shows inclusion but not completeness, so the root is first rebuilt from the ``doc_id``, ``source`` and
    ``leaf`` of the manifest's ``entries``, and ``SourceConflict`` is raised if it does not match.

    An id has ``n_listed`` rows in the manifest and ``n_delivered`` in ``docs``, of which ``n_intact`` match by hash.
    It is ``altered`` if both sides have unmatched rows, ``missing`` or ``surplus`` if only one does, and otherwise
    ``intact``. Null is treated as a regular id, duplicate rows are counted separately, and only hashes are shuffled.
    """
    with short_lived_scratch():
        rebuilt = build_manifest(entries, arity=arity, leaf=F.col("leaf")).root
    if rebuilt != root:
        raise SourceConflict(
            f"the manifest's entries have the root {rebuilt}, not {root}"
        )

    listed, delivered, intact = map(F.col, ("n_listed", "n_delivered", "n_intact"))
    sums = F.sum(listed).alias("n_listed"), F.sum(delivered).alias("n_delivered")
    combined = entries.selectExpr(
        "doc_id", "leaf", "1 AS n_listed", "0 AS n_delivered"
    ).union(docs.select("doc_id", leaf_hash(fields), F.lit(0), F.lit(1)))
    leaf_counts = combined.groupBy("doc_id", "leaf").agg(*sums)
    doc_counts = leaf_counts.groupBy("doc_id").agg(
        *sums, F.sum(F.least(listed, delivered)).alias("n_intact")
    )
    status = (
        F.when(intact < F.least(listed, delivered), "altered")
        .when(intact < listed, "missing")
        .when(intact < delivered, "surplus")
        .otherwise("intact")
    )
    return doc_counts.withColumn("status", status)


def _layers(
    nodes: DataFrame, max_nodes: int, arity: int, tile_rows: int
) -> list[DataFrame]:
    """Build layers bottom-up until each ``tree`` (at most ``max_nodes`` nodes, numbered by ``place``) is one tile."""
    levels = 0
    while arity**levels < max_nodes and arity ** (levels + 1) <= tile_rows:
        levels += 1
    layer = materialize(_build_tile_layer(nodes, arity, levels))
    n_tiles = -(-max_nodes // arity**levels)
    return [
        layer,
        *(
            _layers(_get_tile_roots(layer), n_tiles, arity, tile_rows)
            if n_tiles > 1
            else []
        ),
    ]


def _build_tile_layer(nodes: DataFrame, arity: int, levels: int) -> DataFrame:
    """Add the ``tile`` id, the tile root (``top``) on its first row, and each level's proof step for the row's node."""
    rows = nodes.selectExpr(
        "*", f"(place - 1) div {arity**levels} AS tile", "node AS top"
    )
    window = Window.partitionBy(*_TILE_KEY).orderBy("place")
    offset = (F.col("place") - 1) % arity**levels
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rows = rows.withColumn("n_after", F.count("*").over(full_window) - offset - 1)
    node = F.col("top")
    for level in range(levels):
        span = arity**level
        child_idx = (F.floor(offset / span) % arity).cast("int")
        group_size = F.least(
            child_idx + 1 + F.floor(F.col("n_after") / span), F.lit(arity)
        ).cast("int")
        lags = F.array(
            *(
                F.lag(node, distance * span).over(window)
                for distance in range(arity - 1, 0, -1)
            )
        )
        leads = F.array(
            *(
                F.lead(node, distance * span).over(window)
                for distance in range(1, arity)
            )
        )
        before = F.slice(lags, arity - child_idx, child_idx)
        after = F.slice(leads, 1, group_size - child_idx - 1)

        is_root = (F.col("place") == 1) & (group_size == 1)
        step = F.when(
            node.isNotNull() & ~is_root,
            F.struct(before.alias("before"), after.alias("after")),
        )
        parent = F.when(is_root, node).when(
            offset % (arity * span) == 0,
            _hash_nodes(node, F.col(f"step_{level}.after")),
        )
        rows = rows.withColumn(f"step_{level}", step).withColumn("top", parent)
    return rows.drop("n_after")


def _get_tile_roots(layer: DataFrame) -> DataFrame:
    return layer.filter("top IS NOT NULL").selectExpr(
        "tree", "tile + 1 AS place", "top AS node"
    )


def _with_proofs(
    layers: list[DataFrame], parents: DataFrame | None = None
) -> DataFrame:
    """Return the bottom layer's rows with their ``proof``. ``parents`` has the ``onward`` proof of each top tile."""
    window = (
        Window.partitionBy(*_TILE_KEY)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    for layer in reversed(layers):
        steps = [name for name in layer.columns if name.startswith("step_")]
        tile_proof = F.array(
            *(F.last(name, ignorenulls=True).over(window) for name in steps)
        ).cast(_PROOF_TYPE)
        rows = (
            layer.withColumn("proof", tile_proof)
            .withColumn("proof", F.array_compact("proof"))
            .drop("top", *steps)
        )
        if parents is not None:
            rows = (
                rows.join(parents, _TILE_KEY)
                .withColumn("proof", F.concat("proof", "onward"))
                .drop("onward")
            )
        parents = (
            rows.withColumn("tile", F.col("place") - 1)
            .withColumnRenamed("proof", "onward")
            .drop("place", "node")
        )
    return rows


def _hash_nodes(*nodes: Column) -> Column:
    return F.sha2(F.concat_ws("", *nodes), 256)
