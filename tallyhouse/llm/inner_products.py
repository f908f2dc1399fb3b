"""Exact top-k inner product search over integer vectors, with FEXIPRO-style pruning (Li et al., 2017).

Candidates are scanned in descending norm order, so a query terminates once its norm times theirs falls below its
k-th best score. Vectors are first rotated onto the candidates' singular vectors. The partial dot product over the
leading axes plus the product of the residual norms is an upper bound on the score (Cauchy-Schwarz), and exact
integer scores are computed only for pairs whose bound reaches the k-th best score.

The sorted candidates are stored in *bands* of bounded size and searched in rounds, each covering eight times as many
bands as all previous rounds combined. A task holds one *block* of queries in memory, each with its score threshold
(``floor``, the k-th best score so far), and streams the round's bands from their files. A round therefore shuffles
each active query once and never shuffles candidates, and a billion vectors take seven rounds.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.llm.batches import Batches, expand_counts, map_batches, split_batches
from tallyhouse.llm.staging import staged
from tallyhouse.operators.ranking import number_rows, top_k_per_group
from tallyhouse.operators.sizes import get_shuffle_partitions
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import empty_dataframe

# Number of components per band or block, for vectors of typical dimension (4 MB).
BAND_COMPONENTS = 2**19
# The leading axes are the fewest that capture this fraction of the candidates' squared norms.
LEADING_ENERGY = 0.9
# Maximum number of components to rotate. The others only contribute to the residual norm.
MAX_ROTATION_DIM = 512

# Margin for the floating-point bounds, relative to the product of the norms. It far exceeds their rounding error.
_TOLERANCE = 1e-9
# Scores saturate at this magnitude. A saturated score in the top k raises an error.
_OUT_OF_RANGE = 2**63 - 1
_NO_THRESHOLD = -_OUT_OF_RANGE
_QUERIES_PER_BATCH = 256
_MAX_STEP_SIZE = 1024
_WAVE_GROWTH = 8
_HITS_DDL = "query_id bigint, vec_id bigint, score bigint"


def quantize(embedding: Column, scale: float) -> Column:
    """Map each component to ``floor(scale * x)`` as a double; null for a null vector or a null or non-finite value."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        max_double = F.lit(float(np.finfo(float).max))
        clamped = F.greatest(F.least(scaled, max_double), -max_double)
        return F.when(F.abs(scaled) < 2.0**62, F.floor(scaled)).otherwise(clamped)

    return F.when(_is_finite(embedding), F.transform(embedding, quantize_component))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    band_components: int = BAND_COMPONENTS,
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have a bigint ``vec_id`` and an integer-valued ``vector`` of any size. A query never matches its own
    id, and ties go to the smaller id. Duplicate ids are deduplicated by keeping the greatest vector. Rows with a null
    id, a null vector, or a null or non-finite component are ignored. Shorter vectors are treated as zero-padded
    without being physically padded, so a very long vector costs only its own size. Reading the result fails if one
    of its scores overflows a bigint.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries = materialize(_prepare_vectors(queries))
    # Identical vectors tie, so only their first k ids are needed, plus one in case a query's own id is among them.
    candidates = materialize(
        top_k_per_group(
            _prepare_vectors(candidates), ["vector"], ["vec_id"], k + 1
        ).drop("place")
    )
    n_candidates, width = candidates.agg(
        F.count("*"), F.percentile_approx(F.size("vector"), 0.5)
    ).first()
    axes = _compute_principal_axes(candidates, width or 1)
    band_size = max(band_components // axes.width, 1)
    ranked = number_rows(candidates, [F.desc("length"), "vec_id"])
    bands = ranked.groupBy(F.expr(f"(place - 1) div {band_size} AS band")).agg(
        F.max("length").alias("longest"),
        F.collect_list(F.struct("vec_id", "vector")).alias("candidates"),
    )
    bands = staged(bands, maxRecordsPerFile=max(BAND_COMPONENTS // band_components, 1))

    hits = _get_top_k_hits(
        empty_dataframe(queries.sparkSession, StructType.fromDDL(_HITS_DDL)), k
    )
    n_searched = 0
    while n_searched * band_size < n_candidates:
        round_bands = bands.filter(
            F.col("band").between(
                n_searched, max((1 + _WAVE_GROWTH) * n_searched - 1, 0)
            )
        )
        n_bands, max_norm = round_bands.agg(F.count("*"), F.max("longest")).first()
        active = materialize(_get_active_queries(queries, hits, k, max_norm))
        if not (n_queries := active.count()):
            break
        n_blocks = max(
            -(-n_queries // band_size),
            min(-(-n_queries // _QUERIES_PER_BATCH), get_shuffle_partitions(queries)),
        )
        new_hits = map_batches(
            _tiles(round_bands, active, n_blocks),
            partial(_search_tiles, axes=axes, k=k),
            _HITS_DDL,
        )
        hits = staged(_get_top_k_hits(hits.drop("place").union(new_hits), k))
        n_searched = n_searched + n_bands

    error_msg = F.format_string(
        "the product of vectors %d and %d does not fit in a bigint",
        "query_id",
        "vec_id",
    )
    score = F.when(F.abs("score") < _OUT_OF_RANGE, F.col("score")).otherwise(
        F.raise_error(error_msg)
    )
    return hits.select(
        "query_id", F.col("place").alias("rank"), "vec_id", score.alias("score")
    )


@dataclass(frozen=True)
class PrincipalAxes:
    """The typical vector dimension (``width``) and a ``rotation`` that concentrates energy in ``n_leading`` axes."""

    width: int
    rotation: np.ndarray
    n_leading: int


class Vectors:
    """In-memory vectors, sorted by descending norm.

    A *summary* holds a vector's leading coordinates and its residual norm. The dot product of two summaries is an
    upper bound on that of the vectors. A norm that overflows gives infinite or NaN bounds, which prune nothing.
    """

    def __init__(self, rows: pa.StructArray, axes: PrincipalAxes):
        matrix, tail_norms = _matrix(rows.field("vector"), axes.width)
        floats = matrix.astype(float)
        n_rotated = len(axes.rotation)
        norms = np.hypot(np.linalg.norm(floats, axis=1), tail_norms)
        floats[:, :n_rotated] = floats[:, :n_rotated] @ axes.rotation
        residual_norms = np.hypot(
            np.linalg.norm(floats[:, axes.n_leading :], axis=1), tail_norms
        )

        order = np.argsort(-norms)
        self.rows = rows.take(order)
        self.lengths = norms[order]
        self._overhangs = tail_norms[order] > 0
        self.ids = self.rows.field("vec_id").to_numpy()
        self.summaries = np.column_stack([floats[:, : axes.n_leading], residual_norms])[
            order
        ]
        self._matrix = matrix.clip(-(2**62), 2**62).astype(np.int64)[order]

    def products(
        self, self_idx: np.ndarray, other: "Vectors", other_idx: np.ndarray
    ) -> np.ndarray:
        """Compute exact scores for the given pairs, using Python ints where 64 bits or ``width`` may be exceeded."""
        n_chunks = len(self_idx) * self._matrix.shape[1] // BAND_COMPONENTS + 1
        chunks = zip(
            np.array_split(self_idx, n_chunks), np.array_split(other_idx, n_chunks)
        )
        scores = np.concatenate(
            [
                np.einsum("ij,ij->i", self._matrix[a], other._matrix[b])
                for a, b in chunks
            ]
        )
        fits_int64 = self.lengths[self_idx] * other.lengths[other_idx] < 2.0**62
        for pair in np.flatnonzero(
            ~fits_int64 | (self._overhangs[self_idx] & other._overhangs[other_idx])
        ):
            terms = zip(
                self.rows[self_idx[pair]]["vector"].as_py(),
                other.rows[other_idx[pair]]["vector"].as_py(),
            )
            scores[pair] = max(
                min(sum(int(x) * int(y) for x, y in terms), _OUT_OF_RANGE),
                -_OUT_OF_RANGE,
            )
        return scores


class QueryBatch:
    """Search state for a few hundred queries: their score thresholds and their top ``k`` hits so far."""

    def __init__(self, queries: Vectors, k: int):
        self._queries, self._k = queries, k
        self._floors = queries.rows.field("floor").to_numpy().copy()
        self._best = np.empty((3, 0), np.int64)
        self._step = min(k + 1, _MAX_STEP_SIZE)

    def visit(self, band: Vectors) -> None:
        """Update the top hits from a band, stopping once the candidates' norms are too small for every query."""
        queries = self._queries
        thresholds = self._floors
        k = self._k
        low = 0
        while low < len(band.ids):
            # Steps start small, because nothing can be pruned until a query has k scores.
            high, self._step = low + self._step, (
                min(2 * self._step, _MAX_STEP_SIZE) if low else self._step
            )
            upper_bound = queries.lengths * band.lengths[low]
            cutoff = np.where(
                thresholds == _NO_THRESHOLD,
                -np.inf,
                thresholds - _TOLERANCE * upper_bound,
            )
            active = np.flatnonzero(~(upper_bound < cutoff))
            if not len(active):
                return
            rows, columns = np.nonzero(
                ~(
                    queries.summaries[active] @ band.summaries[low:high].T
                    < cutoff[active, None]
                )
            )
            query, candidate = active[rows], low + columns
            hits = np.stack(
                [query, band.ids[candidate], queries.products(query, band, candidate)]
            )
            best = np.hstack(
                [
                    self._best,
                    hits[
                        :,
                        (hits[2] >= thresholds[query])
                        & (hits[1] != queries.ids[query]),
                    ],
                ]
            )
            best = best[:, np.lexsort((best[1], -best[2], best[0]))]
            _, rank = expand_counts(np.bincount(best[0]))
            thresholds[best[0, rank == k - 1]] = best[2, rank == k - 1]
            self._best, low = best[:, rank < k], high

    def hits(self) -> pa.RecordBatch:
        """Return the top hits that meet the queries' initial thresholds."""
        query, vec_id, score = self._best
        return pa.record_batch(
            [self._queries.ids[query], vec_id, score], ["query_id", "vec_id", "score"]
        )


def _is_finite(vector: Column) -> Column:
    return F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    dtype = (
        "array<double>"
        if dict(vectors.dtypes)["vector"] in ("array<float>", "array<double>")
        else "array<long>"
    )
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("vector").cast(dtype))
    valid = rows.filter(F.col("vec_id").isNotNull() & _is_finite(F.col("vector")))
    squared_norm = F.aggregate(
        F.col("vector").cast("array<double>"), F.lit(0.0), lambda acc, x: acc + x * x
    )
    return (
        valid.groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
        .withColumn("length", F.sqrt(squared_norm))
    )


def _compute_principal_axes(candidates: DataFrame, width: int) -> PrincipalAxes:
    """Compute the candidates' right singular vectors from their Gram matrix. Only that matrix is collected."""
    n_rotated = min(width, MAX_ROTATION_DIM)

    def compute_partial_gram(batches):
        gram = np.zeros((n_rotated, n_rotated))
        for batch in split_batches(batches, "vector"):
            # The bounds hold for any rotation, so it is safe to clip very large components here.
            vectors = (
                _matrix(batch["vector"], n_rotated)[0]
                .clip(-(2**62), 2**62)
                .astype(float)
            )
            gram += vectors.T @ vectors
        yield pa.record_batch([np.arange(gram.size), gram.ravel()], ["cell", "value"])

    partial_grams = map_batches(
        candidates.select("vector"), compute_partial_gram, "cell bigint, value double"
    )
    cells = partial_grams.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    gram = np.zeros(n_rotated * n_rotated)
    gram[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    eigenvalues, rotation = np.linalg.eigh(gram.reshape(n_rotated, n_rotated))
    n_leading = (
        np.searchsorted(
            np.cumsum(eigenvalues[::-1]), LEADING_ENERGY * eigenvalues.sum()
        )
        + 1
    )
    return PrincipalAxes(width, rotation[:, ::-1].copy(), int(n_leading))


def _get_top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(hits, ["query_id"], [F.desc("score"), "vec_id"], k)


def _get_active_queries(
    queries: DataFrame, hits: DataFrame, k: int, max_norm: float
) -> DataFrame:
    """Return the queries whose top k a candidate of norm ``max_norm`` could enter, with their threshold ``floor``."""
    kth = hits.filter(F.col("place") == k).select(
        F.col("query_id").alias("vec_id"), "score"
    )
    joined = queries.join(kth, "vec_id", "left").withColumn(
        "floor", F.coalesce("score", F.lit(_NO_THRESHOLD))
    )
    return joined.filter(
        F.col("length") * (max_norm * (1 + _TOLERANCE)) >= F.col("floor")
    ).drop("score", "length")


def _tiles(bands: DataFrame, queries: DataFrame, n_blocks: int) -> DataFrame:
    """Cross join the bands with the query blocks. Each block gets one task, or several if there are too few blocks."""
    bucketed = queries.withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int")
    )
    query_list = F.collect_list(F.struct(queries.columns)).alias("queries")
    blocks = (
        bucketed.repartitionById(n_blocks, "block").groupBy("block").agg(query_list)
    )
    # Each task of this join buffers the right side and streams the left, with no shuffle or broadcast.
    return bands.coalesce(max(get_shuffle_partitions(bands) // n_blocks, 1)).crossJoin(
        blocks.hint("shuffle_replicate_nl")
    )


def _search_tiles(batches: Batches, axes: PrincipalAxes, k: int) -> Batches:
    blocks: dict[int, list[QueryBatch]] = {}
    with np.errstate(over="ignore", invalid="ignore"):
        for batch in batches:
            for block, queries, candidates in zip(
                batch["block"].to_pylist(), batch["queries"], batch["candidates"]
            ):
                if block not in blocks:
                    offsets = range(0, len(queries), _QUERIES_PER_BATCH)
                    chunks = (
                        queries.values.slice(offset, _QUERIES_PER_BATCH)
                        for offset in offsets
                    )
                    blocks[block] = [
                        QueryBatch(Vectors(chunk, axes), k) for chunk in chunks
                    ]
                band = Vectors(candidates.values, axes)
                for query_batch in blocks[block]:
                    query_batch.visit(band)
    return (
        query_batch.hits()
        for query_batches in blocks.values()
        for query_batch in query_batches
    )


def _matrix(vectors: pa.ListArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors as a matrix, truncated or zero-padded to ``width``, and the norms of the truncated tails."""
    values, (row_idx, col_idx) = vectors.flatten().to_numpy(), expand_counts(
        vectors.value_lengths().to_numpy()
    )
    matrix = np.zeros((len(vectors), width), values.dtype)
    in_bounds = col_idx < width
    matrix[row_idx[in_bounds], col_idx[in_bounds]] = values[in_bounds]
    return matrix, np.sqrt(
        np.bincount(
            row_idx[~in_bounds], values[~in_bounds].astype(float) ** 2, len(vectors)
        )
    )
