"""Scalable connected components using randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.skew import skew_aware_join
from tallyhouse.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in the edge list (``a``, ``b``) with its component's representative node as ``label``.

    Each iteration relabels every node to whichever of itself and its neighbours has the lowest hash, then drops
    self-loops. The graph is expected to shrink by a constant factor per iteration, regardless of topology.
    Every iteration is materialized, and a high-degree node's neighbours are only aggregated with ``min``.
    """
    label_mappings = []
    for iteration in count():
        edges = materialize(
            edges.select(
                F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
            ).distinct()
        )
        if label_mappings and edges.isEmpty():
            break
        hashed_endpoints = (
            F.struct(
                F.xxhash64(F.lit(iteration), endpoint).alias("draw"),
                F.col(endpoint).alias("label"),
            )
            for endpoint in "ab"
        )
        endpoints = edges.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.least(*hashed_endpoints).alias("lowest"),
        )
        mapping = materialize(
            endpoints.groupBy("node").agg(F.min("lowest")["label"].alias("label"))
        )
        label_mappings.append(mapping)
        partially_relabelled = skew_aware_join(edges, mapping.toDF("a", "new_a"), "a")
        relabelled = skew_aware_join(
            partially_relabelled, mapping.toDF("b", "new_b"), "b", like=edges
        )
        edges = (
            relabelled.select("new_a", "new_b")
            .toDF("a", "b")
            .filter(F.col("a") != F.col("b"))
        )

    labels = label_mappings.pop()
    for mapping in reversed(label_mappings):
        composed_mapping = skew_aware_join(
            mapping, labels.toDF("label", "final"), "label", "left"
        )
        labels = materialize(
            composed_mapping.select("node", F.coalesce("final", "label").alias("label"))
        )
    return labels
