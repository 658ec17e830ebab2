"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlake.operators.joins import SizedDataFrame, lookup_join, materialize_and_measure
from rxlake.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` to every ``node`` connected to another node by an ``(a, b)`` edge.

    The component ID is an arbitrary member node. Each iteration merges every node into the node
    with the lowest hash among itself and its neighbours. This removes a constant fraction of nodes
    on average, so even a long chain converges in O(log n) iterations over a shrinking graph.
    """
    remaining_edges = _normalize_edges(edges)
    merge_mappings: list[SizedDataFrame] = []
    while not remaining_edges.isEmpty():
        merge_mappings.append(
            _select_merge_targets(remaining_edges, seed=len(merge_mappings))
        )
        relabelled_edges = remaining_edges
        for endpoint in ("a", "b"):
            targets = merge_mappings[-1].select(
                F.col("node").alias(endpoint), "component"
            )
            relabelled_edges = lookup_join(relabelled_edges, targets, [endpoint])
            relabelled_edges = relabelled_edges.withColumn(
                endpoint, F.col("component")
            ).drop("component")
        remaining_edges = _normalize_edges(relabelled_edges)

    if not merge_mappings:
        return remaining_edges.toDF("node", "component")
    components = merge_mappings.pop()
    while merge_mappings:
        final_mapping = components.select(
            F.col("node").alias("component"), F.col("component").alias("final")
        )
        components = materialize_and_measure(
            lookup_join(
                merge_mappings.pop().rows, final_mapping, ["component"], "left"
            ).select("node", F.coalesce("final", "component").alias("component"))
        )
    return components.rows


def _normalize_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(canonical_edges.filter(F.col("a") != F.col("b")).distinct())


def _select_merge_targets(edges: DataFrame, seed: int) -> SizedDataFrame:
    hashed_endpoints = [
        F.struct(
            F.xxhash64(endpoint, F.lit(seed)).alias("hash"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ("a", "b")
    ]
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(*hashed_endpoints).alias("offer"),
    )
    return materialize_and_measure(
        candidates.groupBy("node").agg(F.min("offer")["node"].alias("component"))
    )
