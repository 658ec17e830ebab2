"""Approximate nearest neighbour search by inner product: one HNSW graph per shard, results merged.

Input rows have ``vec_id`` and ``embedding``; other columns are ignored. Rows with a null id are
dropped, as are vectors that are null, all zero, or contain a null or non-finite value. Duplicate
ids are resolved by keeping the smallest vector. Only vectors of the same dimension are compared.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxlake.llm.batches import to_list_array, position_in_run, flag_run_starts
from rxlake.llm.hnsw import HnswGraph, HnswConfig, top_k_indices
from rxlake.sources.scratch import materialize

SHARD_ROWS = 10_000
BLOCK_QUERIES = 16_384

_BYTES_PER_BUNDLE = 64 * 1024 * 1024
_QUERIES_PER_BATCH = 1_024
_INDEX_SCHEMA = (
    "shard long, dimensions int, degree int, vectors binary, neighbours array<int>, "
    "first_id array<int>, ids array<long>"
)
_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)

# Takes (shard, queries, count) and returns `count` candidate nodes for each query.
_SearchFunction = Callable[["_Shard", np.ndarray, int], np.ndarray]


def get_valid_vectors(df: DataFrame) -> DataFrame:
    """Return the valid vectors, deduplicated by id and cast to double precision."""
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    return (
        df.filter(
            F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda v: v != 0)
        )
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(vector).alias("embedding"))
    )


def build_index(
    df: DataFrame, config: HnswConfig = HnswConfig(), shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Materialize an index with one row of flat arrays per shard of about ``shard_rows`` vectors.

    Vectors are hash-partitioned by id, so a heavily duplicated vector is spread across all shards.
    Within a shard, duplicates share one node with ids ``ids[first_id[node]:first_id[node + 1]]``.
    """
    vectors, num_shards = _hash_partition(df, "shard", shard_rows)
    return materialize(
        vectors.repartitionByRange(num_shards, "shard", "dimensions")
        .groupBy("shard", "dimensions")
        .applyInArrow(lambda shard: _build_shard(config, shard), _INDEX_SCHEMA)
    )


def find_nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    search_beam: int = HnswConfig.search_beam,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's top ``k`` hits, excluding itself.

    Every query runs against every shard. Scores are exact, and ties go to the smaller id.
    """
    return _search(
        index, queries, k, partial(_Shard.walk, beam=search_beam), block_queries
    )


def measure_recall(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    search_beam: int = HnswConfig.search_beam,
) -> float | None:
    """Return recall@k of the graph search, using a brute-force scan as ground truth.

    A neighbour tied with the last true neighbour counts as correct. Returns None if there are no
    true neighbours.
    """
    exact = _search(index, queries, k, _Shard.scan, BLOCK_QUERIES).groupBy("query_id")
    approximate = find_nearest_neighbours(index, queries, k, search_beam).groupBy(
        "query_id"
    )
    num_correct = F.array_size(F.filter("scores", lambda score: score >= F.col("bar")))
    return (
        exact.agg(F.min("score").alias("bar"), F.count("*").alias("wanted"))
        .join(
            approximate.agg(F.collect_list("score").alias("scores")), "query_id", "left"
        )
        .agg(F.sum(num_correct) / F.sum("wanted"))
        .first()[0]
    )


def _search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    search_fn: _SearchFunction,
    block_queries: int,
) -> DataFrame:
    """Cogroup every query block with every bundle of shards and keep the top ``k`` hits per query.

    Larger bundles reduce shuffling, so they are as large as memory allows without idling any task.
    """
    query_blocks, num_blocks = _hash_partition(queries, "block", block_queries)
    num_tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shard_bytes = (
        F.length("vectors").cast("long") + 4 * F.size("neighbours") + 12 * F.size("ids")
    )
    max_shard, index_bytes = index.agg(
        F.zeroifnull(F.max("shard")), F.zeroifnull(F.sum(shard_bytes))
    ).first()
    num_bundles = min(
        max_shard + 1,
        math.ceil(max(index_bytes / _BYTES_PER_BUNDLE, num_tasks / num_blocks)),
    )

    group_keys = ["bundle", "block", "dimensions"]
    replicated_index = index.withColumns(
        {
            "bundle": F.col("shard") % num_bundles,
            "block": _explode_partition_ids(num_blocks),
        }
    )
    replicated_queries = query_blocks.withColumn(
        "bundle", _explode_partition_ids(num_bundles)
    )
    hits = (
        replicated_index.repartition(num_tasks, *group_keys)
        .groupBy(group_keys)
        .cogroup(
            replicated_queries.repartition(num_tasks, *group_keys).groupBy(group_keys)
        )
        .applyInArrow(
            lambda bundle, block: _search_bundle(k, search_fn, bundle, block),
            "query_id long, vec_id long, score double",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _hash_partition(
    df: DataFrame, partition_col: str, target_rows: int
) -> tuple[DataFrame, int]:
    vectors = materialize(get_valid_vectors(df))
    num_partitions = max(1, math.ceil(vectors.count() / target_rows))
    partition_id = F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions))
    return (
        vectors.withColumns(
            {partition_col: partition_id, "dimensions": F.size("embedding")}
        ),
        num_partitions,
    )


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_partitions - 1)))


def _to_sorted_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    table = table.sort_by("vec_id")
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    return table["vec_id"].to_numpy(), values.reshape(len(table), -1)


def _build_shard(config: HnswConfig, table: pa.Table) -> pa.Table:
    ids, vectors = _to_sorted_arrays(table)
    unique_vectors, inverse = np.unique(vectors, axis=0, return_inverse=True)
    permutation = np.random.default_rng(0).permutation(len(unique_vectors))
    unique_vectors = unique_vectors[permutation]
    nodes = np.argsort(permutation)[inverse.ravel()]
    return pa.table(
        {
            "shard": table["shard"][:1],
            "dimensions": table["dimensions"][:1],
            "degree": pa.array([config.degree], pa.int32()),
            "vectors": [unique_vectors.tobytes()],
            "neighbours": to_list_array(
                [HnswGraph.build(unique_vectors, config).neighbours], np.int32
            ),
            "first_id": to_list_array(
                [np.append(0, np.cumsum(np.bincount(nodes)))], np.int32
            ),
            "ids": to_list_array([ids[np.argsort(nodes, kind="stable")]], np.int64),
        }
    )


class _Shard:
    """One row of the index, as numpy arrays."""

    def __init__(self, bundle: pa.Table, row: int):
        self.degree, dimensions = (
            bundle[name][row].as_py() for name in ("degree", "dimensions")
        )
        self.vectors = np.frombuffer(bundle["vectors"][row].as_buffer()).reshape(
            -1, dimensions
        )
        self.neighbours, first_id, ids = (
            bundle[name][row].values.to_numpy()
            for name in ("neighbours", "first_id", "ids")
        )
        self.ids = ids
        self.first_id = first_id
        self.copies = np.diff(first_id)

    def walk(self, queries: np.ndarray, count: int, beam: int) -> np.ndarray:
        config = HnswConfig(self.degree, search_beam=beam)
        return HnswGraph(self.vectors, self.neighbours, config).search(queries, count)

    def scan(self, queries: np.ndarray, count: int) -> np.ndarray:
        return top_k_indices(queries @ self.vectors.T, count)

    def hits(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        search_fn: _SearchFunction,
    ) -> pa.Table:
        # The graph ranks in single precision, so over-fetch candidates and rescore them exactly.
        nodes = search_fn(self, queries, 2 * k + 1)
        scores = np.zeros(nodes.shape)
        for query_values, values in zip(queries.T, self.vectors.T):
            scores += query_values[:, None] * values[nodes]

        # Only a node's k + 1 smallest ids can reach the top k once the query itself is excluded.
        pairs = np.repeat(
            np.arange(nodes.size), np.minimum(self.copies[nodes.ravel()], k + 1)
        )
        hit_vec_ids = self.ids[
            self.first_id[nodes.ravel()[pairs]]
            + position_in_run(flag_run_starts(pairs))
        ]
        hit_query_ids = query_ids[pairs // nodes.shape[1]]
        return pa.table(
            [hit_query_ids, hit_vec_ids, scores.ravel()[pairs]], schema=_HITS_SCHEMA
        )


def _search_bundle(
    k: int, search_fn: _SearchFunction, bundle: pa.Table, block: pa.Table
) -> pa.Table:
    if not len(bundle) or not len(block):
        return _HITS_SCHEMA.empty_table()
    query_ids, queries = _to_sorted_arrays(block)
    shards = [_Shard(bundle, row) for row in range(len(bundle))]
    results = []
    for start in range(0, len(queries), _QUERIES_PER_BATCH):
        batch = slice(start, start + _QUERIES_PER_BATCH)
        hits = [
            _top_k_hits(shard.hits(query_ids[batch], queries[batch], k, search_fn), k)
            for shard in shards
        ]
        results.append(_top_k_hits(pa.concat_tables(hits), k))
    return pa.concat_tables(results)


def _top_k_hits(hits: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` hits for each query, excluding self-matches."""
    query_ids, vec_ids, scores = (column.to_numpy() for column in hits.columns)
    order = np.lexsort([vec_ids, -scores, query_ids])
    order = order[vec_ids[order] != query_ids[order]]
    return hits.take(order[position_in_run(flag_run_starts(query_ids[order])) < k])
