"""Test HNSW approximate nearest neighbour search against brute force."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from rxlake.llm.hnsw import HnswGraph, HnswConfig
from rxlake.llm.neighbours import build_index, measure_recall, find_nearest_neighbours
from rxlake.llm.queries import nearest_embeddings
from rxlake.sources.literals import create_local_dataframe
from tests.helpers import configured
from tests.llm.samples import collect_multiset, with_clashing_columns


def table(spark, rows):
    return create_local_dataframe(spark, rows, "vec_id long, embedding array<double>")


def exact_neighbours(vectors, query_id, k):
    scores = {
        vec_id: float(np.dot(vector, vectors[query_id]))
        for vec_id, vector in vectors.items()
        if vec_id != query_id and len(vector) == len(vectors[query_id])
    }
    top_k_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
    return [
        (query_id, rank, vec_id, scores[vec_id])
        for rank, vec_id in enumerate(top_k_ids, 1)
    ]


def recall(results, vectors, query_ids, k):
    ground_truth = {
        (row[0], row[2])
        for query_id in query_ids
        for row in exact_neighbours(vectors, query_id, k)
    }
    assert len(results) == len(ground_truth)
    for row in results:
        assert row.score == pytest.approx(
            np.dot(vectors[row.query_id], vectors[row.vec_id]), 1e-12
        )
    return len(ground_truth & {(row.query_id, row.vec_id) for row in results}) / len(
        ground_truth
    )


@pytest.mark.parametrize("kind", ["uniform", "unequal lengths", "clustered"])
def test_hnsw_recall_is_at_least_90_percent(kind):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(4000, 48))
    if kind == "unequal lengths":
        vectors *= rng.lognormal(0, 1, (4000, 1))
    if kind == "clustered":
        vectors += 8 * rng.normal(size=(40, 48))[rng.integers(40, size=4000)]
    results = HnswGraph.build(vectors, HnswConfig()).search(vectors[:300], 20)
    ground_truth = np.argsort(-vectors[:300] @ vectors.T)[:, :20]
    assert (
        np.mean(
            [
                np.isin(expected, actual)
                for expected, actual in zip(ground_truth, results)
            ]
        )
        >= 0.9
    )


def test_search_has_high_recall_on_dataset_embeddings(spark, given_folder):
    rows = pq.read_table(f"{given_folder}/embeddings.parquet").to_pylist()
    vectors = {row["vec_id"]: np.array(row["embedding"]) for row in rows}
    results = nearest_embeddings(spark, given_folder).collect()
    assert (
        recall(results, vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20)
        >= 0.9
    )


def test_results_merge_across_shards_and_blocks_and_duplicates_do_not_skew_shards(
    spark,
):
    vectors = np.random.default_rng(2).normal(size=(3000, 24))
    vectors[::3] = vectors[0]
    vectors_df = table(spark, enumerate(vectors.tolist()))
    index = build_index(vectors_df, shard_rows=700)
    shard_sizes = [len(shard.ids) for shard in index.collect()]
    assert sum(shard_sizes) == 3000 and len(shard_sizes) == 5 and max(shard_sizes) < 700

    results = find_nearest_neighbours(
        index, vectors_df.filter("vec_id % 50 = 0"), 10, block_queries=25
    ).collect()
    assert recall(results, dict(enumerate(vectors)), range(0, 3000, 50), 10) >= 0.9
    assert [row.vec_id for row in sorted(results) if row.query_id == 0] == list(
        range(3, 33, 3)
    )


def test_results_are_independent_of_shuffle_partition_count(spark):
    vectors_df = table(
        spark, enumerate(np.random.default_rng(3).normal(size=(1500, 8)).tolist())
    )
    index = build_index(vectors_df, shard_rows=300)
    baseline = collect_multiset(find_nearest_neighbours(index, vectors_df, 3))
    with configured(spark, {"spark.sql.shuffle.partitions": "1"}):
        assert (
            collect_multiset(find_nearest_neighbours(index, vectors_df, 3)) == baseline
        )


def test_measured_recall_matches_reference_for_low_quality_index(spark):
    vectors = np.random.default_rng(4).normal(size=(1000, 32))
    vectors_df = table(spark, enumerate(vectors.tolist()))
    index = build_index(vectors_df, HnswConfig(2, 2), 400)
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    results = find_nearest_neighbours(index, queries_df, 5, search_beam=1).collect()
    expected_recall = recall(results, dict(enumerate(vectors)), range(0, 1000, 10), 5)
    assert measure_recall(index, queries_df, 5, search_beam=1) == expected_recall < 0.9
    assert measure_recall(index, queries_df.limit(0), 5) is None


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_vectors = {
        -20: [1, 0],
        1: [1, 0],
        2: [1, 0],
        3: [-1, 2],
        4: [1e30, 1],
        5: [0, 1e-30],
        6: [1],
    }
    invalid_vectors = [None, [], [0, 0], [1, None], [math.nan, 1], [math.inf, 1]]
    rows = [
        *valid_vectors.items(),
        *enumerate(invalid_vectors, 10),
        (None, [9, 9]),
        (1, [1, 0]),
        (2, [7, 7]),
    ]
    vectors_df = with_clashing_columns(
        table(spark, rows), ["shard", "block", "score", "dimensions"]
    )
    results = find_nearest_neighbours(
        build_index(vectors_df, shard_rows=3), vectors_df, 20
    ).collect()
    assert sorted(results) == [
        row
        for query_id in valid_vectors
        for row in exact_neighbours(valid_vectors, query_id, 20)
    ]


def test_empty_index_or_query_set_returns_no_rows(spark):
    empty_df = table(spark, [])
    single_vector_df = table(spark, [(1, [1.0])])
    assert (
        find_nearest_neighbours(build_index(empty_df), single_vector_df, 5).collect()
        == []
    )
    assert (
        find_nearest_neighbours(build_index(single_vector_df), empty_df, 5).collect()
        == []
    )
