"""Test generic operators against brute-force references on data with key skew, ties and nulls."""

import math
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxlake.operators.bootstrap import bootstrap_metrics, poisson_weights
from rxlake.operators.components import connected_components
from rxlake.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    lookup_join,
    materialize_and_measure,
)
from rxlake.operators.ordering import (
    exact_quantiles,
    add_running_totals,
    rank_distinct_values,
    add_next_value,
    add_row_number,
)
from rxlake.operators.ranking_metrics import (
    binned_auroc,
    flag_top,
    ranking_metrics,
    roc_curve,
)
from rxlake.operators.sizing import estimate_num_partitions
from rxlake.sources.literals import create_local_dataframe
from rxlake.sources.scratch import materialize
from tests.helpers import configured, pairwise_auroc, values

TENTH = Fraction(1, 10)
SCORED_SCHEMA = "grp string, id long, score double, label int"


def make_scored_rows(n_rows=400, groups=("big", "big", "big", "small", None)):
    """Generate scored rows with about 40% zero scores and ties among the rest."""
    rng = random.Random(3)
    scores = [
        0.0 if rng.random() < 0.4 else float(rng.randrange(60)) for _ in range(n_rows)
    ]
    return [
        (rng.choice(groups), row_id, score, int(rng.random() < 0.1 + score / 100))
        for row_id, score in enumerate(scores)
    ]


def by_group(rows):
    return {
        group: [row for row in rows if row[0] == group]
        for group in {row[0] for row in rows}
    }


def sort_by_score_desc(rows):
    return sorted(rows, key=lambda row: (-row[2], row[1]))


def test_running_totals_match_sequential_sum(spark, either_size):
    rows = make_scored_rows()
    totals = add_running_totals(
        create_local_dataframe(spark, rows, SCORED_SCHEMA),
        ["grp"],
        ["id"],
        hits=F.col("label"),
    )
    groups = by_group(rows)
    assert values(totals, "id", "running_hits", "overall_hits") == [
        (
            i,
            sum(r[3] for r in groups[group] if r[1] <= i),
            sum(r[3] for r in groups[group]),
        )
        for group, i, _, _ in rows
    ]


def test_row_numbers_are_contiguous_across_range_partitions(spark, like_large_data):
    rows = make_scored_rows()
    ranked = add_row_number(
        create_local_dataframe(spark, rows, SCORED_SCHEMA), [], [F.desc("score"), "id"]
    )
    assert values(ranked, "position", "id") == list(
        enumerate((r[1] for r in sort_by_score_desc(rows)), 1)
    )


def test_single_group_is_ranked_across_multiple_partitions(spark, like_large_data):
    ranked = add_row_number(spark.range(5000), [], ["id"])
    partition_sizes = values(ranked.groupBy(F.spark_partition_id()).count(), "count")
    assert len(partition_sizes) > 1 and max(partition_sizes) < 0.7 * 5000


def test_next_value_crosses_range_partition_boundaries(spark, like_large_data):
    rows = make_scored_rows()
    result = add_next_value(
        create_local_dataframe(spark, rows, SCORED_SCHEMA), ["grp"], "id", "next_id"
    )
    assert dict(values(result, "id", "next_id")) == {
        i: min((r[1] for r in rows if r[0] == group and r[1] > i), default=None)
        for group, i, _, _ in rows
    }


def test_ranks_only_range_partition_around_quantile(spark, like_large_data):
    ranks = dict(
        values(
            rank_distinct_values(spark.range(5000), [], "id", near=TENTH), "id", "below"
        )
    )
    assert ranks[499] == 499 and len(ranks) < 2000


def test_value_ranks_count_rows_below_equal_and_above(spark, either_size):
    rows = make_scored_rows()
    ranks = rank_distinct_values(
        create_local_dataframe(spark, rows, SCORED_SCHEMA), ["grp"], "score"
    ).collect()
    assert len(ranks) == len({(row[0], row[2]) for row in rows})
    for rank in ranks:
        group_scores = np.array([row[2] for row in by_group(rows)[rank.grp]])
        masks = [
            group_scores < rank.score,
            group_scores == rank.score,
            group_scores > rank.score,
        ]
        assert [rank.below, rank.equal, rank.above] == [mask.sum() for mask in masks]


def test_quantiles_are_observed_values(spark, either_size):
    rows = [*make_scored_rows(), ("single", 0, 5.0, 0)]
    probabilities = [
        TENTH,
        Fraction(1, 5),
        Fraction(1, 2),
        Fraction(9, 10),
        Fraction(1),
    ]
    quantiles = exact_quantiles(
        create_local_dataframe(spark, rows, SCORED_SCHEMA),
        ["grp"],
        "score",
        probabilities,
    )
    sorted_scores = {
        group: sorted(row[2] for row in group_rows)
        for group, group_rows in by_group(rows).items()
    }
    assert dict(quantiles.collect()) == {
        group: [
            scores[math.ceil(len(scores) * probability) - 1]
            for probability in probabilities
        ]
        for group, scores in sorted_scores.items()
    }


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, either_size, how):
    df = create_local_dataframe(
        spark,
        make_scored_rows(groups=("hot", "hot", "a", "b", "lost", None)),
        SCORED_SCHEMA,
    )
    lookup_rows = [
        ("hot", 1),
        ("hot", 2),
        ("a", 3),
        ("b", None),
        ("unused", 5),
        (None, 6),
    ]
    lookup = create_local_dataframe(spark, lookup_rows, "grp string, found int")
    joined = lookup_join(df, lookup, ["grp"], how)
    expected = df.join(lookup, "grp", how)
    assert joined.columns == expected.columns
    assert values(joined, *expected.columns) == values(expected, *expected.columns)


def test_lookup_join_salts_skewed_key_when_it_cannot_broadcast(spark, like_large_data):
    skewed = spark.range(9000).withColumn("key", F.greatest("id", F.lit(7000)))
    joined = lookup_join(skewed, spark.range(9000).toDF("key"), ["key"])
    assert max(values(joined.groupBy(F.spark_partition_id()).count(), "count")) < 5500


def test_lookup_join_rejects_join_types_incompatible_with_salting(spark):
    with pytest.raises(ValueError, match="full"):
        lookup_join(spark.range(1), spark.range(1), ["id"], "full")


def test_broadcast_check_does_not_underestimate_compressible_data(spark):
    compressible = spark.range(2000, numPartitions=1).select(
        F.repeat(F.lit("x"), 1000).alias("text")
    )
    with configured(spark, {BROADCAST_LIMIT_SETTING: "100000"}):
        assert not materialize_and_measure(compressible).small
        assert materialize_and_measure(compressible.limit(10)).small


def test_partition_estimate_scales_between_core_count_and_shuffle_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    original_setting = spark.conf.get("spark.sql.shuffle.partitions")
    with configured(spark, {"spark.sql.shuffle.partitions": 3 * cores}):
        estimates = [
            estimate_num_partitions(spark.range(n * cores), rows_per_task=10)
            for n in (0, 20, 900)
        ]
    assert estimates == [cores, 2 * cores, 3 * cores]
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_setting


def test_ranking_metrics_match_reference(spark, either_size):
    rows = [
        *make_scored_rows(),
        ("no positives", 0, 1.0, 0),
        ("no negatives", 0, 1.0, 1),
    ]
    ranked = flag_top(
        create_local_dataframe(spark, rows, SCORED_SCHEMA), ["grp"], "id", TENTH
    )
    metrics = ranking_metrics(ranked, ["grp"]).collect()
    assert len(metrics) == len(by_group(rows))
    for actual in metrics:
        _, _, scores, labels = zip(*sort_by_score_desc(by_group(rows)[actual.grp]))
        flagged = labels[: math.ceil(len(labels) / 10)]
        assert actual.auroc == pytest.approx(pairwise_auroc(scores, labels))
        assert (actual.flagged, actual.hits) == (len(flagged), sum(flagged))
        assert actual.precision == pytest.approx(np.mean(flagged))


def test_flag_top_breaks_ties_by_lowest_key_not_label(spark):
    rows = [("g", row_id, 1.0, int(row_id >= 2)) for row_id in range(20)]
    ranked = flag_top(
        create_local_dataframe(spark, rows, SCORED_SCHEMA), [], "id", TENTH
    )
    assert values(ranking_metrics(ranked, []), "flagged", "hits", "auroc") == [
        (2, 0, 0.5)
    ]


def test_roc_curve_has_one_point_per_distinct_score(spark, either_size):
    rows = make_scored_rows()
    curve = roc_curve(create_local_dataframe(spark, rows, SCORED_SCHEMA))
    assert values(curve, "score", "true_positives", "false_positives") == [
        (
            score,
            *(sum(r[2] >= score and r[3] == label for r in rows) for label in (1, 0)),
        )
        for score in sorted({row[2] for row in rows})
    ]


def test_binned_auroc_is_accurate_with_mostly_tied_scores(spark, either_size):
    rng = np.random.default_rng(5)
    scores = np.maximum(rng.normal(size=6000), 0.3)
    labels = (scores + rng.normal(size=6000) > 1.5).astype(int)
    rows = zip(["g"] * 6000, range(6000), scores.tolist(), labels.tolist())
    binned = binned_auroc(
        materialize(create_local_dataframe(spark, rows, SCORED_SCHEMA)),
        ["grp"],
        bins=200,
    ).first()
    assert (binned.rows, binned.positives) == (6000, labels.sum())
    assert binned.auroc == pytest.approx(pairwise_auroc(scores, labels), abs=1 / 200)


def test_bootstrap_weights_are_poisson_with_mean_one():
    weights = poisson_weights(np.arange(-500, 500), np.arange(300))
    assert (weights.mean(), weights.var()) == pytest.approx((1, 1), abs=0.02)
    assert np.abs(np.corrcoef(weights[:, :20].T) - np.eye(20)).max() < 0.15


@pytest.mark.parametrize("block_rows", [7, 2048])
def test_bootstrap_matches_explicit_resampling(spark, block_rows):
    scored = create_local_dataframe(spark, make_scored_rows(150), SCORED_SCHEMA)
    ranked = materialize(flag_top(scored, [], "id", TENTH))
    samples = bootstrap_metrics(
        ranked, [], "id", TENTH, 25, seed=9, block_rows=block_rows
    )

    seeded = ranked.orderBy("position").select(
        F.xxhash64("id", F.lit(9)), "score", "label"
    )
    row_seeds, scores, labels = map(np.array, zip(*seeded.collect()))
    weights = poisson_weights(row_seeds, np.arange(25))
    results = values(samples, "resample", "auroc", "precision")
    assert len(results) == 25
    for resample, auroc, precision in results:
        indices = np.repeat(np.arange(150), weights[:, resample])
        assert auroc == pytest.approx(pairwise_auroc(scores[indices], labels[indices]))
        assert precision == pytest.approx(
            labels[indices[: math.ceil(len(indices) / 10)]].mean()
        )


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = list(range(60))
    star = list(range(100, 400))
    edges = [*zip(chain, chain[1:]), *((100, leaf) for leaf in star)]
    edges += [(7, 8), (500, 501), (600, 600)]
    components = connected_components(
        create_local_dataframe(spark, edges, "a long, b long")
    )
    members = components.groupBy("component").agg(F.sort_array(F.collect_list("node")))
    assert sorted(row[1] for row in members.collect()) == [chain, star, [500, 501]]
