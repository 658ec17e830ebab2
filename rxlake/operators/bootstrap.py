"""Poisson bootstrap for AUROC and precision in the top fraction of a ranking.

Rows are never replicated per resample. The ranking is split into blocks, each block's weights for
all resamples are generated as one matrix, and only a few aggregates per block and resample are
shuffled. Weights depend only on the row key, resample index and seed, so task retries are
deterministic and groups that rank the same keys get paired resamples.
"""

import math
import sys
from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxlake.functions.numbers import ceil_share, ratio, integer_divide
from rxlake.operators.sizing import estimate_num_partitions
from rxlake.sources.scratch import materialize

# Serialize this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(16)])


def bootstrap_metrics(
    ranked_df: DataFrame,
    group_cols: Sequence[str],
    key_col: str,
    top_share: Fraction,
    num_resamples: int = 1000,
    seed: int = 42,
    block_rows: int = 2048,
) -> DataFrame:
    """Compute AUROC and precision per group and resample of a materialized ``flag_top`` result."""
    blocks = ranked_df.select(
        *group_cols,
        integer_divide(F.col("position") - 1, block_rows).alias("block"),
        F.xxhash64(key_col, F.lit(seed)).alias("stream"),
        "position",
        "score",
        "label",
    )
    score_ranges = materialize(
        _aggregate_score_ranges(blocks, group_cols, num_resamples)
    )
    precision_df = _compute_precision(blocks, score_ranges, group_cols, top_share)
    return _compute_auroc(score_ranges, group_cols).join(
        precision_df, [*group_cols, "resample"], "left"
    )


def poisson_weights(row_seeds: np.ndarray, resample_ids: np.ndarray) -> np.ndarray:
    """Generate a Poisson(1) weight per row and resample from each row's SplitMix64 stream."""
    offsets = (resample_ids.astype(np.uint64) + 1) * np.uint64(0x9E3779B97F4A7C15)
    bits = row_seeds.astype(np.uint64)[:, None] + offsets
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return np.searchsorted(_POISSON_CDF, (bits ^ (bits >> 31)) / 2.0**64)


def _aggregate_score_ranges(
    blocks: DataFrame, group_cols: Sequence[str], num_resamples: int
) -> DataFrame:
    """Sum resampled positives and negatives for each block's first, interior and last scores.

    The first and last scores are kept separate because ties can span blocks. ``surplus`` is a
    range's Mann-Whitney U statistic minus the value it would have if all its scores were tied.
    """
    block_cols = [*group_cols, "block"]

    def aggregate_block(block_key, block_pdf):
        block_pdf = block_pdf.sort_values("position")
        scores = block_pdf["score"].to_numpy()
        weights = poisson_weights(
            block_pdf["stream"].to_numpy(), np.arange(num_resamples)
        )
        tie_starts = np.flatnonzero(np.r_[True, scores[1:] != scores[:-1]])
        positives = np.add.reduceat(
            weights * block_pdf["label"].to_numpy()[:, None], tie_starts
        )
        negatives = np.add.reduceat(weights, tie_starts) - positives

        bounds = sorted({0, 1, len(tie_starts) - 1, len(tie_starts)})
        score_ranges = []
        for start, end in zip(bounds, bounds[1:]):
            pos_counts = positives[start:end]
            neg_counts = negatives[start:end]
            negatives_below = neg_counts.sum(0) - neg_counts.cumsum(0) + neg_counts / 2
            totals = {
                "resample": np.arange(num_resamples),
                "score": scores[tie_starts[start]],
                "positives": pos_counts.sum(0),
                "negatives": neg_counts.sum(0),
                "surplus": (pos_counts * (negatives_below - neg_counts.sum(0) / 2)).sum(
                    0
                ),
            }
            score_ranges.append(pd.DataFrame(dict(zip(block_cols, block_key)) | totals))
        return pd.concat(score_ranges)

    totals_ddl = (
        "resample long, score double, positives long, negatives long, surplus double"
    )
    schema = f"{blocks.select(block_cols).schema.toDDL()}, {totals_ddl}"
    # Blocks are small but compute-intensive, so AQE must not coalesce these partitions.
    num_partitions = estimate_num_partitions(blocks)
    return (
        blocks.repartition(num_partitions, *block_cols)
        .groupBy(block_cols)
        .applyInPandas(aggregate_block, schema)
    )


def _compute_auroc(score_ranges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    resample_cols = [*group_cols, "resample"]
    score_totals = score_ranges.groupBy(*resample_cols, "score").agg(
        *[F.sum(name).alias(name) for name in ("positives", "negatives", "surplus")]
    )
    score_window = Window.partitionBy(resample_cols).orderBy("score")
    negatives_below = F.sum("negatives").over(score_window) - F.col("negatives") / 2
    pair_count = F.sum("positives").cast("double") * F.sum("negatives")
    return (
        score_totals.withColumn(
            "wins", F.col("positives") * negatives_below + F.col("surplus")
        )
        .groupBy(resample_cols)
        .agg(ratio(F.sum("wins"), pair_count).alias("auroc"))
    )


def _compute_precision(
    blocks: DataFrame,
    score_ranges: DataFrame,
    group_cols: Sequence[str],
    top_share: Fraction,
) -> DataFrame:
    """Compute precision from block totals, regenerating weights for each resample's cutoff block."""
    resample_cols = [*group_cols, "resample"]
    block_cols = [*group_cols, "block"]
    block_totals = score_ranges.groupBy(*resample_cols, "block").agg(
        F.sum("positives").alias("positives"),
        F.sum(F.col("positives") + F.col("negatives")).alias("drawn"),
    )
    block_window = Window.partitionBy(resample_cols).orderBy("block")
    flagged_count = ceil_share(
        F.sum("drawn").over(Window.partitionBy(resample_cols)), top_share
    )
    cutoffs = materialize(
        block_totals.select(
            *block_cols,
            "resample",
            "drawn",
            flagged_count.alias("flagged"),
            (flagged_count - F.sum("drawn").over(block_window) + F.col("drawn")).alias(
                "places_left"
            ),
            (F.sum("positives").over(block_window) - F.col("positives")).alias(
                "hits_before"
            ),
        ).where(F.col("places_left").between(1, F.col("drawn")))
    )

    def compute_precision_at_cutoffs(block_pdf, cutoffs_pdf):
        block_pdf = block_pdf.sort_values("position")
        weights = poisson_weights(
            block_pdf["stream"].to_numpy(), cutoffs_pdf["resample"].to_numpy()
        )
        flagged_weights = np.clip(
            cutoffs_pdf["places_left"].to_numpy() - (weights.cumsum(0) - weights),
            0,
            weights,
        )
        hits = (
            cutoffs_pdf["hits_before"] + block_pdf["label"].to_numpy() @ flagged_weights
        )
        return cutoffs_pdf[resample_cols].assign(
            precision=hits / cutoffs_pdf["flagged"]
        )

    schema = f"{cutoffs.select(resample_cols).schema.toDDL()}, precision double"
    cutoff_block_keys = cutoffs.select(
        [F.col(name).alias(name) for name in block_cols]
    ).distinct()
    cutoff_blocks = blocks.join(cutoff_block_keys, block_cols, "left_semi")
    return (
        cutoff_blocks.groupBy(block_cols)
        .cogroup(cutoffs.groupBy(block_cols))
        .applyInPandas(compute_precision_at_cutoffs, schema)
    )
