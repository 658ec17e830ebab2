"""Ranking metrics for DataFrames with a ``score`` and a binary (0 or 1) ``label``."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxlake.functions.arrays import count_below
from rxlake.functions.numbers import ceil_share, ratio, sum_where
from rxlake.operators.joins import lookup_join
from rxlake.operators.ordering import add_running_totals, add_row_number


def flag_top(
    scored_df: DataFrame, groups: Sequence[str], key: str, fraction: Fraction
) -> DataFrame:
    """Add ``position`` by descending score, ``group_size`` and ``flagged`` (top ``fraction``).

    Ties are broken by ascending ``key``, which fixes the flagged count and avoids label leakage.
    """
    ranked_df = add_row_number(scored_df, groups, [F.desc("score"), key])
    return ranked_df.withColumn(
        "flagged", F.col("position") <= ceil_share("group_size", fraction)
    )


def _pairs(n_rows: Column, n_positives: Column) -> Column:
    return n_positives.cast("double") * (n_rows - n_positives)


def ranking_metrics(ranked_df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Summarize ``flag_top`` output by group: rows, positives, auroc, flagged, hits and precision.

    AUROC is exact. It uses the rank-sum statistic with average ranks for ties, avoiding pairwise
    comparisons, and is null if a class is missing. Both metrics are null for groups without scores.
    """
    by_score_df = ranked_df.groupBy(*groups, "score").agg(
        F.count("*").alias("rows"),
        F.sum("label").alias("positives"),
        (F.max("group_size") - (F.min("position") + F.max("position")) / 2).alias(
            "outranked"
        ),
        F.count_if("flagged").alias("flagged"),
        sum_where(F.col("flagged"), "label").alias("hits"),
    )
    count_columns = ["rows", "positives", "flagged", "hits"]
    totals_df = by_score_df.groupBy(*groups).agg(
        *[F.zeroifnull(F.sum(name)).alias(name) for name in count_columns],
        F.sum(F.col("positives") * F.col("outranked")).alias("outranked"),
        (F.count("score") > 0).alias("scored"),
    )
    n_positives = F.col("positives")
    u_stat = F.col("outranked") - n_positives / 2 * (n_positives - 1)
    return totals_df.select(
        *groups,
        "rows",
        "positives",
        F.when(
            F.col("scored"), ratio(u_stat, _pairs(F.col("rows"), n_positives))
        ).alias("auroc"),
        "flagged",
        "hits",
        F.when(F.col("scored"), ratio("hits", "flagged")).alias("precision"),
    )


def roc_curve(scored_df: DataFrame) -> DataFrame:
    """Return one ROC point per distinct score, using that score as an inclusive threshold."""
    by_score_df = scored_df.groupBy("score").agg(
        F.sum("label").alias("positives"), F.sum(1 - F.col("label")).alias("negatives")
    )
    cumulative_df = add_running_totals(
        by_score_df,
        [],
        [F.desc("score")],
        positives=F.col("positives"),
        negatives=F.col("negatives"),
    )
    true_positives = F.col("running_positives")
    false_positives = F.col("running_negatives")
    return cumulative_df.select(
        "score",
        true_positives.alias("true_positives"),
        false_positives.alias("false_positives"),
        ratio(true_positives, "overall_positives").alias("true_positive_rate"),
        ratio(false_positives, "overall_negatives").alias("false_positive_rate"),
        ratio(true_positives, true_positives + false_positives).alias(
            "precision_at_threshold"
        ),
    )


def binned_auroc(
    scored_df: DataFrame, groups: Sequence[str], bins: int = 1000
) -> DataFrame:
    """Return rows, positives and approximate AUROC per group, accurate to about ``1 / bins``.

    Requires two scans and no sort. Thresholds are approximate score quantiles. A score equal to a
    threshold gets its own bin, so frequent scores are never binned with other scores.
    """
    probabilities = F.expr(
        f"array({', '.join(f'{i} / {bins}' for i in range(1, bins + 1))})"
    )
    thresholds_df = scored_df.groupBy(*groups).agg(
        F.percentile_approx("score", probabilities, 5 * bins).alias("thresholds")
    )
    bin_index = count_below(F.col("thresholds"), F.col("score"), bins)
    on_threshold = F.get("thresholds", F.col("passed")).eqNullSafe(F.col("score"))
    by_bin_df = (
        lookup_join(scored_df.select(*groups, "score", "label"), thresholds_df, groups)
        .withColumn("passed", bin_index)
        .groupBy(*groups, "passed", on_threshold.alias("on_threshold"))
        .agg(
            F.sum("label").alias("positives"),
            F.sum(1 - F.col("label")).alias("negatives"),
        )
    )
    bin_window = Window.partitionBy(*groups).orderBy("passed", "on_threshold")
    negatives_below = F.sum("negatives").over(bin_window) - F.col("negatives") / 2
    n_rows = F.sum(F.col("positives") + F.col("negatives"))
    n_positives = F.sum("positives")
    return (
        by_bin_df.withColumn("wins", F.col("positives") * negatives_below)
        .groupBy(*groups)
        .agg(
            n_rows.alias("rows"),
            n_positives.alias("positives"),
            ratio(F.sum("wins"), _pairs(n_rows, n_positives)).alias("auroc"),
        )
    )
