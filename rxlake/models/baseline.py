"""Persistence baseline: predict next year's top brand spenders from this year's brand cost."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxlake.claims.labels import with_future_cost
from rxlake.claims.profiles import specialty_or_unknown
from rxlake.functions.money import sum_dollars
from rxlake.functions.numbers import ceil_share, ratio, integer_divide
from rxlake.models.features import SPECIALTY_PREFIX
from rxlake.operators.ordering import exact_quantiles
from rxlake.operators.ranking_metrics import flag_top, ranking_metrics
from rxlake.settings import TOP_SHARE, Settings

BASELINE = "baseline"


def with_baseline_score(labelled_df: DataFrame) -> DataFrame:
    """Add a ``score`` column equal to the profile's brand cost."""
    return labelled_df.withColumn("score", F.col("brand_cost"))


def rank_for_review(scored_df: DataFrame, *group_cols: str) -> DataFrame:
    """Rank prescribers by score and flag the top ``TOP_SHARE``, the review team's capacity."""
    return flag_top(scored_df, group_cols, "npi", TOP_SHARE)


def evaluate(scored_df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute exact AUROC and precision among flagged rows, per group or as one overall row."""
    ranked_df = rank_for_review(
        scored_df.select(*group_cols, "npi", "score", "label"), *group_cols
    )
    return ranking_metrics(ranked_df, group_cols).withColumnRenamed(
        "precision", "precision_at_top_10pct"
    )


def backtest(scored_df: DataFrame) -> DataFrame:
    """Compute metrics for each feature year, overall and by specialty."""
    segments = F.array(
        F.lit("all"), F.concat(F.lit(SPECIALTY_PREFIX), specialty_or_unknown())
    )
    metrics = evaluate(
        scored_df.withColumn("segment", F.explode(segments)), "year", "segment"
    )
    return metrics.withColumnsRenamed({"year": "feature_year", "rows": "prescribers"})


def compute_capacity_curve(scored_df: DataFrame, next_year_cost: float) -> DataFrame:
    """Compute hit rate, recall, lift and ``next_year_cost`` coverage at 1% to 100% review capacity.

    Prescribers are pre-aggregated by the lowest capacity that includes them, so at most 100 rows
    are replicated for each capacity.
    """
    ranked_df = rank_for_review(
        scored_df.select("npi", "score", "label", "next_brand_cost")
    )
    first_capacity = (
        integer_divide(100 * (F.col("position") - 1), F.col("group_size")) + 1
    )
    bucket_totals = ranked_df.groupBy(first_capacity.alias("first_capacity")).agg(
        F.count("*").alias("prescribers"),
        F.sum("label").alias("positives"),
        sum_dollars("next_brand_cost").alias("cost"),
    )
    is_reviewed = F.col("first_capacity") <= F.col("capacity_percent")
    flagged_count = F.sum(F.when(is_reviewed, F.col("prescribers")))
    hits = F.sum(F.when(is_reviewed, F.col("positives")))
    return (
        bucket_totals.withColumn(
            "capacity_percent", F.explode(F.sequence(F.lit(1), F.lit(100)))
        )
        .groupBy("capacity_percent")
        .agg(
            flagged_count.alias("flagged"),
            hits.alias("hits"),
            (hits / flagged_count).alias("hit_rate"),
            ratio(hits, F.sum("positives")).alias("recall"),
            ratio(
                hits / flagged_count, F.sum("positives") / F.sum("prescribers")
            ).alias("lift"),
            ratio(sum_dollars("cost", is_reviewed), F.lit(next_year_cost)).alias(
                "cost_reached_share"
            ),
        )
    )


def compute_share_sensitivity(
    spend_df: DataFrame, settings: Settings, percents: Sequence[int] = (1, 2, 5, 10, 20)
) -> DataFrame:
    """Compute metrics using each percentage as both the top-spender share and review capacity.

    The ranking is independent of the percentage, so prescribers are sorted only once.
    """
    shares = {
        percent: Fraction(percent, 100) for percent in sorted(percents, reverse=True)
    }
    outcomes = spend_df.filter(F.col("year") == settings.label_year)
    quantiles = exact_quantiles(
        outcomes, [], "brand_cost", [1 - s for s in shares.values()]
    )
    cutoffs = dict(zip(shares, quantiles.first().quantiles))

    def build_outcome(percent: int) -> Column:
        cutoff = F.lit(cutoffs.get(percent)).cast("double")
        return F.struct(
            F.lit(percent).alias("top_percent"),
            cutoff.alias("cutoff"),
            F.when(F.col("next_brand_cost") > cutoff, 1).otherwise(0).alias("label"),
            (F.col("position") <= ceil_share("group_size", shares[percent])).alias(
                "flagged"
            ),
        )

    prescribers = spend_df.filter(F.col("year") == settings.feature_year)
    scored_df = with_baseline_score(
        with_future_cost(prescribers, outcomes, (), settings.years_ahead)
    )
    ranked_df = rank_for_review(
        scored_df.select("npi", "score", "next_brand_cost")
    ).select(
        "score",
        "position",
        "group_size",
        F.inline(F.array(*map(build_outcome, shares))),
    )
    return ranking_metrics(ranked_df, ["top_percent", "cutoff"]).withColumnsRenamed(
        {"rows": "prescribers", "precision": "precision_at_top"}
    )
