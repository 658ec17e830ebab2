"""Distribution and year-over-year stability of brand spending."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxlake.claims.profiles import brand_shares
from rxlake.functions.money import sum_dollars, to_cents
from rxlake.functions.numbers import ceil_share, correlation, ratio, try_sum_counts
from rxlake.models.features import AMOUNT_COLUMNS, SHARE_COLUMNS
from rxlake.operators.joins import lookup_join, materialize_and_measure
from rxlake.operators.ordering import (
    DECILES,
    exact_quantiles,
    add_running_totals,
    rank_distinct_values,
)
from rxlake.sources.dataset import get_distinct_years
from rxlake.sources.scratch import materialize


def brand_mix(profiles: DataFrame) -> DataFrame:
    """Compute yearly totals and brand shares by state and specialty, by each alone, and overall."""
    # Indexed by grouping ID, whose two low bits indicate whether state and specialty are rolled up.
    breakdowns = F.lit(["state_specialty", "state", "specialty", "all"])
    grouping_sets = [
        ["year", "state", "specialty"],
        ["year", "state"],
        ["year", "specialty"],
        ["year"],
    ]
    aggregations = {
        "prescribers": F.count("*"),
        "total_claims": try_sum_counts("total_claims"),
        "total_cost": sum_dollars("total_cost"),
        "brand_claims": try_sum_counts("brand_claims"),
        "brand_cost": sum_dollars("brand_cost"),
    }
    return (
        profiles.groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            F.get(breakdowns, F.grouping_id().cast("int")).alias("breakdown"),
            *[expr.alias(name) for name, expr in aggregations.items()],
        )
        .select("year", "breakdown", "state", "specialty", *aggregations)
        .withColumns(brand_shares())
    )


def concentration(spend: DataFrame) -> DataFrame:
    """Compute yearly concentration metrics for brand cost.

    Includes the shares of the top 1% and 10%, the minimum number of prescribers accounting for
    half of the cost, and the Gini coefficient.
    """
    num_tied, cents = F.col("tied"), F.col("cents")
    cost_counts = spend.groupBy("year", to_cents("brand_cost").alias("cents")).agg(
        F.count("*").alias("tied")
    )
    ranked = add_running_totals(
        cost_counts,
        ["year"],
        [F.desc("cents")],
        people=num_tied,
        spent=num_tied * cents,
    )
    num_prescribers = F.col("overall_people")
    total_cents = F.col("overall_spent")
    num_above = F.col("running_people") - num_tied
    num_below = num_prescribers - F.col("running_people")

    def compute_top_share(fraction: Fraction) -> Column:
        num_remaining = F.greatest(
            ceil_share(num_prescribers, fraction) - num_above, F.lit(0)
        )
        return ratio(
            F.sum(cents * F.least(num_remaining, num_tied)), F.max(total_cents)
        )

    cents_to_half = total_cents / 2 - (F.col("running_spent") - num_tied * cents)
    reaches_half = (cents_to_half > 0) & (cents_to_half <= num_tied * cents)
    prescribers_for_half = F.when(
        reaches_half, num_above + F.ceil(ratio(cents_to_half, cents))
    )
    return ranked.groupBy("year").agg(
        F.max(num_prescribers).alias("prescribers"),
        (F.max(total_cents) / 100).alias("brand_cost"),
        compute_top_share(Fraction(1, 100)).alias("top_1pct_share"),
        compute_top_share(Fraction(1, 10)).alias("top_10pct_share"),
        F.min(prescribers_for_half).alias("prescribers_for_half"),
        ratio(
            F.sum(cents * num_tied * (num_below - num_above)),
            F.max(total_cents * num_prescribers),
        ).alias("gini"),
    )


def _count_deciles_below(col_name: str) -> Column:
    """Count how many of the nine ``quantiles`` are strictly below the value in ``col_name``."""
    edges = (F.get("quantiles", index) for index in range(len(DECILES)))
    return sum((edge < F.col(col_name)).cast("int") for edge in edges)


def decile_transitions(spend: DataFrame) -> DataFrame:
    """Count year-over-year prescriber transitions between brand cost deciles; 0 means absent."""
    years = get_distinct_years(spend)
    # Small enough to broadcast: nine decile edges per year.
    edges = F.broadcast(exact_quantiles(spend, ["year"], "brand_cost", DECILES))
    with_decile = spend.join(edges, "year").select(
        "npi", "year", (_count_deciles_below("brand_cost") + 1).alias("decile")
    )

    def decile_at_offset(year_offset: int) -> Column:
        is_target_year = F.col("year") == F.col("from_year") + year_offset
        return F.max(F.when(is_target_year, F.col("decile")).otherwise(0))

    origin_window = Window.partitionBy("from_year", "from_decile")
    return (
        with_decile.withColumn(
            "from_year", F.explode(F.array("year", F.col("year") - 1))
        )
        .filter(F.col("from_year").isin([year for year in years if year + 1 in years]))
        .groupBy("npi", "from_year")
        .agg(
            decile_at_offset(0).alias("from_decile"),
            decile_at_offset(1).alias("to_decile"),
        )
        .groupBy("from_year", "from_decile", "to_decile")
        .agg(F.count("*").alias("prescribers"))
        .withColumn(
            "share", F.col("prescribers") / F.sum("prescribers").over(origin_window)
        )
    )


def compute_cost_correlations(spend: DataFrame) -> DataFrame:
    """Compute the Spearman rank and log-scale correlations of brand cost for each pair of years.

    Only prescribers present in both years are included.
    """
    year_cols = ["from_year", "to_year"]
    cost_cols = ["from_cost", "to_cost"]
    spend = spend.select("npi", "year", "brand_cost")
    years = F.lit(get_distinct_years(spend)).cast("array<int>")
    # Keep npi to avoid skew: it distributes the many prescribers with no brand cost across tasks.
    paired = materialize(
        spend.toDF("npi", "from_year", "from_cost")
        .withColumn("to_year", F.explode(years))
        .filter(F.col("to_year") > F.col("from_year"))
        .join(spend.toDF("npi", "to_year", "to_cost"), ["npi", "to_year"])
        .select("npi", *year_cols, *cost_cols)
    )

    join_keys = [*year_cols, "side", "cost"]
    rank_counts = rank_distinct_values(
        paired.unpivot(year_cols, cost_cols, "side", "cost"),
        [*year_cols, "side"],
        "cost",
    )
    avg_rank = F.col("below") + (F.col("equal") + 1) / 2
    ranks = materialize_and_measure(
        rank_counts.select(*join_keys, avg_rank.alias("rank"))
    )
    ranked = paired
    for cost_col in cost_cols:
        keyed = ranked.withColumns({"side": F.lit(cost_col), "cost": F.col(cost_col)})
        ranked = lookup_join(keyed, ranks, join_keys).withColumnRenamed(
            "rank", f"{cost_col}_rank"
        )

    return ranked.groupBy(year_cols).agg(
        F.count("*").alias("prescribers"),
        correlation("from_cost_rank", "to_cost_rank").alias("rank_correlation"),
        correlation(F.log1p("from_cost"), F.log1p("to_cost")).alias("log_correlation"),
    )


def compute_feature_drift(profiles: DataFrame) -> DataFrame:
    """Compute each feature's population stability index (PSI) on the previous year's deciles."""
    num_bins = len(DECILES) + 1
    feature_window = Window.partitionBy("year", "feature")
    bins = _build_drift_bins(profiles).withColumns(
        {
            f"{period}_total": F.sum(f"{period}_rows").over(feature_window)
            for period in ("previous", "current")
        }
    )

    def compute_bin_psi(previous_rows: Column, current_rows: Column) -> Column:
        """Return one bin's PSI term, adding 0.5 to each count so empty bins have a finite log."""
        previous_share = (previous_rows + 0.5) / (
            F.col("previous_total") + num_bins / 2
        )
        current_share = (current_rows + 0.5) / (F.col("current_total") + num_bins / 2)
        return (current_share - previous_share) * F.log(current_share / previous_share)

    nonempty_bins_psi = F.sum(
        compute_bin_psi(F.col("previous_rows"), F.col("current_rows"))
    )
    empty_bins_psi = (num_bins - F.count("*")) * F.max(
        compute_bin_psi(F.lit(0), F.lit(0))
    )
    return bins.groupBy("year", "feature").agg(
        ratio(F.sum("previous_sum"), F.sum("previous_rows")).alias("previous_mean"),
        ratio(F.sum("current_sum"), F.sum("current_rows")).alias("current_mean"),
        (nonempty_bins_psi + empty_bins_psi).alias("stability_index"),
    )


def _build_drift_bins(profiles: DataFrame) -> DataFrame:
    """Count and sum current and previous year values, binned by the previous year's deciles."""
    feature_cols = [
        F.zeroifnull(name).cast("double").alias(name)
        for name in (*AMOUNT_COLUMNS, *SHARE_COLUMNS)
    ]
    values = profiles.select("year", *feature_cols).unpivot(
        "year", None, "feature", "value"
    )
    years = get_distinct_years(profiles)
    baseline_values = values.filter(
        F.col("year").isin([year for year in years if year + 1 in years])
    )
    deciles = exact_quantiles(baseline_values, ["year", "feature"], "value", DECILES)
    # Small enough to broadcast: nine decile edges per year and feature.
    edges = F.broadcast(deciles.withColumn("year", F.col("year") + 1))

    # Each value counts as current in its own year and as previous in the following year.
    previous = F.when(F.col("age") == 1, F.col("value"))
    current = F.when(F.col("age") == 0, F.col("value"))
    return (
        values.withColumn("age", F.explode(F.lit([0, 1])))
        .withColumn("year", F.col("year") + F.col("age"))
        .join(edges, ["year", "feature"])
        .groupBy("year", "feature", _count_deciles_below("value").alias("bin"))
        .agg(
            F.count(previous).alias("previous_rows"),
            F.sum(previous).alias("previous_sum"),
            F.count(current).alias("current_rows"),
            F.sum(current).alias("current_sum"),
        )
    )
