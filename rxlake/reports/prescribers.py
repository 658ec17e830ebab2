"""Prescriber rankings, peer comparisons and year-over-year turnover."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxlake.claims.labels import compute_exact_cutoffs, exceeds_cutoff, with_cutoff
from rxlake.claims.profiles import value_at_year_offset, specialty_or_unknown
from rxlake.functions.numbers import ratio, try_sum_counts
from rxlake.operators.joins import lookup_join, materialize_and_measure
from rxlake.operators.ordering import MEDIAN, is_quantile_value, rank_distinct_values
from rxlake.sources.dataset import get_distinct_years
from rxlake.sources.scratch import materialize


def top_spenders(profiles: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each year's ``top_n`` profiles ranked by brand cost, breaking ties by lowest npi."""
    # Filtering on the rank lets each task keep only its local top N before the shuffle.
    rank = F.row_number().over(
        Window.partitionBy("year").orderBy(F.desc("brand_cost"), "npi")
    )
    return profiles.select(rank.alias("spend_rank"), "*").filter(
        F.col("spend_rank") <= top_n
    )


def yearly_turnover(profiles: DataFrame) -> DataFrame:
    """Count prescribers per year, and how many entered, are leaving or are changing state.

    A turnover count is null if the adjacent year it depends on is missing from the data.
    """
    flags = {
        "entered": value_at_year_offset(-1, "year").isNull(),
        "leaving": value_at_year_offset(1, "year").isNull(),
        "moving": value_at_year_offset(1, "state") != F.col("state"),
    }
    counts = materialize(
        profiles.withColumns(flags)
        .groupBy("year")
        .agg(
            F.count("*").alias("prescribers"),
            *[F.count_if(name).alias(name) for name in flags],
        )
    )
    years = get_distinct_years(counts)

    def null_if_year_missing(col_name: str, offset: int) -> Column:
        return F.when((F.col("year") + offset).isin(years), F.col(col_name)).alias(
            col_name
        )

    turnover_cols = [
        null_if_year_missing("entered", -1),
        null_if_year_missing("leaving", 1),
        null_if_year_missing("moving", 1),
    ]
    return counts.select("year", "prescribers", *turnover_cols)


def top_entrants(profiles: DataFrame) -> DataFrame:
    """Classify each year's new top spenders as 'returning', 'newcomer' or 'riser'."""
    is_top_spender = exceeds_cutoff()
    history_window = (
        Window.partitionBy("npi")
        .orderBy("year")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    history = with_cutoff(profiles, compute_exact_cutoffs(profiles)).withColumns(
        {
            "previous_brand_cost": value_at_year_offset(-1, "brand_cost"),
            "top_last_year": F.coalesce(
                value_at_year_offset(-1, is_top_spender), F.lit(False)
            ),
            "ever_top": F.max(is_top_spender).over(history_window),
        }
    )
    entry_type = (
        F.when(F.col("ever_top"), "returning")
        .when(F.col("previous_brand_cost").isNull(), "newcomer")
        .otherwise("riser")
    )
    has_previous_year = (F.col("year") - 1).isin(get_distinct_years(profiles))
    return history.filter(
        is_top_spender & ~F.col("top_last_year") & has_previous_year
    ).select(
        "npi",
        "year",
        "specialty",
        "brand_cost",
        "previous_brand_cost",
        entry_type.alias("entry_type"),
    )


def peer_ranks(profiles: DataFrame) -> DataFrame:
    """Rank each profile by brand cost within its year and specialty."""
    group_keys = ["year", "specialty"]
    profiles = profiles.withColumn("specialty", specialty_or_unknown())
    ranks = materialize_and_measure(
        rank_distinct_values(profiles, group_keys, "brand_cost")
    )
    medians = ranks.rows.filter(is_quantile_value(MEDIAN)).select(
        *group_keys, F.col("brand_cost").alias("peer_median_cost")
    )
    share = ratio(try_sum_counts("brand_claims"), try_sum_counts("total_claims"))
    shares = profiles.groupBy(group_keys).agg(share.alias("peer_brand_claim_share"))
    with_peer_stats = lookup_join(
        profiles, medians.join(shares, group_keys), group_keys
    )
    return lookup_join(with_peer_stats, ranks, [*group_keys, "brand_cost"]).select(
        "npi",
        *group_keys,
        "brand_cost",
        F.col("group_size").alias("peers"),
        (F.col("above") + 1).alias("peer_rank"),
        F.zeroifnull(ratio("below", F.col("group_size") - 1)).alias("peer_percentile"),
        "peer_median_cost",
        "brand_claim_share",
        "peer_brand_claim_share",
    )
