"""Top-spender cutoffs and training labels (whether a prescriber is a top spender in a later year).

Input profiles need at least ``npi``, ``year`` and ``brand_cost``. They are scanned more than once,
so materialize them first. ``within`` lists additional grouping columns that separate populations.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxlake.operators.ordering import is_quantile_value, rank_distinct_values
from rxlake.settings import TOP_SHARE, Settings


def compute_exact_cutoffs(
    profiles: DataFrame, top_share: Fraction = TOP_SHARE, within: Sequence[str] = ()
) -> DataFrame:
    """Compute each year's exact cutoff: the observed brand cost that a top spender must exceed."""
    ranks = rank_distinct_values(
        profiles, [*within, "year"], "brand_cost", near=1 - top_share
    )
    return ranks.filter(is_quantile_value(1 - top_share)).select(
        *within,
        "year",
        F.col("group_size").alias("prescribers"),
        F.col("brand_cost").alias("cutoff"),
        F.col("above").alias("above_cutoff"),
        F.col("equal").alias("at_cutoff"),
    )


def compute_approximate_cutoffs(
    profiles: DataFrame, top_share: Fraction = TOP_SHARE, accuracy: int = 100_000
) -> DataFrame:
    """Estimate each year's cutoff in one scan, with relative rank error up to ``1 / accuracy``."""
    cutoff = F.percentile_approx("brand_cost", float(1 - top_share), accuracy)
    return profiles.groupBy("year").agg(cutoff.alias("cutoff"))


def with_cutoff(
    profiles: DataFrame,
    cutoffs: DataFrame,
    within: Sequence[str] = (),
    years_ahead: int = 0,
) -> DataFrame:
    """Add the ``cutoff`` for ``year + years_ahead``; null if that year has no profiles."""
    year = (F.col("year") - years_ahead).alias("year")
    # Safe to broadcast: one row per year and group, regardless of the number of prescribers.
    yearly_cutoffs = F.broadcast(cutoffs.select(*within, year, "cutoff"))
    return profiles.join(yearly_cutoffs, [*within, "year"], "left")


def exceeds_cutoff(cost_col: str = "brand_cost") -> Column:
    """Return whether the cost is strictly above the row's ``cutoff``; false if either is null."""
    return F.coalesce(F.col(cost_col) > F.col("cutoff"), F.lit(False))


def with_future_cost(
    profiles: DataFrame,
    outcomes: DataFrame,
    within: Sequence[str] = (),
    years_ahead: int = 1,
) -> DataFrame:
    """Add ``next_brand_cost`` from ``outcomes`` for ``year + years_ahead``; null if unmatched."""
    future_costs = outcomes.select(
        *within,
        "npi",
        (F.col("year") - years_ahead).alias("year"),
        F.col("brand_cost").alias("next_brand_cost"),
    )
    return profiles.join(future_costs, [*within, "npi", "year"], "left")


def label_profiles(
    profiles: DataFrame,
    outcomes: DataFrame,
    cutoffs: DataFrame,
    within: Sequence[str] = (),
    years_ahead: int = 1,
) -> DataFrame:
    """Add ``next_brand_cost`` from ``outcomes``, the label year's ``cutoff``, and ``label``.

    Prescribers missing from the label year are treated as having no spend and labelled 0.
    """
    joined = with_future_cost(profiles, outcomes, within, years_ahead)
    return with_cutoff(joined, cutoffs, within, years_ahead).select(
        *profiles.columns,
        "next_brand_cost",
        "cutoff",
        exceeds_cutoff("next_brand_cost").cast("int").alias("label"),
    )


def label_all_years(
    profiles: DataFrame, cutoffs: DataFrame | None = None, within: Sequence[str] = ()
) -> DataFrame:
    """Label every profile whose next calendar year has a cutoff, using exact cutoffs by default."""
    if cutoffs is None:
        cutoffs = compute_exact_cutoffs(profiles, within=within)
    return label_profiles(profiles, profiles, cutoffs, within).filter(
        F.col("cutoff").isNotNull()
    )


def label_feature_year(
    profiles: DataFrame, settings: Settings, top_share: Fraction = TOP_SHARE
) -> DataFrame:
    """Build the training set by labelling feature-year profiles with label-year outcomes."""
    features = profiles.filter(F.col("year") == settings.feature_year)
    outcomes = profiles.filter(F.col("year") == settings.label_year)
    cutoffs = compute_exact_cutoffs(outcomes, top_share)
    return label_profiles(features, outcomes, cutoffs, years_ahead=settings.years_ahead)
