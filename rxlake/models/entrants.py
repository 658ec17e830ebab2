"""Predict new entrants to the top decile, which the prior year's ranking alone cannot identify."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxlake.claims.labels import (
    compute_exact_cutoffs,
    exceeds_cutoff,
    label_profiles,
    with_cutoff,
)
from rxlake.models.baseline import rank_for_review
from rxlake.models.classifiers import LOGISTIC, held_out_scores
from rxlake.models.comparison import store_examples
from rxlake.models.features import NUMERIC_FEATURES, split_by_prescriber
from rxlake.settings import Settings
from rxlake.sources.scratch import materialize

HISTORY_FEATURES = (
    "closeness",
    "best_earlier_closeness",
    "mean_closeness",
    "has_history",
)


def build_entrant_candidates(profiles: DataFrame, settings: Settings) -> DataFrame:
    """Return labelled feature-year profiles outside the top decile, with historical features.

    Closeness ranges from 0 at zero brand cost to 1 at the year's cutoff. To avoid leakage, features
    use no data after the feature year.
    """
    cutoffs = materialize(compute_exact_cutoffs(profiles))
    history_df = with_cutoff(
        profiles.filter(F.col("year") <= settings.feature_year), cutoffs
    )
    closeness = F.sqrt(F.least(F.col("brand_cost") / (F.col("cutoff") + 1), F.lit(1.0)))
    cumulative_window = Window.partitionBy("npi").orderBy("year")
    prior_years_window = cumulative_window.rowsBetween(Window.unboundedPreceding, -1)
    history_exprs = [
        closeness,
        F.zeroifnull(F.max(closeness).over(prior_years_window)),
        F.avg(closeness).over(cumulative_window),
        (F.count("*").over(prior_years_window) > 0).cast("double"),
    ]
    candidates = (
        history_df.withColumns(dict(zip(HISTORY_FEATURES, history_exprs)))
        .filter((F.col("year") == settings.feature_year) & ~exceeds_cutoff())
        .drop("cutoff")
    )
    return label_profiles(
        candidates, profiles, cutoffs, years_ahead=settings.years_ahead
    )


def score_entrants(profiles: DataFrame, settings: Settings) -> DataFrame:
    """Fit on the training candidates, then score the test candidates and flag the top 10%."""
    examples = store_examples(
        split_by_prescriber(build_entrant_candidates(profiles, settings))
    )
    # There are few entrants, so use stronger regularisation to avoid overfitting rare specialties.
    regularised_spec = LOGISTIC.with_params(regParam=0.1)
    scored_df = held_out_scores(
        examples, [regularised_spec], NUMERIC_FEATURES + HISTORY_FEATURES
    )
    return rank_for_review(scored_df).select("npi", "label", "score", "flagged")
