"""Feature, baseline evaluation and model queries over a data directory or warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxlake.claims.labels import label_all_years, label_feature_year
from rxlake.claims.profiles import specialty_or_unknown
from rxlake.functions.money import sum_dollars, to_cents
from rxlake.functions.numbers import ratio
from rxlake.layers import Layers, Source, open_layers
from rxlake.models import baseline, features, forecast
from rxlake.models.baseline import with_baseline_score
from rxlake.models.entrants import score_entrants
from rxlake.models.explanations import compute_feature_weights
from rxlake.models.features import (
    AMOUNT_COLUMNS,
    MODEL_INPUTS,
    NUMERIC_FEATURES,
    SHARE_COLUMNS,
    add_features,
    is_test,
    is_train,
    split_by_prescriber,
)
from rxlake.models.segments import segment_prescribers
from rxlake.models.specialties import infer_specialties
from rxlake.operators.ranking_metrics import binned_auroc, roc_curve
from rxlake.operators.sizing import bound_partition_size
from rxlake.schemas import CLAIM_AMOUNTS, CLAIM_KEY
from rxlake.sources.scratch import materialize


def _get_labelled_examples(data: Layers, *measures: str) -> DataFrame:
    """Return feature-year profiles with the requested measures, label and train/test split."""
    profiles = data.stored_profiles(*measures, years=data.settings.years)
    return split_by_prescriber(label_feature_year(profiles, data.settings))


def _score_baseline(data: Layers) -> DataFrame:
    return with_baseline_score(_get_labelled_examples(data, "brand_cost"))


def train_test_split(spark: SparkSession, source: Source) -> DataFrame:
    """Return each labelled prescriber's hash bucket and 80/20 train/test assignment.

    The assignment depends only on the NPI, so it is stable across runs, years and regions.
    """
    examples = _get_labelled_examples(open_layers(spark, source), "brand_cost")
    return examples.select("npi", "bucket", "split", "label")


def split_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return each split's size and positive rate, to check that the test set is representative."""
    return features.summarise_split(
        _get_labelled_examples(open_layers(spark, source), "brand_cost")
    )


def model_features(spark: SparkSession, source: Source) -> DataFrame:
    """Return each labelled prescriber's log-transformed amounts, shares and specialty.

    The log transform keeps outliers from dominating a linear model. The output has no nulls.
    """
    examples = add_features(
        _get_labelled_examples(open_layers(spark, source), *MODEL_INPUTS)
    )
    return examples.select("npi", "specialty", *NUMERIC_FEATURES, "split", "label")


def specialty_index(spark: SparkSession, source: Source) -> DataFrame:
    """Return each specialty's encoder index and its training and test row counts.

    The models learn nothing about a specialty that is not ``seen`` in training.
    """
    data = open_layers(spark, source)
    prescribers = data.profiles("specialty", years=[data.settings.feature_year])
    filled_df = prescribers.withColumn("specialty", specialty_or_unknown())
    return features.index_specialties(split_by_prescriber(filled_df))


def scaled_features(spark: SparkSession, source: Source) -> DataFrame:
    """Return the non-zero entries of the scaled feature vectors passed to the classifiers."""
    data = open_layers(spark, source)
    profiles = data.stored_profiles(*MODEL_INPUTS, years=[data.settings.feature_year])
    return features.encode_nonzero_features(add_features(split_by_prescriber(profiles)))


def baseline_review_list(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top 10% of prescribers by feature-year brand cost, for priority review."""
    labelled_df = _get_labelled_examples(
        open_layers(spark, source), "specialty", "state", "brand_cost"
    )
    output_cols = ["score", "specialty", "state", "label"]
    ranked_df = baseline.rank_for_review(
        with_baseline_score(labelled_df).select("npi", *output_cols)
    )
    return ranked_df.filter("flagged").select(
        "npi", F.col("position").alias("score_rank"), *output_cols
    )


def baseline_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the baseline's exact test AUROC, and top-decile precision with its standard error.

    A trained model must outperform these metrics to justify its maintenance cost.
    """
    precision = F.col("precision_at_top_10pct")
    return (
        baseline.evaluate(_score_baseline(open_layers(spark, source)).filter(is_test()))
        .withColumnRenamed("rows", "n_test")
        .withColumn(
            "standard_error", F.sqrt(ratio(precision * (1 - precision), "flagged"))
        )
    )


def baseline_roc_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the ROC curve and precision at every candidate brand cost threshold."""
    curve_df = roc_curve(_score_baseline(open_layers(spark, source)))
    curve_cents_df = curve_df.withColumn("score", to_cents("score").try_cast("long"))
    return curve_cents_df.withColumnRenamed("score", "threshold_cents")


def review_capacity_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the baseline's coverage of next year's top spenders and brand cost at each capacity.

    Returns one row per percent of prescribers reviewed, to help size the review team.
    """
    data = open_layers(spark, source)
    spend_df = data.stored_profiles("brand_cost", years=data.settings.years)
    next_year_df = spend_df.filter(F.col("year") == data.settings.label_year)
    next_year_cost = next_year_df.agg(sum_dollars("brand_cost")).first()[0]
    scored_df = with_baseline_score(label_feature_year(spend_df, data.settings))
    return baseline.compute_capacity_curve(scored_df, next_year_cost)


def top_share_sensitivity(spark: SparkSession, source: Source) -> DataFrame:
    """Evaluate the baseline with top spenders defined as the top 1, 2, 5, 10 or 20 percent.

    Shows whether its performance is robust or an artefact of the 10% cutoff.
    """
    data = open_layers(spark, source)
    spend_df = data.stored_profiles("brand_cost", years=data.settings.years)
    return baseline.compute_share_sensitivity(spend_df, data.settings)


def baseline_backtest(spark: SparkSession, source: Source) -> DataFrame:
    """Backtest the baseline on each pair of consecutive years, overall and by specialty."""
    profiles = open_layers(spark, source).stored_profiles("specialty", "brand_cost")
    return baseline.backtest(with_baseline_score(label_all_years(profiles)))


def approx_auroc(spark: SparkSession, source: Source) -> DataFrame:
    """Approximate baseline AUROC for each pair of consecutive years with about 1,000 thresholds."""
    labelled_df = label_all_years(
        open_layers(spark, source).stored_profiles("brand_cost")
    )
    scored_df = materialize(
        with_baseline_score(labelled_df).select("year", "score", "label")
    )
    return binned_auroc(scored_df, ["year"]).toDF(
        "feature_year", "prescribers", "positives", "auroc"
    )


def new_entrant_model(spark: SparkSession, source: Source) -> DataFrame:
    """Score test prescribers outside the top decile on their likelihood of entering it next year.

    The top 10% by score are ``flagged`` as a watch list to supplement the known top spenders.
    """
    data = open_layers(spark, source)
    return score_entrants(data.stored_profiles(*MODEL_INPUTS), data.settings)


def saved_model_forecast(spark: SparkSession, source: Source) -> DataFrame:
    """Rank label-year prescribers for the coming year using a saved and reloaded model."""
    data = open_layers(spark, source)
    profiles = data.stored_profiles(*MODEL_INPUTS, years=data.settings.years)
    return forecast.publish_forecast(data.output(), profiles, data.settings)


def prescriber_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster prescribers into eight peer groups by profile, ignoring their listed specialty."""
    data = open_layers(spark, source)
    profiles = data.stored_profiles(
        *AMOUNT_COLUMNS, *SHARE_COLUMNS, years=[data.settings.feature_year]
    )
    return segment_prescribers(profiles.withColumns(features.numeric_features()))


def specialty_from_drugs(spark: SparkSession, source: Source) -> DataFrame:
    """Infer each label-year prescriber's specialty from the drugs they prescribe.

    Listed specialties are unverified, so this imputes missing values and flags mismatches.
    """
    data = open_layers(spark, source)
    columns = [*CLAIM_KEY, *CLAIM_AMOUNTS, "specialty"]
    return infer_specialties(
        data.stored_claims(*columns, years=[data.settings.label_year])
    )
