"""Queries for typed claims, quality results, cutoffs and labels on a data folder or warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxlake.claims import labels
from rxlake.claims.cleaning import cast_claims
from rxlake.claims.quality import audit_delivery
from rxlake.layers import Source, open_layers
from rxlake.schemas import GOLD


def typed_claims(spark: SparkSession, source: Source) -> DataFrame:
    """Return all raw rows, unfiltered, with columns renamed, cast and normalised.

    Shows how cleaning transforms source values. Unparseable numbers become null without raising.
    """
    return cast_claims(open_layers(spark, source).raw())


def quality_report(spark: SparkSession, source: Source) -> DataFrame:
    """Check null rates, negative costs and duplicate keys per year, before and after cleaning.

    The first stage measures the raw data, the second the issues that remain after cleaning.
    Failures are also logged as warnings.
    """
    return audit_delivery(open_layers(spark, source).raw()).drop("n_rows")


def brand_cost_cutoffs(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the exact top-decile brand cost cutoff for each year.

    The cutoff is an actual prescriber's cost. Ties are excluded from the top decile and counted
    separately.
    """
    return labels.compute_exact_cutoffs(
        open_layers(spark, source).profiles("brand_cost")
    )


def next_year_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Build the training set: feature-year profiles, labelled 1 if in next year's top decile.

    Prescribers absent from the label year are labelled 0. Only the label depends on that year.
    """
    layers = open_layers(spark, source)
    profiles = layers.stored_profiles(years=layers.settings.years)
    return labels.label_feature_year(profiles, layers.settings).select(
        *GOLD.names, "label"
    )


def approx_next_year_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Label all pairs of consecutive years, using approximate cutoffs to avoid a sort.

    About one prescriber in 100,000, near the cutoff, may be labelled differently than with the
    exact cutoff.
    """
    brand_costs = open_layers(spark, source).stored_profiles("brand_cost")
    return labels.label_all_years(
        brand_costs, labels.compute_approximate_cutoffs(brand_costs)
    ).select(
        "npi", F.col("year").alias("feature_year"), "next_brand_cost", "cutoff", "label"
    )
