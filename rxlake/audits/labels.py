"""Audits of how regional filtering and claim updates affect the training labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxlake.claims.cleaning import filter_states
from rxlake.claims.labels import compute_exact_cutoffs, label_all_years, label_profiles
from rxlake.claims.profiles import build_profiles, build_profiles_from_raw
from rxlake.claims.updates import (
    build_corrected_claims,
    get_latest_updates,
    get_valid_updates,
)
from rxlake.operators.joins import materialize_and_measure, sparse_join
from rxlake.operators.sizing import partition_scan
from rxlake.schemas import CLAIM_AMOUNTS, CLAIM_KEY, PROFILE_KEY
from rxlake.settings import Settings
from rxlake.sources.scratch import materialize, spool


def _value_for_version(version: str, column: str) -> Column:
    """Return an aggregate selecting ``column`` from the group's ``version`` row, null if absent."""
    return F.max(F.when(F.col("version") == version, F.col(column)))


def compare_regional_labels(raw: DataFrame, settings: Settings) -> DataFrame:
    """Compare each regional prescriber's label as computed from regional and national data."""
    regional = filter_states(
        raw.filter(F.col("file_year").isin(settings.years)), settings.states
    )
    national = raw.filter(F.col("file_year") == settings.label_year)
    regional, _ = partition_scan(regional)
    national, _ = partition_scan(national)
    versions = [
        build_profiles_from_raw(df, ["brand_cost"]).withColumn("version", F.lit(name))
        for name, df in (("regional", regional), ("national", national))
    ]
    profiles = materialize(versions[0].unionByName(versions[1]))
    outcomes = profiles.filter(F.col("year") == settings.label_year)
    prescribers = profiles.filter(F.col("year") == settings.feature_year).withColumn(
        "version", F.explode(F.lit(["regional", "national"]))
    )
    cutoffs = compute_exact_cutoffs(outcomes, within=["version"])
    labelled = label_profiles(
        prescribers, outcomes, cutoffs, ["version"], settings.years_ahead
    )
    active_in_region = _value_for_version("regional", "next_brand_cost").isNotNull()
    active_nationally = _value_for_version("national", "next_brand_cost").isNotNull()
    return labelled.groupBy("npi").agg(
        _value_for_version("regional", "label").alias("regional_label"),
        _value_for_version("national", "label").alias("national_label"),
        _value_for_version("regional", "cutoff").alias("regional_cutoff"),
        _value_for_version("national", "cutoff").alias("national_cutoff"),
        (active_nationally & ~active_in_region).alias("left_region"),
    )


def compare_updated_labels(claims: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the labels that claim updates would flip, add or remove, with the cause of each.

    Both versions are labelled in one job; claims with no matching update are included in both.
    """
    latest = materialize_and_measure(get_latest_updates(get_valid_updates(updates)))
    updated_keys = latest.select(*CLAIM_KEY, F.lit(True).alias("touched"))
    versions = F.when(F.col("touched"), F.lit(["old"])).otherwise(F.lit(["old", "new"]))
    columns = [*CLAIM_KEY, *CLAIM_AMOUNTS]
    existing = sparse_join(
        spool(claims.select(columns)), updated_keys, CLAIM_KEY, "left"
    )
    versioned = existing.select(
        *columns, F.explode(versions).alias("version")
    ).unionByName(
        build_corrected_claims(latest.rows).select(
            *columns, F.lit("new").alias("version")
        )
    )
    profiles = materialize(
        build_profiles(versioned, ["brand_cost"], within=["version"])
    )
    old_label = _value_for_version("old", "label")
    new_label = _value_for_version("new", "label")
    cause = (
        F.when(old_label.isNull(), "added")
        .when(new_label.isNull(), "removed")
        .when(
            _value_for_version("old", "next_brand_cost")
            == _value_for_version("new", "next_brand_cost"),
            "cutoff",
        )
        .otherwise("own_cost")
    )
    return (
        label_all_years(profiles, within=["version"])
        .groupBy(PROFILE_KEY)
        .agg(
            old_label.alias("old_label"),
            new_label.alias("new_label"),
            cause.alias("cause"),
        )
        .filter(~F.col("old_label").eqNullSafe(F.col("new_label")))
        .withColumnRenamed("year", "feature_year")
    )
