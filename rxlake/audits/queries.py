"""Audit queries. All run on a data folder; those that take a ``source`` also run on a warehouse."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from rxlake.audits import deliveries, files, labels, logs, repairs
from rxlake.claims.cleaning import clean_claims_on_disk
from rxlake.layers import DataFolder, Source, open_layers
from rxlake.settings import REGIONAL
from rxlake.sources.dataset import get_distinct_years

PREVIEW_ROWS = 10


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's missing and extra columns to detect schema drift before loading.

    A file is ``usable`` if it has every required column, regardless of order and case.
    """
    return files.check_headers(DataFolder(spark, data_dir).table("claim_files"))


def csv_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the CSV lines that loading would pad, truncate or misparse, by file and line number.

    The loader accepts every line, so malformed lines are reported only here.
    """
    return files.find_malformed_lines(DataFolder(spark, data_dir).table("claim_files"))


def bronze_preview(spark: SparkSession, source: Source) -> DataFrame:
    """Preview ten arbitrary raw rows from the feature year."""
    data = open_layers(spark, source)
    return data.raw([data.settings.feature_year]).limit(PREVIEW_ROWS)


def raw_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Count nulls, blanks, distinct values and unparseable numbers per raw column and year.

    A large year-over-year change usually indicates an upstream format change.
    """
    return deliveries.profile_raw_columns(open_layers(spark, source).raw())


def cleaning_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each year's row counts and costs between bronze and silver.

    Invalid, duplicate and silver rows sum to the bronze total, so every row is accounted for.
    """
    return deliveries.reconcile_cleaning(open_layers(spark, source).raw())


def duplicate_claim_keys(spark: SparkSession, source: Source) -> DataFrame:
    """List the keys that fail the duplicate check, distinguishing exact duplicates from conflicts.

    Cleaning drops exact duplicates. All rows of a ``conflict`` are kept and summed in the profile.
    """
    return deliveries.find_duplicate_keys(open_layers(spark, source).raw())


def prescriber_id_recovery(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest the likely prescriber for claims rejected only for an invalid NPI.

    Rejecting these rows understates a prescriber's profile. Suggestions are for the data provider
    to confirm and are not applied to any table.
    """
    return repairs.suggest_ids(open_layers(spark, source).raw())


def implausible_claims(spark: SparkSession, source: Source) -> DataFrame:
    """Find valid rows with inconsistent values, such as more patients than claims.

    Validation checks each column independently, so it misses shifted fields and mistyped counts.
    """
    return repairs.find_implausible_claims(open_layers(spark, source).claims())


def reissue_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the claims that loading the reissued years would add, remove or change.

    Review this before loading a reissue, since a faulty one would wipe that year's data. Both sides
    are cleaned first, so formatting-only changes are ignored.
    """
    data = DataFolder(spark, data_dir)
    reissue = data.table("reissued_claims")
    return deliveries.diff_deliveries(
        data.raw(get_distinct_years(reissue, "file_year")), reissue
    )


def state_filter_misses(spark: SparkSession, source: Source) -> DataFrame:
    """Report the rows, cost and prescribers missed by filtering on raw state codes.

    A regional load filters before normalisation, so it skips variants such as 'ri'.
    """
    return deliveries.measure_state_filter(open_layers(spark, source).raw())


def prescriber_attribute_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """List prescribers with multiple specialties or states, with the top value and its row count.

    The profile uses the most frequent value. ``tied`` marks ties, which are broken alphabetically.
    """
    return deliveries.find_attribute_conflicts(open_layers(spark, source).claims())


def quality_history(spark: SparkSession, source: Source) -> DataFrame:
    """List the logged quality results for the configured years, numbered from newest to oldest."""
    data = open_layers(spark, source)
    return logs.list_history(data.quality_log(), data.settings.years)


def quality_latest_status(spark: SparkSession, source: Source) -> DataFrame:
    """Report whether each quality check is passing, newly failing, still failing or recovered.

    Alert on status changes to avoid reporting a known failure after every load.
    """
    return logs.get_latest_status(open_layers(spark, source).quality_log())


def quality_failure_streaks(spark: SparkSession, source: Source) -> DataFrame:
    """Group consecutive failures of each quality check into incidents.

    An incident without ``recovered_at`` is still open.
    """
    return logs.find_failure_streaks(open_layers(spark, source).quality_log())


def model_run_leaderboard(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the best logged run of each model and experiment against the baseline.

    Runs are ranked by precision, which matters most to a review team. Failed runs are excluded.
    """
    return logs.build_leaderboard(open_layers(spark, source).model_runs())


def regional_label_bias(spark: SparkSession, source: Source) -> DataFrame:
    """Compare default-region and national labels, flagging prescribers who left the region.

    A regional load has its own cutoff and treats prescribers who moved away as having zero spend.
    """
    data = open_layers(spark, source)
    regional_settings = replace(data.settings, states=REGIONAL.states)
    return labels.compare_regional_labels(
        data.raw(regional_settings.years), regional_settings
    )


def update_label_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the labels changed by claim updates, through the prescriber's own cost or the cutoff.

    The number of changes indicates whether the models are worth retraining.
    """
    data = DataFolder(spark, data_dir)
    claims = clean_claims_on_disk(data.raw())
    return labels.compare_updated_labels(claims, data.table("claim_updates"))
