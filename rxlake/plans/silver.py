"""Silver stage: load, audit and incrementally update the silver table."""

import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlake.claims.cleaning import clean_claims_on_disk, reject_claims
from rxlake.claims.quality import AFTER, BEFORE, audit_load
from rxlake.claims.updates import get_latest_updates, get_valid_updates
from rxlake.operators.sizing import bound_partition_size
from rxlake.sources.literals import create_local_dataframe
from rxlake.sources.scratch import scratch_scope
from rxlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def write_silver(warehouse: Warehouse, raw_df: DataFrame, years: Sequence[int]) -> None:
    """Overwrite the given years of the silver table with cleaned claims, without auditing them."""
    with scratch_scope():
        warehouse.silver.replace(years, clean_claims_on_disk(raw_df))


def load_silver(
    warehouse: Warehouse,
    raw_df: DataFrame,
    years: Sequence[int],
    checked_at: datetime | None = None,
) -> DataFrame:
    """Write, audit and log the given years; return their ``bronze_rows`` and ``silver_rows``."""
    write_silver(warehouse, raw_df, years)
    results_df = audit_load(raw_df, warehouse.silver.read(years), years)
    log_quality_results(warehouse, results_df, checked_at)
    row_counts = {
        (result.year, result.stage): result.n_rows for result in results_df.collect()
    }
    report = [
        (year, row_counts[year, BEFORE], row_counts[year, AFTER]) for year in years
    ]
    for row in report:
        log.info("%s: %s bronze rows gave %s silver rows", *row)
    return create_local_dataframe(
        warehouse.spark, report, "year int, bronze_rows bigint, silver_rows bigint"
    )


def log_quality_results(
    warehouse: Warehouse, results_df: DataFrame, checked_at: datetime | None = None
) -> None:
    """Append check results to the quality log, timestamped with ``checked_at`` (default: now)."""
    timestamp = F.lit(checked_at or datetime.now(UTC))
    log_df = results_df.withColumns(
        {"file_year": F.col("year"), "checked_at": timestamp}
    )
    # Only 16 rows per year, so write a single file.
    warehouse.quality_log.append(log_df.coalesce(1))


def quarantine_rejects(
    warehouse: Warehouse, raw_df: DataFrame, years: Sequence[int]
) -> None:
    """Overwrite the given years of the quarantine table with the raw rows that fail validation."""
    warehouse.quarantine.replace(years, reject_claims(raw_df))


def merge_updates(warehouse: Warehouse, updates_df: DataFrame) -> DataFrame:
    """Merge raw claim updates into the silver table and return the valid updates.

    Only the most recently issued update for each claim takes effect, regardless of merge order.
    A stale, late-arriving update therefore cannot revert a correction or restore a withdrawn claim.
    """
    valid_df = get_valid_updates(updates_df)
    warehouse.silver.apply(
        bound_partition_size(get_latest_updates(valid_df), updates_df.count())
    )
    return valid_df
