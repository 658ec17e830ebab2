"""Run pipeline stages on a data folder. Each call creates its own scratch warehouse.

These queries preview a load's output without modifying a persistent warehouse. To load one, use
the ``bronze``, ``silver``, ``gold``, ``model`` and ``load`` modules, or the command line.
"""

from collections.abc import Sequence
from contextlib import suppress
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxlake.claims.quality import audit_delivery
from rxlake.functions.money import sum_dollars
from rxlake.layers import DataFolder
from rxlake.operators.joins import lookup_join
from rxlake.plans import history, silver
from rxlake.plans.load import LoadPipeline, run_all
from rxlake.plans.model import run_models
from rxlake.plans.rollover import roll_over
from rxlake.plans.seeding import create_silver_warehouse
from rxlake.schemas import PROFILE_KEY
from rxlake.settings import NATIONAL, REGIONAL
from rxlake.sources import folders
from rxlake.sources.dataset import get_distinct_years
from rxlake.sources.literals import create_local_dataframe
from rxlake.sources.scratch import create_scratch_folder
from rxlake.sources.warehouse import Warehouse

# A fixed timestamp keeps quality_log_append deterministic. Regular loads use the current time.
AUDIT_TIME = datetime(2026, 1, 1, tzinfo=UTC)
# In silver_compaction, updates received at or after this time are merged after compaction.
COMPACTION_TIME = datetime(2025, 8, 1, tzinfo=UTC)


def _load_delivery(warehouse: Warehouse, raw_df: DataFrame) -> DataFrame:
    """Run the silver stage for every year present in ``raw_df``."""
    return silver.load_silver(
        warehouse, raw_df, get_distinct_years(raw_df, "file_year")
    )


def _create_gold_warehouse(data: DataFolder) -> Warehouse:
    warehouse = data.new_warehouse()
    years = data.settings.years
    warehouse.gold.replace(years, data.profiles(years=years))
    return warehouse


def silver_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, write and audit every year of raw claims, and return the silver table.

    Valid rows have a ten-digit ID, both drug names, a positive claim count and a non-negative cost.
    Exact duplicates are removed. A missing column fails the job; a failed quality check only warns.
    """
    data = DataFolder(spark, data_dir)
    warehouse = data.new_warehouse()
    _load_delivery(warehouse, data.raw())
    return warehouse.silver.read()


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver stage and return the bronze and silver row counts for each year."""
    data = DataFolder(spark, data_dir)
    return _load_delivery(data.new_warehouse(), data.raw())


def rejected_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the invalid raw rows, each with all its rejection reasons.

    Raw values are preserved so the rows can be sent back to the source.
    """
    data = DataFolder(spark, data_dir)
    warehouse = data.new_warehouse()
    raw_df = data.raw()
    silver.quarantine_rejects(
        warehouse, raw_df, get_distinct_years(raw_df, "file_year")
    )
    return warehouse.quarantine.read()


def silver_year_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver table after overwriting the years that were reissued.

    A reissue with no valid rows still overwrites its year, leaving it empty.
    """
    data = DataFolder(spark, data_dir)
    warehouse = data.new_warehouse()
    _load_delivery(warehouse, data.raw())
    _load_delivery(warehouse, data.table("reissued_claims"))
    return warehouse.silver.read()


def silver_merge_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver table after merging corrected, late-arriving and withdrawn claims.

    For each claim, the most recently issued update applies, regardless of arrival order.
    """
    data = DataFolder(spark, data_dir)
    warehouse, _ = create_silver_warehouse(data)
    silver.merge_updates(warehouse, data.table("claim_updates"))
    return warehouse.silver.read()


def quality_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality log after appending a new audit of the raw claims.

    The log is append-only, so data quality can be tracked over time.
    """
    data = DataFolder(spark, data_dir)
    warehouse = data.new_warehouse()
    warehouse.quality_log.append(data.quality_log())
    silver.log_quality_results(warehouse, audit_delivery(data.raw()), AUDIT_TIME)
    return warehouse.quality_log.read()


def _collect_silver_totals(warehouse: Warehouse, phase: str) -> list[tuple]:
    by_year = warehouse.silver.read().groupBy("year")
    totals_df = by_year.agg(
        F.count("*"), F.try_sum("total_claims"), sum_dollars("total_drug_cost")
    )
    n_files = len(warehouse.silver.files())
    return [(phase, *row, n_files) for row in totals_df.collect()]


def year_rollover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two yearly rollovers and return last year's forecast with outcomes, plus the new one.

    The first rollover uses no data from the year it forecasts.
    """
    data = DataFolder(spark, data_dir)
    warehouse = data.new_warehouse()
    roll_over(warehouse, data.raw(), data.settings.feature_year)
    return roll_over(warehouse.reopened(), data.raw(), data.settings.label_year)
