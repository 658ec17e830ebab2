"""Tables shared by the pipeline stages, under one catalog schema and storage location."""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxlake import schemas
from rxlake.sources import folders
from rxlake.sources.columns import has_column, require_columns
from rxlake.sources.literals import create_local_dataframe
from rxlake.sources.merged_table import MergedTable
from rxlake.sources.scratch import register_cleanup, create_scratch_folder
from rxlake.sources.tables import LogTable, PartitionedTable, FullRefreshTable

_INPUT_BYTES_PER_SHARD = 4 * 1024**3
_MAX_SHARDS = 1024
_BRONZE_PREFIX = "bronze_claims_"


def estimate_num_shards(input_bytes: int) -> int:
    """Estimate the shard count that gives roughly 1 GB partitions for a few years of claims."""
    return min(max(math.ceil(input_bytes / _INPUT_BYTES_PER_SHARD), 1), _MAX_SHARDS)


class Warehouse:
    """Entry point to the tables. Creates the schema if missing, and each table on first use.

    ``shards`` is the number of prescriber shards per year and only applies to new tables. More
    shards reduce the data scanned for a small batch of updates.
    """

    def __init__(
        self, spark: SparkSession, schema: str, location: str, shards: int = 1
    ):
        if not re.fullmatch(r"(\w+\.)?\w+", schema, re.ASCII):
            raise ValueError(f"not a schema name: {schema!r}")
        self.spark = spark
        self.schema = schema
        self.shards = shards
        self.location = folders.qualify_path(spark, location)
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION :location",
            args={"location": self.location},
        )

    @classmethod
    def temporary(cls, spark: SparkSession, input_bytes: int) -> Warehouse:
        """Create an empty warehouse in scratch space, sharded for the given input size."""
        schema = f"rxlake_{uuid.uuid4().hex}"
        location = create_scratch_folder(spark, "warehouse")
        register_cleanup(lambda: spark.sql(f"DROP SCHEMA IF EXISTS {schema} CASCADE"))
        return cls(spark, schema, location, estimate_num_shards(input_bytes))

    def reopened(self) -> Warehouse:
        """Return a new instance over the same tables with no cached state, as after a restart."""
        return Warehouse(self.spark, self.schema, self.location, self.shards)

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def bronze(self, year: int) -> FullRefreshTable:
        """Return the table holding one year's source files, with every column as a string."""
        return FullRefreshTable(
            *self._address(f"{_BRONZE_PREFIX}{year}".replace("-", "minus_"))
        )

    def bronze_years(self) -> list[int]:
        """List the years that have a bronze table."""
        return sorted(
            int(name.removeprefix(_BRONZE_PREFIX).replace("minus_", "-"))
            for name in folders.list_directory(self.spark, self.location)
            if name.startswith(_BRONZE_PREFIX)
        )

    def read_bronze(
        self, years: Sequence[int] | None = None, strict: bool = True
    ) -> DataFrame:
        """Read batch-loaded and streamed bronze rows as raw claims for ``years`` (default: all).

        Columns missing from a year are filled with nulls. With ``strict``, a missing required
        column raises an error.
        """
        raw_df = create_local_dataframe(self.spark, [], schemas.RAW_CLAIMS)
        if folders.exists(self.spark, self.path("bronze_arrivals")):
            raw_df = self.bronze_arrivals.read().select(schemas.RAW_CLAIMS.names)
            raw_df = (
                raw_df
                if years is None
                else raw_df.filter(F.col("file_year").isin(list(years)))
            )
        streamed_df = raw_df
        batch_years = self.bronze_years()
        for year in batch_years if years is None else years:
            if (
                year not in batch_years
                and not streamed_df.filter(F.col("file_year") == year).isEmpty()
            ):
                continue
            table = self.bronze(year)
            bronze_df = table.read()
            if strict:
                require_columns(bronze_df, table.name)
            available_columns = [
                name for name in schemas.RAW_TEXT_COLUMNS if has_column(bronze_df, name)
            ]
            year_df = bronze_df.select(
                *available_columns, F.lit(year).alias("file_year")
            )
            raw_df = raw_df.unionByName(year_df, allowMissingColumns=True)
        return raw_df

    @cached_property
    def bronze_arrivals(self) -> PartitionedTable:
        """Raw rows from streamed files, partitioned by micro-batch ID."""
        return PartitionedTable(
            *self._address("bronze_arrivals"),
            schemas.BRONZE_ARRIVALS,
            "batch_id",
            "file_name",
        )

    @cached_property
    def silver(self) -> MergedTable:
        """Typed, validated and deduplicated claims, each with its latest update applied."""
        table_spec = schemas.SILVER, schemas.CLAIM_KEY, schemas.UPDATE_VERSION
        return MergedTable(*self._address("silver_claims"), *table_spec, self.shards)

    @cached_property
    def gold(self) -> MergedTable:
        """One spending profile per prescriber and year."""
        table_spec = (
            schemas.GOLD,
            schemas.PROFILE_KEY,
            schemas.build_schema(revision=schemas.LONG),
        )
        return MergedTable(*self._address("gold_profiles"), *table_spec, self.shards)

    @cached_property
    def quarantine(self) -> PartitionedTable:
        """Raw rows rejected during cleaning, with their rejection reasons."""
        return PartitionedTable(
            *self._address("rejected_claims"),
            schemas.QUARANTINE,
            "file_year",
            "prscrbr_npi",
        )

    @cached_property
    def claim_versions(self) -> PartitionedTable:
        """Claim version history: the original claims (no update ID) and all their updates."""
        table_spec = schemas.TYPED_UPDATES, "year", "npi"
        return PartitionedTable(
            *self._address("claim_versions"), *table_spec, self.shards
        )

    @cached_property
    def feed_quality(self) -> PartitionedTable:
        """Daily data quality results for the update feed."""
        return PartitionedTable(
            *self._address("feed_quality"), schemas.FEED_QUALITY, "year", "issue_date"
        )

    @cached_property
    def forecasts(self) -> PartitionedTable:
        """Prescribers ranked by their probability of being top spenders in the forecast year."""
        schema = schemas.build_schema(schemas.FORECASTS, schemas.OUTCOMES)
        return PartitionedTable(
            *self._address("forecasts"), schema, "forecast_year", "npi"
        )

    @cached_property
    def quality_log(self) -> LogTable:
        """Log of all data quality check results."""
        return LogTable(*self._address("quality_log"), schemas.QUALITY_LOG)

    @cached_property
    def model_runs(self) -> LogTable:
        """Parameters and metrics for every model run."""
        return LogTable(*self._address("model_runs"), schemas.MODEL_RUNS)

    @cached_property
    def load_progress(self) -> LogTable:
        """The layers and years completed by each load."""
        return LogTable(*self._address("load_progress"), schemas.LOAD_PROGRESS)

    @cached_property
    def stream_audits(self) -> LogTable:
        """Row counts per input directory and year, recorded at each audit."""
        return LogTable(*self._address("stream_audits"), schemas.STREAM_AUDITS)

    def _address(self, table_name: str) -> tuple[SparkSession, str, str]:
        return self.spark, f"{self.schema}.{table_name}", self.path(table_name)
