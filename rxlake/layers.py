"""Data access for claims and profiles, backed by a warehouse or a data folder.

Audits, reports and models are written against ``Layers`` and run unchanged on either. A warehouse
stores already cleaned claims, so it is the cheaper source for regular use. A data folder needs no
prior load; each job derives only the years and columns it requests.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxlake.claims.cleaning import clean_claims, filter_states
from rxlake.claims.profiles import MEASURES, build_profiles_from_raw
from rxlake.operators.sizing import (
    bound_partition_size,
    partition_scan,
    materialize_aggregation,
)
from rxlake.schemas import PROFILE_KEY
from rxlake.settings import NATIONAL, Settings
from rxlake.sources import folders
from rxlake.sources.dataset import read_table, table_path
from rxlake.sources.warehouse import Warehouse

Years = Sequence[int] | None
Summary = Callable[[DataFrame], DataFrame]


class RegionError(ValueError):
    """Raised when the warehouse contains states other than those the job requested."""


class Layers(ABC):
    """Interface to a job's data layers, with the ``settings`` that specify its years.

    Methods return all years if ``years`` is omitted. The ``stored_`` methods return data
    materialized on disk, for jobs that read it more than once.
    """

    def __init__(self, spark: SparkSession, settings: Settings):
        self.spark = spark
        self.settings = settings

    @abstractmethod
    def raw(self, years: Years = None) -> DataFrame:
        """Return the raw claims (bronze)."""

    @abstractmethod
    def claims(self, years: Years = None) -> DataFrame:
        """Return the typed, validated and deduplicated claims (silver)."""

    @abstractmethod
    def profiles(self, *measures: str, years: Years = None) -> DataFrame:
        """Return profiles (gold) with ``npi``, ``year`` and the given measures (default: all)."""

    @abstractmethod
    def quality_log(self) -> DataFrame:
        """Return the results of previous quality checks."""

    @abstractmethod
    def model_runs(self) -> DataFrame:
        """Return the model runs logged by previous experiments."""

    @abstractmethod
    def output(self) -> Warehouse:
        """Return the warehouse for job outputs: logged runs, models and forecasts."""

    @abstractmethod
    def stored_claims(self, *columns: str, years: Years = None) -> DataFrame:
        """Return the given columns of ``claims``, materialized for repeated reads."""

    @abstractmethod
    def stored_profiles(self, *measures: str, years: Years = None) -> DataFrame:
        """Return ``profiles``, materialized for repeated reads."""

    def summarise_claims(self, aggregate: Summary) -> DataFrame:
        """Apply an aggregation to all claims. Its output should be much smaller than its input."""
        return aggregate(self.claims())


class StoredLayers(Layers):
    """Layers backed by warehouse tables, which contain the states selected at load time.

    Profiles cannot be filtered to a region after aggregation, so any state filter in the settings
    must include all loaded states.
    """

    def __init__(self, warehouse: Warehouse, settings: Settings = NATIONAL):
        super().__init__(warehouse.spark, settings)
        self._warehouse = warehouse
        if settings.states:
            is_outside_region = ~F.col("state").isin(*settings.states).eqNullSafe(True)
            if (
                unexpected_row := self.claims(settings.years)
                .select("state")
                .filter(is_outside_region)
                .first()
            ):
                raise RegionError(
                    f"the warehouse also holds claims of the state {unexpected_row.state}; "
                    f"load {settings.states_label} into a warehouse of their own"
                )

    def raw(self, years: Years = None) -> DataFrame:
        return self._warehouse.read_bronze(years)

    def claims(self, years: Years = None) -> DataFrame:
        return self._warehouse.silver.read(years)

    def profiles(self, *measures: str, years: Years = None) -> DataFrame:
        return self._warehouse.gold.read(years).select(
            *PROFILE_KEY, *(measures or MEASURES)
        )

    def quality_log(self) -> DataFrame:
        return self._warehouse.quality_log.read()

    def model_runs(self) -> DataFrame:
        return self._warehouse.model_runs.read()

    def output(self) -> Warehouse:
        return self._warehouse

    def stored_claims(self, *columns: str, years: Years = None) -> DataFrame:
        return self.claims(years).select(*columns)

    def stored_profiles(self, *measures: str, years: Years = None) -> DataFrame:
        return self.profiles(*measures, years=years)


class DataFolder(Layers):
    """Layers derived on demand from a read-only folder of Parquet source tables."""

    def __init__(self, spark: SparkSession, path: str, settings: Settings = NATIONAL):
        super().__init__(spark, settings)
        self.path = path

    def table(self, name: str, years: Years = None) -> DataFrame:
        """Read the named table from the folder."""
        return read_table(self.spark, self.path, name, years)

    def new_warehouse(self, sized_for: str = "raw_claims") -> Warehouse:
        """Create an empty warehouse in scratch space, sized for the given table."""
        input_bytes = folders.size_in_bytes(
            self.spark, table_path(self.path, sized_for)
        )
        return Warehouse.temporary(self.spark, input_bytes)

    def raw(self, years: Years = None) -> DataFrame:
        return filter_states(self.table("raw_claims", years), self.settings.states)

    def claims(self, years: Years = None) -> DataFrame:
        raw, n_rows = partition_scan(self.raw(years))
        return bound_partition_size(clean_claims(raw), n_rows)

    def profiles(self, *measures: str, years: Years = None) -> DataFrame:
        raw, n_rows = partition_scan(self.raw(years))
        return bound_partition_size(
            build_profiles_from_raw(raw, measures or MEASURES), n_rows
        )

    def quality_log(self) -> DataFrame:
        return self.table("quality_log")

    def model_runs(self) -> DataFrame:
        return self.table("model_runs")

    def output(self) -> Warehouse:
        return self.new_warehouse()

    def stored_claims(self, *columns: str, years: Years = None) -> DataFrame:
        raw, n_rows = partition_scan(self.raw(years))
        return materialize_aggregation(clean_claims(raw).select(*columns), n_rows)

    def stored_profiles(self, *measures: str, years: Years = None) -> DataFrame:
        raw, n_rows = partition_scan(self.raw(years))
        return materialize_aggregation(
            build_profiles_from_raw(raw, measures or MEASURES), n_rows
        )

    def summarise_claims(self, aggregate: Summary) -> DataFrame:
        """Clean and aggregate claims, sizing both as one job to avoid materializing the claims."""
        raw, n_rows = partition_scan(self.raw())
        return bound_partition_size(
            aggregate(clean_claims(raw)), n_rows, small_result=True
        )


Source = str | Layers


def open_layers(spark: SparkSession, source: Source) -> Layers:
    """Return a ``Layers`` source as is, or open a path as a data folder with default settings."""
    return source if isinstance(source, Layers) else DataFolder(spark, source)
