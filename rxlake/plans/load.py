"""End-to-end load pipeline, from the landing folder to the logged model comparison.

Each stage overwrites whole years, so reruns are idempotent. Completed years are recorded in the
warehouse only so that a resumed load can skip them.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlake.models.run_log import as_comparison
from rxlake.plans.bronze import load_bronze
from rxlake.plans.gold import load_gold
from rxlake.plans.model import run_models
from rxlake.plans.silver import load_silver
from rxlake.settings import Settings
from rxlake.sources import folders
from rxlake.sources.landing import files_of_year
from rxlake.sources.warehouse import Warehouse

LAYERS = ["bronze", "silver", "gold"]


class LoadPipeline:
    """Load a landing folder into the bronze, silver and gold layers.

    With ``resume``, continues the warehouse's latest load if it used the same settings.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        landing: str,
        settings: Settings,
        resume: bool = False,
    ):
        self.warehouse = warehouse
        self.landing = landing
        self.settings = settings
        self._described = f"{landing} {settings.years} {settings.states_label}"

        progress_df = warehouse.load_progress.read()
        latest_load_no = progress_df.agg(F.max("load_no")).first()[0] or 0
        records = (
            progress_df.filter(F.col("load_no") == latest_load_no).collect()
            if resume
            else []
        )
        if records and records[0].settings == self._described:
            self._number = latest_load_no
            self._finished = {(row.stage, row.year) for row in records}
        else:
            self._number = latest_load_no + 1
            self._finished = set()
            self._note("started", settings.years)

    def pending(self, layer: str) -> list[int]:
        """Return the years this load has not yet written to the given layer."""
        return [
            year for year in self.settings.years if (layer, year) not in self._finished
        ]

    def run(self, stop_after: tuple[str, int] | None = None) -> None:
        """Load all pending years, optionally stopping after the given layer and year."""
        last_layer, last_year = stop_after or (LAYERS[-1], self.settings.label_year)
        for layer in LAYERS[: LAYERS.index(last_layer) + 1]:
            years = [
                y for y in self.pending(layer) if layer != last_layer or y <= last_year
            ]
            if years:
                self._store(layer, years)
                self._note(layer, years)

    def _store(self, layer: str, years: Sequence[int]) -> None:
        if layer == "bronze":
            self._require_files(years)
            load_bronze(self.warehouse, self.landing, years, self.settings.states)
        elif layer == "silver":
            load_silver(self.warehouse, self.warehouse.read_bronze(years), years)
        else:
            load_gold(self.warehouse, years)

    def _require_files(self, years: Sequence[int]) -> None:
        """Raise if a year has no files, so a mistyped path cannot overwrite it with empty data."""
        for year in years:
            path = files_of_year(self.landing, year)
            if not folders.has_files(self.warehouse.spark, path):
                raise FileNotFoundError(f"nothing to load for {year} at {path}")

    def _note(self, stage: str, years: Sequence[int]) -> None:
        records = [
            (self._number, self._described, stage, year, datetime.now(UTC))
            for year in years
        ]
        self.warehouse.load_progress.append_records(records)
        self._finished |= {(stage, year) for year in years}


def run_all(
    warehouse: Warehouse, landing: str, settings: Settings, resume: bool = False
) -> DataFrame:
    """Run all stages and return the model comparison with each layer's row count."""
    LoadPipeline(warehouse, landing, settings, resume).run()
    layer_dfs = {
        "bronze_rows": warehouse.read_bronze(settings.years),
        "silver_rows": warehouse.silver.read(settings.years),
        "gold_rows": warehouse.gold.read(settings.years),
    }
    row_counts = {
        name: F.lit(df.count()).cast("long") for name, df in layer_dfs.items()
    }
    return as_comparison(run_models(warehouse, settings)).withColumns(row_counts)
