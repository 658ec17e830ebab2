"""Model stage: compare models on the gold table and log their runs."""

from pyspark.sql import DataFrame

from rxlake.claims.labels import label_feature_year
from rxlake.models.comparison import compare_models
from rxlake.models.features import split_by_prescriber
from rxlake.models.run_log import log_runs
from rxlake.settings import Settings
from rxlake.sources.warehouse import Warehouse


def run_models(warehouse: Warehouse, settings: Settings) -> DataFrame:
    """Fit, evaluate and log the baseline and both classifiers, and return the three logged runs."""
    labelled_df = label_feature_year(warehouse.gold.read(settings.years), settings)
    return log_runs(
        warehouse, settings, compare_models(split_by_prescriber(labelled_df))
    )
