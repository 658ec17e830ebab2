"""Persist a fitted model and use it to forecast next year's top spenders."""

import logging
from datetime import UTC, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlake.claims.labels import (
    compute_exact_cutoffs,
    label_feature_year,
    label_profiles,
)
from rxlake.models.baseline import rank_for_review
from rxlake.models.classifiers import LOGISTIC, ModelSpec, fit_models, score
from rxlake.models.features import add_features
from rxlake.schemas import FORECASTS, OUTCOMES, build_schema
from rxlake.settings import Settings
from rxlake.sources.scratch import materialize
from rxlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def publish_forecast(
    warehouse: Warehouse,
    profiles: DataFrame,
    settings: Settings,
    spec: ModelSpec = LOGISTIC,
) -> DataFrame:
    """Train on the configured years, save a new model version and write its forecast.

    Scoring uses the reloaded model, which guarantees that the saved version reproduces the scores.
    """
    path = warehouse.path(f"models/{spec.name}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}")
    is_saved = train_and_save(label_feature_year(profiles, settings), path, spec)
    model = PipelineModel.load(path) if is_saved else None
    return write_forecast(
        warehouse, model, profiles, settings.label_year, settings.years_ahead
    )


def train_and_save(
    labelled_df: DataFrame, path: str, spec: ModelSpec = LOGISTIC
) -> bool:
    """Fit on all labelled profiles and save the model with its encoder at a new path.

    Returns False without saving if either class is missing from the training data.
    """
    [model] = fit_models(materialize(add_features(labelled_df)), [spec])
    if model is None:
        return False
    model.save(path)
    log.info("saved %s at %s", spec.name, path)
    return True


def write_forecast(
    warehouse: Warehouse,
    model: PipelineModel | None,
    profiles: DataFrame,
    year: int,
    years_ahead: int = 1,
) -> DataFrame:
    """Score and rank the prescribers in ``year``, overwriting only the target year's forecast."""
    forecast_year = year + years_ahead
    scored_df = score(model, add_features(profiles.filter(F.col("year") == year)))
    forecast_df = rank_for_review(scored_df.select("npi", "score")).withColumns(
        {"forecast_year": F.lit(forecast_year), "score_rank": F.col("position")}
    )
    warehouse.forecasts.replace(
        [forecast_year], forecast_df.to(build_schema(FORECASTS, OUTCOMES))
    )
    return warehouse.forecasts.read([forecast_year]).select(FORECASTS.names)


def record_outcomes(warehouse: Warehouse, profiles: DataFrame, year: int) -> None:
    """Backfill actual brand cost and top-decile labels into the forecast for ``year``, if any."""
    actuals = profiles.filter(F.col("year") == year)

    def add_outcomes(forecast_df: DataFrame) -> DataFrame:
        forecast_with_year = forecast_df.withColumn("year", F.col("forecast_year"))
        return label_profiles(
            forecast_with_year, actuals, compute_exact_cutoffs(actuals), years_ahead=0
        ).withColumns(
            {"outcome": F.col("label"), "actual_brand_cost": F.col("next_brand_cost")}
        )

    if year in warehouse.forecasts.periods():
        warehouse.forecasts.rewrite([year], add_outcomes)
