"""Coefficients and feature importances of the fitted models."""

from pyspark.sql import DataFrame

from rxlake.models.classifiers import LEARNED_MODELS, fit_models
from rxlake.models.features import feature_names, fit_encoder
from rxlake.sources.literals import create_local_dataframe

_WEIGHTS_SCHEMA = (
    "slot int, feature string, logistic_weight double, tree_importance double"
)


def compute_feature_weights(train_df: DataFrame) -> DataFrame:
    """Return each feature's logistic weight and tree importance; slot -1 is the intercept."""
    logistic_model, tree_model = fit_models(train_df, LEARNED_MODELS)
    names = ["intercept", *feature_names(logistic_model or fit_encoder(train_df))]
    weights = importances = [None] * len(names)
    if logistic_model:
        logistic_stage = logistic_model.stages[-1]
        weights = [logistic_stage.intercept, *logistic_stage.coefficients.toArray()]
        importances = [None, *tree_model.stages[-1].featureImportances.toArray()]
    rows = zip(range(-1, len(names) - 1), names, weights, importances)
    return create_local_dataframe(train_df.sparkSession, rows, _WEIGHTS_SCHEMA)
