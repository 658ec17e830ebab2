"""Test trained models against exact solutions and for accuracy on held-out prescribers."""

import math
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from rxlake.claims.labels import label_feature_year
from rxlake.layers import DataFolder
from rxlake.models.explanations import compute_feature_weights
from rxlake.models.features import NUMERIC_FEATURES, split_by_prescriber
from rxlake.plans.rollover import roll_over
from rxlake.sources.literals import create_local_dataframe
from tests.helpers import (
    list_data_files,
    expected,
    npi,
    values,
)

CLASSIFIER_NAMES = ["logistic_regression", "gradient_boosted_trees"]


@pytest.fixture(scope="module")
def stated(population_folder):
    return lambda name: expected(population_folder, name).to_pandas()


@pytest.fixture(scope="module")
def baseline(stated):
    return stated("baseline_metrics").iloc[0]


@pytest.fixture(scope="module")
def optimum(stated):
    """Fit L2-regularized logistic regression by Newton's method; return weights and test scores."""
    examples = stated("model_features").set_index("npi")
    scaled = stated("scaled_features").pivot(
        index="npi", columns="slot", values="scaled_value"
    )
    features = scaled.reindex(examples.index).fillna(0)
    features.insert(0, -1, 1.0)
    is_train = examples.split == "train"
    x = features[is_train].to_numpy()
    y = examples.label[is_train].to_numpy()
    penalty = np.diag([0.0] + [0.01] * (x.shape[1] - 1))
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        probability = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ (probability - y) / len(y) + penalty @ weights
        hessian = (x.T * probability * (1 - probability)) @ x / len(y) + penalty
        weights -= np.linalg.solve(hessian, gradient)
    return pd.Series(weights, features.columns), 1 / (
        1 + np.exp(-(features[~is_train] @ weights))
    )


def test_train_test_split_depends_only_on_npi_string(spark):
    ids = create_local_dataframe(
        spark, [["9999999999"], ["0123456789"], ["1234567890"]], "npi string"
    )
    assert values(split_by_prescriber(ids), "npi", "bucket", "split") == [
        ("0123456789", 16, "test"),
        ("1234567890", 22, "train"),
        ("9999999999", 54, "train"),
    ]


def test_both_models_rank_predictive_feature_highest(spark):
    rng = np.random.default_rng(6)
    train = pd.DataFrame(
        rng.random((600, len(NUMERIC_FEATURES))), columns=NUMERIC_FEATURES
    ).assign(
        npi=[npi(i) for i in range(600)],
        specialty=rng.choice(["Heart Care", "Unknown"], 600),
        log_distinct_drugs=0.7,
        label=lambda df: (df.log_brand_cost > 0.8).astype(int),
    )
    weights = (
        compute_feature_weights(spark.createDataFrame(train))
        .toPandas()
        .set_index("feature")
    )
    assert (
        weights.tree_importance.idxmax()
        == weights.logistic_weight.idxmax()
        == "log_brand_cost"
    )
    assert weights.tree_importance.log_brand_cost > 0.5
    assert list(
        weights.loc["log_distinct_drugs", ["logistic_weight", "tree_importance"]]
    ) == [0, 0]


def test_repeated_rollover_preserves_prior_years_and_scores(
    spark, warehouse, odd_folder
):
    raw = DataFolder(spark, odd_folder).raw()
    initial_scores = values(roll_over(warehouse, raw, 2023), "npi", "score")
    files_before = list_data_files(warehouse.silver.location)
    counts = [roll_over(warehouse.reopened(), raw, 2024).count() for _ in range(2)]
    assert counts[0] == counts[1] and files_before < list_data_files(
        warehouse.silver.location
    )
    assert values(warehouse.forecasts.read([2024]), "npi", "score") == initial_scores
