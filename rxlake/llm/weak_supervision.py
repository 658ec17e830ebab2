"""Train a span classifier with weak supervision (Dawid and Skene, 1979; Ratner et al., 2016).

Spark counts candidates across the corpus by PII kind, labeler votes and traits. Each kind has at
most 3,072 such patterns regardless of corpus size, and their counts are sufficient for training.
Each kind is fitted separately, since a labeler may be inaccurate on names but accurate on passwords.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from rxlake.llm.pii_kinds import KINDS, PiiKind
from rxlake.llm.pii_labelers import LABELER_FAMILIES, LABELERS, TRAITS, dispatch_by_kind

# Priors for labeler accuracy and the positive rate, and their weight as a pseudo-count.
_PRIOR_ACCURACY = 0.9
_PRIOR_SHARE = 0.25
_PRIOR_WEIGHT = 20
# Clipping bounds: labelers are better than chance but imperfect, and spans default to non-PII.
_ACCURACIES, _SHARES = (0.55, 0.99), (0.15, 0.35)
_ITERATIONS = 100
_RIDGE_PENALTY = 4.0


@dataclass(frozen=True)
class SpanClassifier:
    """Labeler reliabilities and logistic weights (votes, traits and bias) for each PII kind."""

    reliabilities: dict[str, dict[str, float]]
    weights: dict[str, list[float]]

    def probability(self) -> Column:
        def get_weights(kind: PiiKind) -> Column:
            return F.lit(self.weights[kind.name])

        features = F.concat("votes", "traits", F.array(F.lit(1)))
        terms = F.zip_with(
            features,
            dispatch_by_kind(get_weights),
            lambda feature, weight: feature * weight,
        )
        return 1 / (
            1 + F.exp(-F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term))
        )


def fit_span_classifier(candidates: DataFrame) -> SpanClassifier:
    """Estimate labeler reliabilities with EM, then train on the resulting soft labels.

    The training data is augmented by masking one labeler family at a time, so the classifier also
    learns from traits and can classify spans with low labeler coverage. Kinds with no candidates
    fall back to the priors.
    """
    patterns = sorted(candidates.groupBy("kind", "votes", "traits").count().collect())
    reliabilities, weights = {}, {}
    for kind in KINDS:
        accuracies, kind_weights = _fit_kind(
            [row for row in patterns if row["kind"] == kind.name]
        )
        reliabilities[kind.name] = dict(zip(LABELERS, accuracies.tolist()))
        weights[kind.name] = kind_weights.tolist()
    return SpanClassifier(reliabilities, weights)


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, float, np.ndarray]:
    """Estimate each labeler's accuracy, the positive rate and each pattern's soft label.

    A single vote cannot be cross-checked, so only patterns with multiple votes count toward accuracy.
    """
    accuracies = np.full(votes.shape[1], _PRIOR_ACCURACY)
    positive_rate = _PRIOR_SHARE
    overlap_counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    for _ in range(_ITERATIONS):
        labels = _sigmoid(votes @ _logit(accuracies) + _logit(positive_rate))
        correct_votes = (overlap_counts * labels) @ (votes > 0) + (
            overlap_counts * (1 - labels)
        ) @ (votes < 0)
        accuracies = _smoothed_rate(
            correct_votes, overlap_counts @ (votes != 0), _PRIOR_ACCURACY
        ).clip(*_ACCURACIES)
        positive_rate = np.clip(
            _smoothed_rate(counts @ labels, counts.sum(), _PRIOR_SHARE), *_SHARES
        )
    return accuracies, positive_rate, labels


def _fit_kind(patterns: Sequence[Row]) -> tuple[np.ndarray, np.ndarray]:
    votes = np.array([row["votes"] for row in patterns], float).reshape(
        -1, len(LABELERS)
    )
    traits = np.array([[*row["traits"], 1] for row in patterns], float).reshape(
        -1, len(TRAITS) + 1
    )
    counts = np.array([row["count"] for row in patterns], float)

    accuracies, positive_rate, labels = estimate_reliabilities(votes, counts)
    views = [
        votes,
        *(votes * ~np.isin(LABELERS, family) for family in LABELER_FAMILIES.values()),
    ]
    return accuracies, _fit_logistic(
        np.vstack([np.hstack([view, traits]) for view in views]),
        np.tile(labels, len(views)),
        # Log-scale the sample weights so frequent patterns do not dominate rare ones.
        np.tile(np.log1p(counts), len(views)) / len(views),
        start=np.concatenate(
            [_logit(accuracies), np.zeros(len(TRAITS)), [_logit(positive_rate)]]
        ),
    )


def _fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    start: np.ndarray,
) -> np.ndarray:
    """Fit a logistic model L2-regularised toward ``start``; a Hessian bound ensures convergence."""
    hessian_bound = (
        features.T * sample_weights
    ) @ features / 4 + _RIDGE_PENALTY * np.eye(len(start))
    weights = start
    for _ in range(_ITERATIONS):
        errors = sample_weights * (_sigmoid(features @ weights) - labels)
        gradient = errors @ features + _RIDGE_PENALTY * (weights - start)
        weights = weights - np.linalg.solve(hessian_bound, gradient)
    return weights


def _smoothed_rate(
    successes: np.ndarray, trials: np.ndarray, prior: float
) -> np.ndarray:
    return (successes + _PRIOR_WEIGHT * prior) / (trials + _PRIOR_WEIGHT)


def _logit(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
