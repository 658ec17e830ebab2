"""Gradient and held-out accuracy tests for the quality classifier. Low-quality text is synthetic."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxlake.llm.byte_cnn import ByteCnn, CnnConfig
from rxlake.llm.quality import fit_classifier, filter_by_quality, quality_score
from rxlake.llm.queries import quality_scores
from rxlake.sources.literals import create_local_dataframe
from tests.helpers import pairwise_auroc
from tests.llm.samples import (
    collect_multiset,
    documents,
    random_text,
    with_clashing_columns,
)

FAST_DESIGN = CnnConfig(steps=120)
TEXTS = [
    random_text(n, 30 + n) if n % 2 else random_text(n, 30 + n).replace(" ", "!!! ")
    for n in range(90)
]


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def labels(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id long, quality int")


def test_gradient_matches_finite_differences():
    config = CnnConfig(16, 3, 3, 4, 5)
    rng = np.random.default_rng(1)
    shapes = {name: weight.shape for name, weight in ByteCnn(config).weights.items()}
    weights = {name: rng.normal(0, 0.5, shape) for name, shape in shapes.items()}
    texts = [b"", b"ab", random_text(1, 15).encode(), b"x" * 70]
    targets = np.array([0, 1, 1, 0])

    def compute_loss(name, delta):
        probs = ByteCnn(config, weights | {name: weights[name] + delta}).probabilities(
            texts
        )
        return -np.log(np.where(targets, probs, 1 - probs)).mean()

    for name, gradient in ByteCnn(config, weights).gradient(texts, targets).items():
        step = rng.normal(0, 1e-7, shapes[name])
        finite_difference = (compute_loss(name, step) - compute_loss(name, -step)) / 2
        assert (gradient * step).sum() == pytest.approx(
            finite_difference, rel=1e-4
        ), name


def test_detects_marker_at_any_offset_including_chunk_boundaries():
    clean = [random_text(seed, 20 + seed).encode() for seed in range(150)]
    marked = [
        text[: 3 * seed] + b"<###>" + text[3 * seed :]
        for seed, text in enumerate(clean)
    ]
    model = ByteCnn(CnnConfig(steps=300))
    text = random_text("unseen", 150).encode()
    model.fit(clean + marked, [1] * 150 + [0] * 150)
    offsets = [0, *range(120, 135), 600, len(text)]
    assert model.probabilities([text])[0] > 0.5
    assert (
        model.probabilities(
            [text[:offset] + b"<###>" + text[offset:] for offset in offsets]
        ).max()
        < 0.5
    )


def test_predicts_held_out_labels_on_provided_documents(spark, given_folder):
    labels_df = spark.read.parquet(f"{given_folder}/labels.parquet")
    scores = (
        quality_scores(spark, given_folder).join(labels_df, "doc_id", "left").toPandas()
    )
    assert list(scores.held_out) == list(map(held_out, scores.doc_id))
    test_set = scores[scores.held_out].dropna()
    assert (test_set.predicted == test_set.quality).mean() > 0.97
    assert pairwise_auroc(test_set.score, test_set.quality) > 0.99


def test_training_ignores_held_out_and_invalid_labels(spark):
    train_labels = [(n, n % 2) for n in range(80) if not held_out(n)]
    flipped_labels = [(n, 1 - n % 2) for n in range(80) if held_out(n)]
    invalid_labels = [
        (None, 0),
        (999, 0),
        *[(n, label) for n in range(80, 85) for label in (0, 1)],
    ]
    invalid_labels += [(n, None) for n in range(90)]
    baseline = fit_classifier(
        documents(spark, TEXTS), labels(spark, train_labels), FAST_DESIGN
    )
    docs = with_clashing_columns(
        documents(spark, list(enumerate(TEXTS)) * 2, partitions=5)
    )
    model = fit_classifier(
        docs,
        labels(spark, train_labels * 2 + flipped_labels + invalid_labels),
        FAST_DESIGN,
    )
    assert all(
        np.array_equal(baseline.weights[name], model.weights[name])
        for name in baseline.weights
    )


@pytest.mark.parametrize("max_rows, max_bytes", [(7, 10**6), (1000, 3000)])
def test_training_sample_respects_limits_without_truncation(
    spark, monkeypatch, max_rows, max_bytes
):
    sample = []
    monkeypatch.setattr(ByteCnn, "fit", lambda _, texts, __: sample.extend(texts))
    labels_df = labels(spark, [(n, n % 2) for n in range(90)])
    fit_classifier(documents(spark, TEXTS), labels_df, FAST_DESIGN, max_rows, max_bytes)
    assert 0 < len(sample) <= max_rows and sum(map(len, sample)) <= max_bytes
    assert {text.decode() for text in sample} <= set(TEXTS)


def test_scores_edge_cases_and_preserves_high_quality_rows(spark):
    labels_df = labels(spark, [(n, n % 2) for n in range(90)])
    model = fit_classifier(documents(spark, TEXTS), labels_df, FAST_DESIGN)
    edge_case_docs = documents(spark, [None, "", "é", random_text(1, 300_000)])
    scores = dict(edge_case_docs.select("doc_id", quality_score(model)).collect())
    assert scores[0] == scores[1] and all(0 <= score <= 1 for score in scores.values())

    clean_rows = [
        (1, random_text("a")),
        (1, random_text("a")),
        (None, random_text("b")),
    ]
    docs = with_clashing_columns(documents(spark, [*clean_rows, (1, TEXTS[0] + "!")]))
    assert filter_by_quality(docs, model).dtypes == docs.dtypes
    assert collect_multiset(
        filter_by_quality(docs, model), "doc_id", "text"
    ) == collect_multiset(documents(spark, clean_rows))


def test_untrained_classifier_keeps_all_rows_and_handles_empty_input(spark):
    model = fit_classifier(documents(spark, []), labels(spark, []))
    assert spark.range(1).select(quality_score(model, F.lit("any"))).first()[0] == 0.5
    assert filter_by_quality(documents(spark, TEXTS), model).count() == len(TEXTS)
    assert filter_by_quality(documents(spark, []), model).collect() == []
