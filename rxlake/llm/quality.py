"""Score document quality with a byte-level CNN trained on a bounded sample."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxlake.llm.batches import slice_by_size
from rxlake.llm.byte_cnn import ByteCnn, CnnConfig
from rxlake.llm.documents import document_key, text_bytes

THRESHOLD = 0.5
MAX_SAMPLE_ROWS = 8_000
MAX_SAMPLE_BYTES = 32 * 1024 * 1024

_BYTES_PER_PASS = 1024 * 1024


def is_held_out(doc_id: Column) -> Column:
    """Return whether an id is in the test split (one third of ids). Null ids are never held out."""
    return (F.crc32(doc_id.cast("string")) % 3).eqNullSafe(1)


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    config: CnnConfig = CnnConfig(),
    max_rows: int = MAX_SAMPLE_ROWS,
    max_bytes: int = MAX_SAMPLE_BYTES,
) -> ByteCnn:
    """Train a model to predict ``labels(doc_id, quality)`` from text, excluding held-out documents.

    The sample is selected by a hash of the id and capped at ``max_rows`` untruncated texts and
    ``max_bytes`` in total. Labels that are null, conflicting, or have no id or matching document
    are ignored, and duplicate rows count once. With no labels, every text scores 0.5.
    """
    sample = (
        _sample_training_data(docs, labels, max_rows, max_bytes)
        .toArrow()
        .sort_by("turn")
    )
    model = ByteCnn(config)
    model.fit(sample["text"].to_pylist(), sample["label"].to_pylist())
    return model


def quality_score(model: ByteCnn, text: Column | str = "text") -> Column:
    """Return the probability that a text is high quality.

    The score uses all bytes of the text and no other features. Null is treated as empty.
    """

    @F.arrow_udf("double")
    def byte_cnn_score(texts: pa.Array) -> pa.Array:
        scores = np.empty(len(texts))
        for batch in slice_by_size(texts, _BYTES_PER_PASS):
            scores[batch] = model.probabilities(texts[batch].to_pylist())
        return pa.array(scores)

    return byte_cnn_score(text_bytes(text))


def filter_by_quality(
    docs: DataFrame, model: ByteCnn, threshold: float = THRESHOLD
) -> DataFrame:
    """Return rows scoring at least ``threshold``, unchanged. Each row is scored independently."""
    return docs.filter(quality_score(model) >= threshold)


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Select rows using their sizes before joining the text, so at most ``max_bytes`` is moved."""
    label = (F.col("quality") == 1).cast("int")
    train_labels = (
        labels.filter(F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .filter(F.col("label") == F.col("highest"))
    )
    sort_keys = [F.xxhash64("key.doc_id"), "key"]
    window = Window.orderBy(*sort_keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sample = (
        docs.select("doc_id", document_key(), F.length(text_bytes()).alias("size"))
        .filter(F.col("size") <= max_bytes)
        .distinct()
        .join(train_labels, "doc_id")
        .orderBy(*sort_keys)
        .limit(max_rows)
        .withColumns(
            {"turn": F.count("*").over(window), "bytes": F.sum("size").over(window)}
        )
        .filter(F.col("bytes") <= max_bytes)
    )
    texts = docs.select(document_key(), text_bytes().alias("text"))
    return (
        texts.join(F.broadcast(sample), "key")
        .select("turn", "label", "text")
        .distinct()
    )
