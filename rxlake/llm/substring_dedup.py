"""Substring deduplication across a corpus, using digests of content-defined chunks.

In a large corpus, almost every chunk of a few words occurs elsewhere. Each chunk is therefore hashed
together with enough following chunks to form a window of at least ``min_bytes``. A window is removed
unless it is the first occurrence of its digest. All removed text is thus part of an exact duplicate
of at least ``min_bytes``, and the first occurrence is always kept.

Digests are shuffled once, without their text. Duplicates within a batch are flagged and salted
before the shuffle to avoid skew: even a passage found in a third of all documents sends only one
row per batch to its unsalted partition.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from rxlake.functions.arrays import let
from rxlake.llm.batches import flag_run_starts
from rxlake.llm.chunking import Chunker
from rxlake.llm.documents import (
    document_key,
    to_keyed_documents,
    replace_document_text,
    text_bytes,
)

MIN_BYTES = 128

_WINDOWS_SCHEMA = "doc_id long, text_hash long, start int, end int, high long, low long, seen_in_batch boolean"


def find_repeated_spans(
    docs: DataFrame, min_bytes: int = MIN_BYTES, chunker: Chunker = Chunker()
) -> DataFrame:
    """Return the ``key`` and sorted, disjoint duplicate byte ``spans`` of each affected document.

    The first occurrence is the one with the smallest id, then the smallest offset in the text. Null
    ids sort last, and different texts with the same id are ordered by hash. Duplicate rows count as
    one document and are not deduplicated against each other. Texts that are null, empty or shorter
    than ``min_bytes`` have no duplicate spans.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    chunk_windows = (
        docs.select(document_key(), text_bytes().alias("text"))
        .select("key.*", "text")
        .mapInArrow(partial(_digest_batches, min_bytes, chunker), _WINDOWS_SCHEMA)
    )
    sort_columns = [F.col("doc_id").asc_nulls_last(), "text_hash", "start"]
    salt = F.when(
        F.col("seen_in_batch"), F.hash("doc_id", "text_hash", "start")
    ).otherwise(0)
    window_spec = Window.partitionBy("high", "low").orderBy(*sort_columns)
    duplicates = (
        chunk_windows.withColumn("low", F.col("low").bitwiseXOR(salt))
        .withColumn("copy", F.rank().over(window_spec))
        .filter(F.col("seen_in_batch") | (F.col("copy") > 1))
    )
    return (
        duplicates.groupBy("doc_id", "text_hash")
        .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("stretches"))
        .select(
            F.struct("doc_id", "text_hash").alias("key"),
            let(F.col("stretches"), _merge_spans).alias("spans"),
        )
    )


def build_dedup_report(
    docs: DataFrame, min_bytes: int = MIN_BYTES, chunker: Chunker = Chunker()
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text`` and removal details for each input row.

    Null text stays null. See ``find_repeated_spans`` for how ids, ties and duplicate rows are handled.
    """
    docs_with_spans = to_keyed_documents(docs).join(
        find_repeated_spans(docs, min_bytes, chunker), "key", "left"
    )
    spans = F.coalesce("spans", F.array())
    removed_bytes = F.aggregate(
        spans, F.lit(0), lambda total, span: total + span["end"] - span["start"]
    )
    return docs_with_spans.select(
        "document.doc_id",
        _remaining_text().alias("text"),
        removed_bytes.cast("long").alias("removed_bytes"),
        spans.alias("removed_spans"),
    )


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, chunker: Chunker = Chunker()
) -> DataFrame:
    """Remove duplicate spans, preserving all columns and dropping documents that become empty."""
    docs_with_spans = to_keyed_documents(docs).join(
        find_repeated_spans(docs, min_bytes, chunker), "key", "left"
    )
    first_span = F.get("spans", 0)
    is_fully_removed = first_span["end"] - first_span["start"] == F.octet_length(
        "document.text"
    )
    return replace_document_text(
        docs_with_spans.filter(~is_fully_removed.eqNullSafe(True)), _remaining_text()
    )


def _digest_batches(
    min_bytes: int, chunker: Chunker, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_indices, bounds, digests = [], [np.empty((0, 2), np.int32)], []
        for row_index in _distinct_rows_in_order(batch):
            text = batch["text"][row_index].as_py()
            windows = _chunk_windows(chunker.cuts(text), min_bytes)
            row_indices.append(row_index)
            bounds.append(windows)
            digests.append(
                b"".join(
                    [
                        xxh3_128_digest(text[start:end])
                        for start, end in windows.tolist()
                    ]
                )
            )
        source_rows = np.repeat(
            np.array(row_indices, np.int32),
            [len(doc_bounds) for doc_bounds in bounds[1:]],
        )
        starts, ends = np.concatenate(bounds).T
        high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
        digest_order = np.argsort(high, kind="stable")
        is_duplicate = np.empty(len(high), bool)
        is_duplicate[digest_order] = ~flag_run_starts(
            high[digest_order], low[digest_order]
        )
        keys = {name: batch[name].take(source_rows) for name in ("doc_id", "text_hash")}
        yield pa.record_batch(
            {
                **keys,
                "start": starts,
                "end": ends,
                "high": high,
                "low": low,
                "seen_in_batch": is_duplicate,
            }
        )


def _distinct_rows_in_order(batch: pa.RecordBatch) -> list[int]:
    keys = list(zip(batch["doc_id"].to_pylist(), batch["text_hash"].to_pylist()))
    order = pc.sort_indices(
        batch, [("doc_id", "ascending"), ("text_hash", "ascending")]
    )
    return list(
        {keys[row_index]: row_index for row_index in order.to_pylist()}.values()
    )


def _chunk_windows(offsets: list[int], min_bytes: int) -> np.ndarray:
    """Return the bounds of the shortest chunk window of at least ``min_bytes`` at each boundary.

    If needed, an extra window extends to the end of the text, so that removing a duplicate leaves
    no trailing fragment.
    """
    boundaries = np.array(offsets, np.int32)
    starts = boundaries[boundaries + min_bytes <= boundaries[-1]]
    ends = boundaries[np.searchsorted(boundaries, starts + min_bytes)]
    if len(ends) and ends[-1] < boundaries[-1]:
        starts = np.append(starts, starts[-1])
        ends = np.append(ends, boundaries[-1])
    return np.column_stack([starts, ends])


def _merge_spans(stretches: Column) -> Column:
    """Merge overlapping or adjacent spans. Assumes both starts and ends are in ascending order."""

    def has_gap_after(index: Column) -> Column:
        has_gap = F.get(stretches, index + 1)["start"] > F.get(stretches, index)["end"]
        return F.coalesce(has_gap, F.lit(True))

    return F.zip_with(
        F.filter(stretches, lambda _, index: has_gap_after(index - 1)),
        F.filter(stretches, lambda _, index: has_gap_after(index)),
        lambda first, last: F.struct(
            first["start"].alias("start"), last["end"].alias("end")
        ),
    )


def _remaining_text() -> Column:
    spans = F.col("spans")
    text = F.col("document.text")
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.octet_length(text))

    def extract_retained_parts(data: Column) -> Column:
        return F.zip_with(
            starts,
            ends,
            lambda start, end: data.substr(start + 1, end - start).cast("string"),
        )

    return F.when(spans.isNull(), text).otherwise(
        F.concat_ws("", let(text.cast("binary"), extract_retained_parts))
    )
