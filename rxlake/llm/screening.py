"""Pigeonhole prefilter that prunes the many texts that cannot have a near duplicate.

Each segment that matches no potential near duplicate adds at least one token to the set's
difference from all of them. A set with too many such segments has no match and need not be indexed.
This pass shuffles only signatures, packed in blocks. It may produce false positives, but never
false negatives.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from rxlake.llm.batches import iter_rows, flag_run_starts, slice_by_size
from rxlake.llm.documents import KEY_TYPE
from rxlake.llm.pigeonhole import JaccardSimilarity
from rxlake.llm.shingles import hashed_shingles, split_words, normalized_text_digest

_SIGNATURES_PER_BUCKET = 1_000_000
# A signature in at least this many entries counts as shared, even if none is in its primary band.
_HOT_SIGNATURE_THRESHOLD = 4
_SENTINEL_ENTRANT = 0
_BLOCKS_SCHEMA = "bucket int, entrants binary, values binary"
_ENTRANT_TYPE = pa.struct(
    {
        "entrant": pa.int64(),
        "band": pa.int64(),
        "filled": pa.int64(),
        "allowance": pa.int64(),
    }
)
_MEASURES_SCHEMA = (
    f"key {KEY_TYPE}, wording binary, n_shingles long, "
    "entrants array<struct<entrant: long, band: long, filled: long, allowance: long>>"
)


def measure_texts(texts: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Compute ``wording``, ``n_shingles`` and ``entrants`` for each ``(key, text)`` row.

    ``wording`` is the normalized text digest. ``entrants`` has one entry per band of the shingle
    set, with an even id for the primary band and an odd id for the secondary band. ``filled`` counts
    the entry's non-empty segments, and ``allowance`` is the maximum token difference for a match.
    """
    return texts.mapInArrow(partial(_measure_batches, similarity), _MEASURES_SCHEMA)


def find_candidates(
    texts: DataFrame, text_stats: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return the text digests that may have a near duplicate, with their candidate ``bands``.

    ``oddness`` is the fraction of segments unique to the set; it is low for texts with many near
    duplicates.
    """
    entries = text_stats.select("wording", F.inline("entrants"))
    num_signatures = entries.agg(F.sum("filled")).first()[0] or 1
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = num_partitions * math.ceil(
        num_signatures / _SIGNATURES_PER_BUCKET / num_partitions
    )
    shared_counts = (
        texts.select("text")
        .mapInArrow(partial(_scatter_signatures, similarity, buckets), _BLOCKS_SCHEMA)
        .repartitionById(num_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(lambda bucket: _count_shared(bucket, buckets), _BLOCKS_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(_sum_counts, "entrant long, shared long")
    )
    unshared_count = F.col("filled") - F.zeroifnull("shared")
    return (
        entries.distinct()
        .join(shared_counts, "entrant", "left")
        .filter(unshared_count <= F.col("allowance"))
        .groupBy("wording")
        .agg(
            F.collect_list("band").alias("bands"),
            F.min(unshared_count / F.col("filled")).alias("oddness"),
        )
    )


def _iter_band_entries(
    similarity: JaccardSimilarity, text_digest: bytes, tokens: np.ndarray
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield the entry id, band and non-empty segment signatures for each band of a set."""
    primary_id = int.from_bytes(text_digest[:8], signed=True) & ~1
    for band_index, band in enumerate(
        similarity.bands(len(tokens)) if len(tokens) else []
    ):
        segments, signatures = similarity.partition(tokens, band)
        yield primary_id + band_index, band, signatures[np.bincount(segments).nonzero()]


def _measure_batches(
    similarity: JaccardSimilarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text_digests, shingle_counts, entries = [], [], []
        for (text,) in iter_rows(batch.select(["text"])):
            words = split_words(text)
            tokens = hashed_shingles(words, similarity.shingle_words)
            text_digests.append(text_digest := normalized_text_digest(words))
            shingle_counts.append(len(tokens))
            entries.append(
                [
                    (
                        entry_id,
                        band,
                        len(signatures),
                        similarity.max_difference(len(tokens), band),
                    )
                    for entry_id, band, signatures in _iter_band_entries(
                        similarity, text_digest, tokens
                    )
                ]
            )
        yield pa.record_batch(
            {
                "key": batch["key"],
                "wording": pa.array(text_digests, pa.binary()),
                "n_shingles": pa.array(shingle_counts, pa.int64()),
                "entrants": pa.array(entries, pa.list_(_ENTRANT_TYPE)),
            }
        )


def _scatter_signatures(
    similarity: JaccardSimilarity, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_size(batch["text"], 8 * 1024 * 1024):
            signatures_by_id = {}
            for (text,) in iter_rows(batch[row_slice]):
                words = split_words(text)
                tokens = hashed_shingles(words, similarity.shingle_words)
                for entry_id, _, signatures in _iter_band_entries(
                    similarity, normalized_text_digest(words), tokens
                ):
                    signatures_by_id[entry_id] = signatures
            if signatures_by_id:
                entry_ids = np.repeat(
                    np.array(list(signatures_by_id)),
                    [len(s) for s in signatures_by_id.values()],
                )
                yield _partition_signatures(
                    np.concatenate(list(signatures_by_id.values())), entry_ids, buckets
                )


def _partition_signatures(
    signatures: np.ndarray, entry_ids: np.ndarray, buckets: int
) -> pa.RecordBatch:
    """Bucket signatures by their high 32 bits, using the low 32 bits as a fingerprint.

    All occurrences of a hot signature get the same salt to avoid skew, and a single sentinel entry
    is added to the signature's unsalted bucket.
    """
    unique_signatures, inverse, counts = np.unique(
        signatures, return_inverse=True, return_counts=True
    )
    is_hot = counts >= _HOT_SIGNATURE_THRESHOLD
    sentinels = np.full(is_hot.sum(), _SENTINEL_ENTRANT)
    salts = np.append(
        is_hot[inverse] * (xxh3_64_intdigest(entry_ids) % buckets), sentinels
    )
    signatures = np.append(signatures, unique_signatures[is_hot])
    entry_ids = np.append(entry_ids, sentinels)
    bucket_ids = ((signatures >> np.uint64(32)).astype(np.int64) + salts) % buckets
    return _pack_buckets(bucket_ids, entry_ids, signatures)


def _count_shared(bucket: pa.Table, buckets: int) -> pa.Table:
    entry_ids, fingerprints = _unpack_bucket(bucket)
    order = np.lexsort([entry_ids, fingerprints])
    order = order[flag_run_starts(fingerprints[order], entry_ids[order])]
    fingerprints = fingerprints[order]
    entry_ids = entry_ids[order]

    group_ids = np.cumsum(flag_run_starts(fingerprints)) - 1
    group_sizes = np.bincount(group_ids)
    secondary_counts = np.bincount(group_ids, entry_ids & 1)
    is_shared = (group_sizes >= _HOT_SIGNATURE_THRESHOLD) | (
        (group_sizes > 1) & (secondary_counts < group_sizes)
    )
    unique_ids, counts = np.unique(entry_ids[is_shared[group_ids]], return_counts=True)
    return pa.table(_pack_buckets((unique_ids >> 1) % buckets, unique_ids, counts))


def _sum_counts(bucket: pa.Table) -> pa.Table:
    entry_ids, counts = _unpack_bucket(bucket)
    unique_ids, inverse = np.unique(entry_ids, return_inverse=True)
    return pa.table(
        {"entrant": unique_ids, "shared": np.bincount(inverse, counts).astype(np.int64)}
    )


def _pack_buckets(
    buckets: np.ndarray, entry_ids: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    """Pack entry ids and the low 32 bits of their values into one row per bucket."""
    order = np.argsort(buckets, kind="stable")
    blocks = np.split(order, np.flatnonzero(flag_run_starts(buckets[order])))[1:]
    columns = [
        [buckets[block[0]] for block in blocks],
        [entry_ids[block].tobytes() for block in blocks],
        [values[block].astype(np.uint32).tobytes() for block in blocks],
    ]
    types = {"bucket": pa.int32(), "entrants": pa.binary(), "values": pa.binary()}
    return pa.record_batch(columns, pa.schema(types))


def _unpack_bucket(bucket: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    entry_ids, values = (
        b"".join(bucket[name].to_pylist()) for name in ("entrants", "values")
    )
    return np.frombuffer(entry_ids, np.int64), np.frombuffer(values, np.uint32)
