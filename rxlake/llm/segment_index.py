"""Inverted index of segments and their one-deletion neighbourhoods, with probe selection.

Every signature has two posting lists: the sets that contain the segment, and the sets that would
contain it after deleting one token. Sets are rows of ``node``, ``label``, ``size``, ``bands`` and
``text``. Sets with the same label are already connected, so each set only searches for matches
with lower labels.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxlake.llm.batches import to_list_array, iter_rows, slice_by_size
from rxlake.llm.pigeonhole import JaccardSimilarity, allocate
from rxlake.llm.shingles import hashed_shingles, split_words
from rxlake.operators.joins import salted_join
from rxlake.sources.scratch import materialize


def build_index(sets: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Index the segments and one-deletion variants whose signatures match across labels.

    ``shortened`` flags the deletion variants. ``slot`` numbers a set's segments across all its bands.
    """
    full_segments, deletion_variants = (
        sets.select("node", "label", "bands", "text").mapInArrow(
            partial(_generate_index_entries, similarity, deleting),
            "node long, label long, slot int, signature long",
        )
        for deleting in (False, True)
    )
    sole_label = F.when(F.min("label") == F.max("label"), F.min("label"))
    signature_labels = materialize(
        full_segments.groupBy("signature").agg(sole_label.alias("sole_label"))
    )
    matched_variants = materialize(
        salted_join(deletion_variants, signature_labels, ["signature"])
        .filter(~F.col("label").eqNullSafe(F.col("sole_label")))
        .drop("sole_label"),
        tidy=True,
    )
    multi_label_signatures = signature_labels.filter(
        F.col("sole_label").isNull()
    ).select("signature")
    shared_signatures = multi_label_signatures.union(
        matched_variants.select("signature")
    ).distinct()
    return (
        salted_join(full_segments, shared_signatures, ["signature"])
        .withColumn("shortened", F.lit(False))
        .unionByName(matched_variants.withColumn("shortened", F.lit(True)))
    )


def get_postings(index: DataFrame) -> DataFrame:
    """Return the index as rows of ``posting``, ``node`` and ``label``."""
    return index.select(_posting_key(F.col("shortened")), "node", "label")


def choose_probes(
    sets: DataFrame, index: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return ``(node, posting)`` for the shortest posting lists covering all of a set's matches."""
    posting_stats = (
        get_postings(index)
        .groupBy("posting")
        .agg(F.count("*").alias("cost"), F.min("label").alias("lowest"))
    )

    def build_probe(distance: int, is_deletion_variant: bool) -> Column:
        return F.struct(
            F.lit(distance).alias("distance"), _posting_key(F.lit(is_deletion_variant))
        )

    probe_options = F.when(
        F.col("shortened"), F.array(build_probe(1, False))
    ).otherwise(F.array(build_probe(0, False), build_probe(1, True)))
    return (
        salted_join(
            index.select("node", "label", "slot", F.inline(probe_options)),
            posting_stats,
            ["posting"],
        )
        .filter(F.col("lowest") < F.col("label"))
        .groupBy("node")
        .agg(
            F.collect_list(F.struct("slot", "distance", "posting", "cost")).alias(
                "options"
            )
        )
        .join(sets.select("node", "size", "bands"), "node")
        .mapInArrow(
            partial(_allocate_probes, similarity), "node long, probes array<long>"
        )
        .select("node", F.explode("probes").alias("posting"))
    )


def _posting_key(is_deletion_variant: Column) -> Column:
    return (
        F.col("signature").bitwiseXOR(is_deletion_variant.cast("long")).alias("posting")
    )


def _generate_index_entries(
    similarity: JaccardSimilarity, deleting: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_size(batch["text"], 1024 * 1024):
            entries = []
            for node, label, bands, text in iter_rows(batch[row_slice]):
                tokens = hashed_shingles(split_words(text), similarity.shingle_words)
                slot_offset = 0
                for band in bands:
                    segments, signatures = similarity.partition(tokens, band)
                    if deleting:
                        entries.append(
                            (
                                node,
                                label,
                                slot_offset + segments,
                                signatures[segments] - tokens,
                            )
                        )
                    else:
                        entries.append(
                            (
                                node,
                                label,
                                slot_offset + np.arange(len(signatures)),
                                signatures,
                            )
                        )
                    slot_offset += len(signatures)
            nodes, labels, slots, signatures = zip(*entries)
            counts = [len(band_slots) for band_slots in slots]
            yield pa.record_batch(
                {
                    "node": np.repeat(nodes, counts),
                    "label": np.repeat(labels, counts),
                    "slot": np.concatenate(slots).astype(np.int32),
                    "signature": np.concatenate(signatures).view(np.int64),
                }
            )


def _allocate_probes(
    similarity: JaccardSimilarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = iter_rows(batch.select(["size", "bands"]))
        probes = []
        for (size, bands), options in zip(sets, batch["options"]):
            slot, distance, posting, cost = (
                field.to_numpy() for field in options.values.flatten()
            )
            band_ends = np.cumsum([similarity.segment_count(band) for band in bands])
            costs = np.zeros((band_ends[-1], 2))
            np.add.at(costs, (slot, distance), cost)
            allocation = np.concatenate(
                [
                    allocate(band_costs, similarity.max_difference(size, band) + 1)
                    for band, band_costs in zip(bands, np.split(costs, band_ends))
                ]
            )
            probes.append(posting[distance < allocation[slot]])
        yield pa.record_batch(
            {"node": batch["node"], "probes": to_list_array(probes, np.int64)}
        )
