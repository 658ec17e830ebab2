"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate texts by ``wording`` and filter out those that cannot have a match.
2. Compare each remaining shingle set with one likely match, its *anchor*. This connects most of a
   near-duplicate group with one comparison per member and assigns those members the same *label*.
3. Index the sets by segment. For each set, probe the cheapest posting lists that are guaranteed to
   contain all of its matches with a different label.
4. Verify those candidates and compute connected components over the labels.

This finds every link that could merge two groups without an all-pairs comparison of large groups.

Null texts and texts without words never match. Rows with a null or duplicate id are processed
normally, and duplicate rows each get the same result. Other columns are ignored.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxlake.llm import screening, segment_index, verification
from rxlake.llm.batches import to_list_array
from rxlake.llm.documents import document_key, to_keyed_documents, text_bytes
from rxlake.llm.pigeonhole import JaccardSimilarity
from rxlake.llm.shingles import hashed_shingles, split_words
from rxlake.operators.components import connected_components
from rxlake.operators.joins import salted_join
from rxlake.sources.scratch import materialize, create_scratch_folder, scratch_scope

BLOCK_SHINGLES = 50_000

_ANCHOR_VOTES = 16
_BYTES_PER_SHINGLE = 8


def near_duplicate_groups(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for every row.

    ``component_id`` is the smallest id in the connected component, or null if all its ids are null.
    ``block_shingles`` controls how much data a task holds at once; it does not affect results.
    """
    return _assign_groups(docs, similarity, block_shingles).select(
        "key.doc_id", "n_shingles", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Keep one unchanged row per near-duplicate group, choosing the smallest id with nulls last."""
    groups = _assign_groups(docs, similarity, block_shingles)
    canonical_keys = (
        groups.filter(F.col("key") == F.col("leader")).select("key").distinct()
    )
    return (
        to_keyed_documents(docs)
        .dropDuplicates(["key"])
        .join(canonical_keys, "key", "semi")
        .select("document.*")
    )


def count_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id`` and ``n_links``, the number of other matching rows, for every row.

    Unlike grouping, this must compare all pairs of distinct texts in a near-duplicate group.
    """
    inputs = _prepare_search(docs, similarity)
    sets = inputs.sets.withColumn("label", F.col("node"))
    candidate_groups = _build_candidate_groups(
        sets, _assign_blocks(sets, similarity, block_shingles), similarity
    )
    node_texts = sets.select("node", "label", "copies", "text")
    match_counts = (
        verification.partner_weights(candidate_groups, node_texts, similarity)
        .groupBy("node")
        .agg(F.sum("partners").alias("partners"))
        .join(sets.select("node", "wording"), "node")
    )
    n_links = (F.col("copies") - 1 + F.zeroifnull("partners")).alias("n_links")
    link_counts = inputs.wordings.join(match_counts, "wording", "left").select(
        "wording", n_links
    )
    rows_with_counts = salted_join(inputs.rows, link_counts, ["wording"], "left")
    return rows_with_counts.select(
        "key.doc_id", F.zeroifnull("n_links").alias("n_links")
    )


@dataclass(frozen=True)
class _SearchInputs:
    """All rows, their distinct ``wording`` values, and the candidates left after screening."""

    rows: DataFrame
    wordings: DataFrame
    sets: DataFrame


def _prepare_search(docs: DataFrame, similarity: JaccardSimilarity) -> _SearchInputs:
    texts = docs.select(document_key(), text_bytes().alias("text"))
    text_stats = materialize(screening.measure_texts(texts, similarity))
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("unnamed"), "key")
    distinct_texts = materialize(
        text_stats.filter(F.col("n_shingles") > 0)
        .groupBy("wording", F.col("n_shingles").alias("size"))
        .agg(F.min(sort_key).alias("first"), F.count("*").alias("copies"))
    )
    candidates = screening.find_candidates(texts, text_stats, similarity).join(
        distinct_texts, "wording"
    )
    # Assign the lowest node ids to the most typical texts so that they become the anchors.
    ordered = materialize(candidates, tidy=True).orderBy("oddness", "wording")
    nodes = materialize(ordered.withColumn("node", F.monotonically_increasing_id()))
    node_metadata = nodes.select(
        "first.key", "node", "wording", "first", "size", "copies", "bands"
    )
    sets = materialize(
        texts.dropDuplicates(["key"]).join(node_metadata, "key").drop("key"), tidy=True
    )
    return _SearchInputs(
        text_stats.select("key", "wording", "n_shingles"), distinct_texts, sets
    )


def _assign_groups(
    docs: DataFrame, similarity: JaccardSimilarity, block_shingles: int
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and its group's canonical key as ``leader``."""
    output_dir = create_scratch_folder(docs.sparkSession, "groups")
    with scratch_scope():
        inputs = _prepare_search(docs, similarity)
        nodes = _label_by_anchor(inputs.sets, similarity, block_shingles)
        sets = materialize(
            inputs.sets.join(nodes.select("node", "label"), "node"), tidy=True
        )
        node_texts = sets.select("node", "label", "text")
        candidate_groups = _build_candidate_groups(sets, nodes, similarity)
        links = verification.spanning_links(candidate_groups, node_texts, similarity)
        components = connected_components(links).withColumnRenamed("node", "label")
        members = salted_join(
            sets.select("label", "wording", "first"), components, ["label"], "left"
        )
        members = materialize(
            members.withColumn("component", F.coalesce("component", "label"))
        )
        canonical_by_component = members.groupBy("component").agg(
            F.min("first")["key"].alias("leader")
        )
        canonical_by_member = salted_join(
            members, canonical_by_component, ["component"]
        ).select("wording", "leader")
        canonical_by_text = inputs.wordings.join(
            canonical_by_member, "wording", "left"
        ).select("wording", F.coalesce("leader", "first.key").alias("leader"))
        rows = salted_join(inputs.rows, canonical_by_text, ["wording"], "left")
        canonical_key = F.coalesce("leader", "key").alias("leader")
        return materialize(rows.select("key", "n_shingles", canonical_key), output_dir)


def _assign_blocks(
    sets: DataFrame, similarity: JaccardSimilarity, block_shingles: int
) -> DataFrame:
    """Partition each anchor's sets into blocks of bounded size. Return ``(node, anchor, block)``.

    Each of a set's bottom-k shingle hashes votes for the lowest node id that also has the hash in
    its bottom k. The node with the most votes becomes the set's anchor.
    """

    @F.arrow_udf("array<long>")
    def lowest_shingles(texts: pa.Array) -> pa.Array:
        word_lists = (split_words(text.as_py()) for text in texts)
        hash_arrays = (
            hashed_shingles(words, similarity.shingle_words) for words in word_lists
        )
        return to_list_array(
            [hashes[:_ANCHOR_VOTES].astype(np.int64) for hashes in hash_arrays],
            np.int64,
        )

    shingle = F.explode(lowest_shingles("text")).alias("by")
    # Repetitive text has few distinct shingles, but its full length counts toward the block size.
    size = F.greatest("size", F.ceil(F.length("text") / _BYTES_PER_SHINGLE)).alias(
        "size"
    )
    node_shingles = materialize(sets.select("node", size, shingle))
    anchors = materialize(
        salted_join(
            node_shingles,
            node_shingles.groupBy("by").agg(F.min("node").alias("vote")),
            ["by"],
        )
        .groupBy("node", "size")
        .agg(F.mode("vote", deterministic=True).alias("anchor"))
    )
    block_counts = anchors.groupBy("anchor").agg(
        F.ceil(F.sum("size") / block_shingles).alias("parts")
    )
    block = F.xxhash64("anchor", F.pmod(F.xxhash64("node"), F.col("parts"))).alias(
        "block"
    )
    return materialize(
        salted_join(anchors, block_counts, ["anchor"]).select("node", "anchor", block)
    )


def _label_by_anchor(
    sets: DataFrame, similarity: JaccardSimilarity, block_shingles: int
) -> DataFrame:
    """Label each set with its anchor if the two match. Return ``(node, label, block)``.

    Sets that match an anchor go into dedicated blocks, which need no comparison with each other.
    """
    nodes = _assign_blocks(sets, similarity, block_shingles)
    candidate_groups = (
        nodes.filter(F.col("node") != F.col("anchor"))
        .groupBy(F.col("block").alias("cell"), "anchor")
        .agg(
            F.collect_list("node").alias("probers"), F.array("anchor").alias("members")
        )
    )
    node_texts = sets.select("node", F.col("node").alias("label"), "text")
    anchor_links = verification.spanning_links(
        candidate_groups, node_texts, similarity
    ).toDF("node", "linked_to")
    label = F.coalesce("linked_to", "node")
    block = F.xxhash64("block", label == F.col("anchor"))
    labelled = nodes.join(anchor_links, "node", "left")
    return materialize(
        labelled.select("node", label.alias("label"), block.alias("block"))
    )


def _build_candidate_groups(
    sets: DataFrame, blocks: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Pair blocks of probing nodes with blocks of indexed nodes for each probed posting list."""
    index = materialize(segment_index.build_index(sets, similarity), tidy=True)
    probes = materialize(segment_index.choose_probes(sets, index, similarity))
    probed_postings = probes.select("posting").distinct()
    posting_entries = salted_join(
        segment_index.get_postings(index).drop("label"), probed_postings, ["posting"]
    )
    nodes = blocks.select("node", "block").join(sets.select("node", "label"), "node")

    def group_by_block(entries: DataFrame, label_agg: Column) -> DataFrame:
        grouped = entries.join(nodes, "node").groupBy("posting", "block")
        return grouped.agg(label_agg, F.sort_array(F.collect_list("node")))

    probe_blocks = group_by_block(probes, F.max("label")).toDF(
        "posting", "ours", "high", "probers"
    )
    index_blocks = group_by_block(posting_entries, F.min("label")).toDF(
        "posting", "theirs", "low", "members"
    )
    return (
        probe_blocks.join(index_blocks, "posting")
        .filter(F.col("low") < F.col("high"))
        .select(F.xxhash64("ours", "theirs").alias("cell"), "probers", "members")
    )
