"""Test sequence packing with hand-computed cases, invariants and document token reconstruction."""

import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from rxlake.llm.best_fit import pack_best_fit, compute_training_costs
from rxlake.llm.bpe import BytePairCodec
from rxlake.llm.documents import KEY_TYPE
from rxlake.llm.packing import assemble_sequences, pack_documents, plan_sequences
from rxlake.sources.literals import create_local_dataframe
from tests.llm.samples import (
    collect_multiset,
    documents,
    random_text,
    with_clashing_columns,
)

COSTS = compute_training_costs((16, 32, 64), overhead=4)


@pytest.fixture(scope="module")
def codec(spark):
    return BytePairCodec(spark)


def make_token_counts(spark, token_counts):
    rows = [((doc_id, 0), n_tokens) for doc_id, n_tokens in enumerate(token_counts)]
    return create_local_dataframe(spark, rows, f"key {KEY_TYPE}, n_tokens long")


def test_best_fit_picks_bin_with_least_remaining_capacity():
    """After packing 12 and 7 + 7, the 1 fits in both bins; first-fit would pick the first."""
    assert pack_best_fit([1, 7, 7, 12], {15: 1}) == (
        [1, 1, 1, 0],
        [14, 7, 0, 0],
        [15, 15],
    )


def test_new_bin_uses_capacity_with_lowest_cost_per_token():
    assert pack_best_fit([5, 5, 5, 5], {10: 10, 20: 15})[2] == [20]
    assert pack_best_fit([5, 5, 5, 5], {10: 10, 20: 25})[2] == [10, 10]
    assert pack_best_fit([5], {10: 10, 20: 15})[2] == [10]


def test_underfilled_bin_is_downsized():
    assert pack_best_fit([6, 10, 14], {10: 10, 20: 15}) == (
        [0, 1, 0],
        [14, 0, 0],
        [20, 10],
    )


@given(st.lists(st.integers(1, 64)).map(sorted))
def test_items_are_contiguous_and_bins_use_smallest_sufficient_capacity(sizes):
    bin_ids, offsets, capacities = pack_best_fit(sizes, COSTS)
    bin_loads = Counter()
    for bin_id, offset, size in sorted(zip(bin_ids, offsets, sizes)):
        assert offset == bin_loads[bin_id]
        bin_loads[bin_id] += size
    assert capacities == [
        min(c for c in COSTS if c >= bin_loads[n]) for n in range(len(bin_loads))
    ]


def test_sharded_packing_is_efficient_and_independent_of_partitioning(spark):
    rng = random.Random(1)
    token_counts = [round(rng.lognormvariate(6.5, 1.2)) + 1 for _ in range(4000)] + [
        700
    ] * 2000
    plan_df = plan_sequences(make_token_counts(spark, token_counts), shard_pieces=1000)
    assert collect_multiset(plan_df) == collect_multiset(
        plan_sequences(
            make_token_counts(spark, token_counts).repartition(7), None, 1000
        )
    )

    packed_counts, capacities = Counter(), {}
    for row in plan_df.collect():
        packed_counts[row.key.doc_id] += row.n_tokens
        assert (
            capacities.setdefault(row.sequence_id, row.sequence_length)
            == row.sequence_length
        )
        assert row.n_tokens == min(token_counts[row.key.doc_id] - row.token_start, 8192)
    assert packed_counts == dict(enumerate(token_counts))
    assert len(set(capacities.values())) >= 4
    assert 0.9 < sum(token_counts) / sum(capacities.values()) <= 1


def test_assembled_sequences_contain_each_token_once_for_edge_case_documents(
    spark, codec
):
    rows = [
        (1, None),
        (2, ""),
        (3, random_text(3, 20_000)),
        (None, random_text(4, 9)),
        (5, random_text(6, 7)),
    ]
    rows += [(5, random_text(5, 7))] * 3 + [
        (doc_id, random_text(doc_id, doc_id)) for doc_id in range(10, 40)
    ]
    docs_df = with_clashing_columns(
        documents(spark, rows), ["key", "n_tokens", "ids", "shard"]
    )
    plan_df = pack_documents(docs_df, codec, COSTS, shard_pieces=300)
    sequences = {
        row[0]: row
        for row in assemble_sequences(plan_df, docs_df, codec, pad_id=-1).collect()
    }

    reconstructed = defaultdict(list)
    unassigned_doc_ids = []
    for chunk in plan_df.orderBy("token_start").collect():
        if chunk.sequence_id is None:
            unassigned_doc_ids.append(chunk.doc_id)
            continue
        sequence = sequences[chunk.sequence_id]
        assert len(sequence.ids) == chunk.sequence_length
        assert chunk.sequence_offset in sequence.starts
        reconstructed[chunk.text_hash] += sequence.ids[chunk.sequence_offset :][
            : chunk.n_tokens
        ]

    expected = defaultdict(list)
    for text, ids in (
        docs_df.filter("text != ''").select("text", codec.encode("text")).collect()
    ):
        expected[text] += ids
    assert sorted(unassigned_doc_ids) == [1, 2] and sorted(
        reconstructed.values()
    ) == sorted(expected.values())
    token_count = sum(
        token != -1 for sequence in sequences.values() for token in sequence.ids
    )
    assert token_count == sum(map(len, expected.values()))


def test_null_token_count_is_unassigned_and_empty_input_returns_empty_plan(
    spark, codec
):
    plan_df = plan_sequences(make_token_counts(spark, [None, 128]), COSTS)
    assert collect_multiset(plan_df, "n_tokens", "sequence_length") == {
        (0, None): 1,
        (64, 64): 2,
    }
    assert pack_documents(documents(spark, []), codec).collect() == []
