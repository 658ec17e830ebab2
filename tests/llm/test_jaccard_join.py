"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rxlake.llm import verification
from rxlake.llm.jaccard_join import (
    drop_near_duplicates,
    count_near_duplicates,
    near_duplicate_groups,
)
from rxlake.llm.pigeonhole import JaccardSimilarity, allocate
from tests.llm.samples import (
    collect_multiset,
    documents,
    random_text,
    with_clashing_columns,
    random_words,
)


def shingles(text, length):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    return {
        tuple(words[i : i + length])
        for i in range(max(len(words) - length + 1, bool(words)))
    }


def find_similar_pairs(texts, similarity):
    shingle_sets = [shingles(text, similarity.shingle_words) for text in texts]
    return [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= similarity.percent * len(a | b)
    ]


def brute_force(texts, similarity):
    component_ids = list(range(len(texts)))
    for i, j in find_similar_pairs(texts, similarity):
        low_id, high_id = sorted([component_ids[i], component_ids[j]])
        component_ids = [
            low_id if component_id == high_id else component_id
            for component_id in component_ids
        ]
    shingle_counts = [len(shingles(text, similarity.shingle_words)) for text in texts]
    return Counter(zip(range(len(texts)), shingle_counts, component_ids))


def make_near_duplicates(seed):
    """Generate clusters of randomly edited texts, with many pairs near the similarity threshold."""
    rng, texts = random.Random(seed), []
    for size in [*range(1, 30), 45, 60, 90, 140, 200, 300]:
        cluster = [random_words(f"{seed} {size}", size)]
        for _ in range(80 if size == 140 else 9):
            variant = list(rng.choice(cluster))
            position = rng.choice([0, len(variant), rng.randint(0, len(variant))])
            inserted_words = random_words(rng.random(), rng.randint(0, 1 + size // 8))
            variant[position : position + rng.randint(0, 2)] = inserted_words
            cluster.append(variant)
        texts += [" ".join(variant) for variant in cluster]
    rng.shuffle(texts)
    return texts


@given(st.integers(1, 5000), st.integers(30, 100), st.floats(0, 1))
def test_compatible_set_sizes_share_a_band_with_enough_segments(
    size, percent, fraction
):
    similarity = JaccardSimilarity(percent=percent)
    larger_size = size + int(fraction * (100 * size // percent - size))
    band = similarity.bands(larger_size)[0]
    min_overlap = -(-percent * (size + larger_size) // (100 + percent))
    assert band in similarity.bands(size)
    for set_size in (size, larger_size):
        max_difference = similarity.max_difference(set_size, band)
        assert (
            size + larger_size - 2 * min_overlap
            <= max_difference
            < similarity.segment_count(band)
        )


@given(
    st.lists(st.tuples(st.integers(0, 9), st.integers(0, 9)), min_size=1, max_size=5),
    st.data(),
)
def test_allocation_is_optimal_for_nondecreasing_marginal_costs(cost_increments, data):
    costs = np.cumsum(cost_increments, axis=1)
    units = data.draw(st.integers(1, 2 * len(cost_increments)))

    def compute_cost(allocation):
        return sum(row[:count].sum() for row, count in zip(costs, allocation))

    feasible_allocations = [
        allocation
        for allocation in product(range(3), repeat=len(costs))
        if sum(allocation) == units
    ]
    assert tuple(allocate(costs, units)) in feasible_allocations
    assert compute_cost(allocate(costs, units)) == min(
        map(compute_cost, feasible_allocations)
    )


@pytest.mark.parametrize(
    "similarity, block_shingles",
    [
        (JaccardSimilarity(), 50_000),
        (JaccardSimilarity(), 700),
        (JaccardSimilarity(1, 60), 2000),
    ],
)
def test_groups_match_brute_force(spark, similarity, block_shingles):
    texts = make_near_duplicates(block_shingles)
    groups_df = near_duplicate_groups(
        documents(spark, texts), similarity, block_shingles
    )
    assert collect_multiset(groups_df) == brute_force(texts, similarity)


def test_near_duplicate_counts_match_brute_force(spark, like_large_data):
    texts = [*make_near_duplicates(1), None, ""]
    degrees = Counter(
        doc_id
        for pair in find_similar_pairs(texts, JaccardSimilarity())
        for doc_id in pair
    )
    counts_df = count_near_duplicates(documents(spark, texts), block_shingles=700)
    assert dict(counts_df.collect()) == {
        doc_id: degrees[doc_id] for doc_id in range(len(texts))
    }


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    base_words = random_words("base", 300)
    comparison_counts = []
    original_spanning_links = verification.spanning_links

    def spy_spanning_links(candidates_df, *args):
        comparison_counts.append(
            candidates_df.selectExpr("sum(size(probers) * size(members))").first()[0]
            or 0
        )
        return original_spanning_links(candidates_df, *args)

    monkeypatch.setattr(verification, "spanning_links", spy_spanning_links)
    texts = [
        " ".join([*base_words[: n % 300], f"w{n}", *base_words[n % 300 :]])
        for n in range(1500)
    ]
    assert collect_multiset(
        near_duplicate_groups(documents(spark, texts)), "component_id"
    ) == {(0,): 1500}
    assert sum(comparison_counts) < 2 * len(texts)


@pytest.fixture
def odd_documents(spark):
    long_doc_words = random_words("long", 120_000)
    eight_word_text = "a b c d e f g h"
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (3, " \t\n"),
        (4, "One  TWO"),
        (5, "one\x0btwo"),
    ]
    rows += [
        (6, "É"),
        (7, "é"),
        (8, "x\u00a0y"),
        (9, "x y"),
        (10, eight_word_text),
        (11, f"{eight_word_text} i"),
    ]
    rows += [
        (12, " ".join(long_doc_words)),
        (13, " ".join(long_doc_words[9000:])),
        (14, random_text(1)),
        (14, random_text(1)),
    ]
    rows += [
        (14, random_text(2)),
        (None, random_text(1)),
        (None, random_text(3)),
        (None, random_text(3).upper()),
    ]
    return with_clashing_columns(documents(spark, rows))


def test_edge_case_documents_get_expected_groups(odd_documents):
    expected = [(1, 0, 1), (2, 0, 2), (3, 0, 3), (3, 0, 3), (4, 1, 4), (5, 1, 4)]
    expected += [(6, 1, 6), (7, 1, 7), (8, 1, 8), (9, 1, 9), (10, 4, 10), (11, 5, 10)]
    expected += [(12, 119_996, 12), (13, 110_996, 12)]
    expected += [(14, 96, 14)] * 3 + [
        (None, 96, 14),
        (None, 96, None),
        (None, 96, None),
    ]
    assert collect_multiset(near_duplicate_groups(odd_documents)) == Counter(expected)


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(odd_documents):
    deduplicated_df = drop_near_duplicates(odd_documents)
    assert deduplicated_df.dtypes == odd_documents.dtypes
    id_counts = Counter(row.doc_id for row in deduplicated_df.collect())
    assert id_counts == Counter([1, 2, 3, 4, 6, 7, 8, 9, 10, 12, 14, 14, None])


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
