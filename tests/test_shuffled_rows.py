"""Tests that claims with no duplicate or update are not shuffled. All claims are synthetic."""

import pytest

from rxlake.catalog import get_all_queries
from rxlake.claims import cleaning
from rxlake.operators import joins, sieve
from rxlake.sources.literals import create_local_dataframe
from tests.helpers import (
    assert_same_table,
    claim,
    expected,
    make_dataframe,
    update,
    write_data_folder,
)

UPDATING_QUERIES = [
    "update_label_changes",
    "silver_merge_updates",
]

LOADING_QUERIES = [
    "update_label_changes",
    "silver_merge_updates",
]


@pytest.fixture(scope="module")
def few_changes(tmp_path_factory):
    claims = [
        claim(prescriber, year, cost=str(prescriber))
        for prescriber in range(50)
        for year in (2023, 2024)
    ]
    return write_data_folder(
        tmp_path_factory.mktemp("few_changes"),
        raw_claims=[*claims, claims[0]],
        reissued_claims=[*claims[2::2], claims[2]],
        claim_updates=[
            update(1, day=0, who=1, year=2024, cost="900"),
            update(2, day=0, who=2, withdrawn=True),
        ],
    )


@pytest.fixture
def rows_given(spark, like_large_data, few_changes, monkeypatch):
    """Return a function that runs a query, checks its result and returns a step's max input row count."""

    def run(query_name, module, step_name):
        original_step = getattr(module, step_name)
        row_counts = []

        def record_row_count(df, *args):
            if "brand_name" in df.columns:
                row_counts.append(df.count())
            return original_step(df, *args)

        monkeypatch.setattr(module, step_name, record_row_count)
        result_df = get_all_queries()[query_name](spark, few_changes)
        assert_same_table(result_df.toArrow(), expected(few_changes, query_name))
        return max(row_counts)

    return run


@pytest.fixture
def crowded_filter(monkeypatch):
    """Reduce the Bloom filter to a single bit so that every row passes."""
    monkeypatch.setattr(sieve, "_WORD", "_digest & 0")
    monkeypatch.setattr(sieve, "_MASK", "1L")


def assert_matches_plain_join(spark, how):
    df = create_local_dataframe(
        spark, enumerate([1, 1, 1, 2, 3, 4, None]), "id long, key int"
    )
    lookup_rows = [(1, 1), (1, 2), (2, None), (9, 5), (None, 6)]
    lookup_df = create_local_dataframe(spark, lookup_rows, "key int, found int")
    actual_df = joins.sparse_join(df, lookup_df, ["key"], how)
    expected_df = df.join(lookup_df, "key", how)
    assert_same_table(actual_df.toArrow(), expected_df.toArrow())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sparse_join_matches_plain_join(spark, like_large_data, how):
    assert_matches_plain_join(spark, how)


def test_sparse_join_is_exact_despite_filter_false_positives(
    spark, like_large_data, crowded_filter
):
    assert_matches_plain_join(spark, "left")


def test_cleaning_on_disk_distinguishes_hash_collisions_from_duplicates(spark):
    # Hashing skips nulls, so the first two rows collide.
    claims = [
        claim(1, prscrbr_first_name="Same", prscrbr_city=None),
        claim(1, prscrbr_first_name=None, prscrbr_city="Same"),
        *[claim(2, cost=zero) for zero in ("0", "-0", "0.0")],
        claim(3, cost="-0"),
        claim("bad"),
    ]
    on_disk_rows, expected_rows = (
        sorted(map(repr, clean(make_dataframe(spark, claims)).collect()))
        for clean in (cleaning.clean_claims_on_disk, cleaning.clean_claims)
    )
    assert on_disk_rows == expected_rows and len(expected_rows) == 4
