"""Test that rows per task stay bounded with too few shuffle partitions. Claims are synthetic."""

import pytest

from rxlake.catalog import get_all_queries
from rxlake.layers import DataFolder
from rxlake.operators import ordering, sizing
from tests.helpers import (
    assert_same_table,
    claim,
    configured,
    expected,
    write_data_folder,
)

SINGLE_PARTITION_CONF = {
    "spark.sql.shuffle.partitions": "1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="module")
def three_years(tmp_path_factory):
    """Write a data folder with 40 rows per year: 38 prescribers, a duplicate and a null NPI."""
    rows = [*((i, str(i)) for i in range(38)), (0, "0"), (None, "1")]
    claims = [
        claim(i, year, cost=cost) for year in (2022, 2023, 2024) for i, cost in rows
    ]
    return write_data_folder(tmp_path_factory.mktemp("three_years"), raw_claims=claims)


@pytest.fixture(autouse=True)
def one_partition(spark):
    with configured(spark, SINGLE_PARTITION_CONF):
        yield


def shrink_and_capture_partitions(monkeypatch, most=1000):
    """Patch the size limits and return a list recording (partitions, rows) per resized stage."""
    original_spool, stage_stats = sizing.spool, []

    def spool_spy(df):
        materialized = original_spool(df)
        stage_stats.append((df.rdd.getNumPartitions(), materialized.count()))
        return materialized

    monkeypatch.setattr(sizing, "_AIMED_GROUPED_ROWS", 10)
    monkeypatch.setattr(sizing, "_MOST_GROUPED_ROWS", most)
    monkeypatch.setattr(sizing, "spool", spool_spy)
    return stage_stats


def test_segment_profiles_are_built_in_bounded_partitions(
    spark, three_years, monkeypatch
):
    query = get_all_queries()["prescriber_segments"]
    expected_table = query(spark, three_years).toArrow()
    stage_stats = shrink_and_capture_partitions(monkeypatch)
    assert_same_table(query(spark, three_years).toArrow(), expected_table)
    assert stage_stats == [(4, 38)]


def test_stored_claims_are_cleaned_in_bounded_partitions(
    spark, three_years, monkeypatch
):
    data = DataFolder(spark, three_years)
    stage_stats = shrink_and_capture_partitions(monkeypatch)
    expected_table = data.claims().select("year").toArrow()
    assert stage_stats == []
    assert_same_table(data.stored_claims("year").toArrow(), expected_table)
    assert stage_stats == [(12, 3 * 38)]


def test_review_list_ranking_uses_more_ranges_than_partitions(
    spark, three_years, monkeypatch
):
    original_over_slices = ordering._over_slices
    range_sizes = []

    def over_slices_spy(df, *args):
        range_sizes.append(
            [size for _, size in df.groupBy(ordering._SLICE).count().collect()]
        )
        return original_over_slices(df, *args)

    shrink_and_capture_partitions(monkeypatch, most=20)
    monkeypatch.setattr(ordering, "_over_slices", over_slices_spy)
    review_list = get_all_queries()["baseline_review_list"](
        spark, three_years
    ).toArrow()
    assert_same_table(review_list, expected(three_years, "baseline_review_list"))
    cutoff_sizes, ranking_sizes = range_sizes
    assert sum(ranking_sizes) == 38 and max(cutoff_sizes + ranking_sizes) <= 10


@pytest.mark.parametrize("most", [30, 1000])
@pytest.mark.parametrize(
    "name, n_rows", [("approx_drug_reach", 4), ("approx_price_quantiles", 3)]
)
def test_sketches_use_bounded_partitions_without_materializing_claims(
    spark, three_years, monkeypatch, name, n_rows, most
):
    query = get_all_queries()[name]
    expected_table = query(spark, three_years).toArrow()
    stage_stats = shrink_and_capture_partitions(monkeypatch, most)
    assert_same_table(query(spark, three_years).toArrow(), expected_table)
    assert stage_stats == [(12, n_rows)]
