"""Test that large Parquet row groups are repartitioned before cleaning. Claims are synthetic."""

import pytest
from pyspark.sql import functions as F

from rxlake.catalog import get_all_queries
from rxlake.claims import cleaning
from rxlake.layers import DataFolder
from rxlake.operators import sizing
from tests.helpers import assert_same_table, claim, write_data_folder

MAX_ROWS = 30

CLEANING_QUERIES = [
    "specialty_index",
    "regional_label_bias",
    "prescriber_segments",
    "baseline_review_list",
    "approx_price_quantiles",
    "approx_drug_reach",
    "cleaning_reconciliation",
    "duplicate_claim_keys",
    "reissue_diff",
    "quality_report",
]

COMPARED_QUERIES = [
    "prescriber_segments",
    "baseline_review_list",
    "approx_price_quantiles",
    "approx_drug_reach",
]


@pytest.fixture(scope="module")
def one_row_group(tmp_path_factory):
    """Write a data folder with 80 rows per year, including 40 duplicates of one row and a null NPI."""
    rows = [*((i, str(i)) for i in range(39)), *[(0, "0")] * 40, (None, "1")]
    claims = [
        claim(i, year, cost=cost) for year in (2022, 2023, 2024) for i, cost in rows
    ]
    folder = tmp_path_factory.mktemp("one_row_group")
    return write_data_folder(folder, raw_claims=claims, reissued_claims=claims[80:150])


def shrink_tasks(monkeypatch):
    monkeypatch.setattr(sizing, "_MOST_GROUPED_ROWS", MAX_ROWS)
    monkeypatch.setattr(sizing, "_AIMED_GROUPED_ROWS", 10)


@pytest.mark.parametrize("name", CLEANING_QUERIES)
def test_large_row_group_is_repartitioned_before_cleaning(
    spark, one_row_group, monkeypatch, name
):
    def stop_at_cleaning(raw, *_):
        partition_sizes = raw.groupBy(F.spark_partition_id()).count()
        raise InterruptedError(partition_sizes.agg(F.max("count")).first()[0])

    shrink_tasks(monkeypatch)
    monkeypatch.setattr(cleaning, "require_columns", stop_at_cleaning)
    with pytest.raises(InterruptedError) as exc_info:
        get_all_queries()[name](spark, one_row_group)
    [max_partition_size] = exc_info.value.args
    assert max_partition_size <= MAX_ROWS


@pytest.mark.parametrize("layer", [DataFolder.profiles, DataFolder.claims])
def test_repartitioning_preserves_rows(spark, one_row_group, monkeypatch, layer):
    data = DataFolder(spark, one_row_group)
    expected_table = layer(data).toArrow()
    shrink_tasks(monkeypatch)
    assert len(expected_table) == 3 * 39
    assert_same_table(layer(data).toArrow(), expected_table)


@pytest.mark.parametrize("name", COMPARED_QUERIES)
def test_repartitioning_preserves_query_results(
    spark, one_row_group, monkeypatch, name
):
    query = get_all_queries()[name]
    partition_counts = []
    expected_table = query(spark, one_row_group).toArrow()
    shrink_tasks(monkeypatch)
    monkeypatch.setattr(
        cleaning,
        "require_columns",
        lambda raw, *_: partition_counts.append(raw.rdd.getNumPartitions()),
    )
    assert_same_table(query(spark, one_row_group).toArrow(), expected_table)
    assert len(expected_table) > 0 and min(partition_counts) >= 8


@pytest.mark.parametrize("n_rows", [0, 3 * MAX_ROWS])
def test_scan_with_small_partitions_is_counted_but_not_repartitioned(
    spark, monkeypatch, n_rows
):
    shrink_tasks(monkeypatch)
    scan = spark.range(n_rows, numPartitions=3)
    result, row_count = sizing.partition_scan(scan)
    assert result is scan and row_count == n_rows
