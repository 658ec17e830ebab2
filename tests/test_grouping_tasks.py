"""Test that aggregations get more tasks when shuffle partitions are too few. Claims are synthetic."""

import pytest
from pyspark.sql import functions as F

from rxlake.catalog import get_all_queries
from rxlake.operators import sizing
from rxlake.plans.silver import merge_updates
from rxlake.schemas import CLAIM_UPDATES
from tests.helpers import (
    assert_same_table,
    claim,
    configured,
    expected,
    make_dataframe,
    update,
    values,
    write_data_folder,
)

SINGLE_PARTITION_CONF = {
    "spark.sql.shuffle.partitions": "1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# Task count for each resized aggregation in a query, in execution order.
EXPECTED_TASKS_BY_QUERY = {
    "reissue_diff": [8],
    "scaled_features": [4],
    "specialty_index": [4],
    "baseline_review_list": [8],
    "generic_substitution_savings": [12],
    "cleaning_reconciliation": [12],
    "quality_report": [12],
    "duplicate_claim_keys": [12],
}

# Task counts for the resized aggregations that run before a model or sketch is fitted.
EXPECTED_TASKS_BEFORE_FIT = {
    "prescriber_segments": [4],
    "approx_drug_reach": [12],
    "approx_price_quantiles": [12],
    "year_rollover": [8, 16, 8],
}


@pytest.fixture(scope="module")
def three_years(tmp_path_factory):
    """Write a data folder with 40 rows per year, including one duplicate."""
    prescriber_ids = [*range(39), 0]
    claims = [
        claim(i, year, cost=str(i))
        for year in (2022, 2023, 2024)
        for i in prescriber_ids
    ]
    return write_data_folder(
        tmp_path_factory.mktemp("three_years"),
        raw_claims=claims,
        reissued_claims=[claim(i + 1, cost="7") for i in prescriber_ids],
        claim_updates=[update(i, day=0, who=i, withdrawn=i == 2) for i in range(5)],
    )


@pytest.fixture(autouse=True)
def ten_rows_a_task(spark, monkeypatch):
    monkeypatch.setattr(sizing, "_MOST_GROUPED_ROWS", 30)
    monkeypatch.setattr(sizing, "_AIMED_GROUPED_ROWS", 10)
    with configured(spark, SINGLE_PARTITION_CONF):
        yield


def capture_task_counts(monkeypatch, stop_at=None):
    """Return a list that records the task count of each resized aggregation."""
    original_spool, task_counts = sizing.spool, []

    def spool_spy(df):
        task_counts.append(df.rdd.getNumPartitions())
        if len(task_counts) == stop_at:
            raise InterruptedError
        return original_spool(df)

    monkeypatch.setattr(sizing, "spool", spool_spy)
    return task_counts


def test_resizes_aggregation_only_when_needed_and_preserves_session_conf(
    spark, monkeypatch
):
    task_counts = capture_task_counts(monkeypatch)
    original_conf = spark.conf.getAll
    grouped = (
        spark.range(31).groupBy(F.nullifzero(F.col("id") % 20).alias("key")).count()
    )
    assert sizing.bound_partition_size(grouped, 30) is grouped
    resized = sizing.bound_partition_size(grouped, 31)
    assert task_counts == [4]
    assert resized.sparkSession is spark and spark.conf.getAll == original_conf
    assert_same_table(resized.toArrow(), grouped.toArrow())


def test_large_update_batch_increases_task_count(spark, warehouse, monkeypatch):
    task_counts = capture_task_counts(monkeypatch)
    updates = [update(n, day=n, who=n % 20, cost=str(n)) for n in range(40)]
    merge_updates(warehouse, make_dataframe(spark, updates, CLAIM_UPDATES))
    assert task_counts == [4]
    assert values(warehouse.silver.read(), "total_drug_cost") == list(range(20, 40))


@pytest.mark.parametrize("name", EXPECTED_TASKS_BY_QUERY)
def test_task_count_scales_with_input_and_preserves_results(
    spark, three_years, monkeypatch, name
):
    task_counts = capture_task_counts(monkeypatch)
    result = get_all_queries()[name](spark, three_years).toArrow()
    assert task_counts == EXPECTED_TASKS_BY_QUERY[name]
    assert_same_table(result, expected(three_years, name))


@pytest.mark.parametrize("name", EXPECTED_TASKS_BEFORE_FIT)
def test_task_count_scales_with_input_before_fitting(
    spark, three_years, monkeypatch, name
):
    task_counts = capture_task_counts(
        monkeypatch, stop_at=len(EXPECTED_TASKS_BEFORE_FIT[name])
    )
    with pytest.raises(InterruptedError):
        get_all_queries()[name](spark, three_years)
    assert task_counts == EXPECTED_TASKS_BEFORE_FIT[name]
