"""Tests that rows per task stay bounded as tables grow. All claims are synthetic."""

import pyarrow.parquet as pq
import pytest

from rxlake.catalog import get_all_queries
from rxlake.claims import cleaning
from rxlake.sources import tables
from rxlake.sources.dataset import table_path
from tests.helpers import (
    claim,
    configured,
    list_data_files,
    make_dataframe,
    npi,
    values,
    write_parquet,
)

# Spark assumes a 4 MB open cost per file, so on one core a few files simulate a large table.
NUM_FILES = 12

CLEANING_QUERIES = [
    "reissue_diff",
    "top_brand_spenders",
    "scaled_features",
    "specialty_index",
    "prescriber_segments",
    "baseline_review_list",
    "generic_substitution_savings",
    "approx_drug_reach",
    "approx_price_quantiles",
    "year_rollover",
    "cleaning_reconciliation",
]


@pytest.fixture(autouse=True)
def like_one_core(spark):
    with configured(spark, {"spark.sql.files.minPartitionNum": "1"}):
        yield


@pytest.fixture
def many_files(tmp_path):
    for table_name in ("raw_claims", "reissued_claims"):
        for prescriber in range(NUM_FILES):
            write_parquet(
                f"{table_path(tmp_path, table_name)}/{prescriber}.parquet",
                [claim(prescriber)],
            )
    return str(tmp_path)


def write_silver_files(warehouse, num_files):
    claims_df = cleaning.get_valid_claims(
        make_dataframe(warehouse.spark, map(claim, range(120)))
    )
    warehouse.silver.replace(
        [2023],
        claims_df.repartitionById(num_files, claims_df.npi.cast("int") % num_files),
    )


def test_table_read_uses_small_splits_and_preserves_caller_session(spark, warehouse):
    write_silver_files(warehouse, NUM_FILES)
    original_conf = spark.conf.getAll
    silver_df = warehouse.silver.read()
    assert silver_df.rdd.getNumPartitions() == 3
    assert silver_df.sparkSession is spark and spark.conf.getAll == original_conf
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1MB"}):
        assert warehouse.reopened().silver.read().rdd.getNumPartitions() == NUM_FILES


@pytest.mark.parametrize("before, most", [(NUM_FILES, 40), (1, 120)])
def test_compaction_splits_large_partition_without_increasing_file_count(
    warehouse, monkeypatch, before, most
):
    monkeypatch.setattr(tables, "_ROWS_PER_FILE", 40)
    write_silver_files(warehouse, before)
    with configured(
        warehouse.spark, {"spark.sql.files.minPartitionNum": str(NUM_FILES)}
    ):
        warehouse.silver.compact()
    files = list_data_files(warehouse.silver.location)
    assert max(pq.read_metadata(file).num_rows for file in files) == most
    assert len(files) <= min(before, 4)
    assert values(warehouse.silver.read(), "npi") == [
        npi(prescriber) for prescriber in range(120)
    ]


@pytest.mark.parametrize("name", CLEANING_QUERIES)
def test_raw_claims_are_cleaned_in_small_splits(spark, many_files, monkeypatch, name):
    def stop_at_cleaning(raw_df, *_):
        raise InterruptedError(len(raw_df.inputFiles()) / raw_df.rdd.getNumPartitions())

    monkeypatch.setattr(cleaning, "require_columns", stop_at_cleaning)
    with pytest.raises(InterruptedError) as exc_info:
        get_all_queries()[name](spark, many_files)
    [files_per_task] = exc_info.value.args
    assert files_per_task == 4
