"""Test merges, compaction and claim history, including out-of-order updates and crash recovery."""

from datetime import timedelta
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rxlake import schemas
from rxlake.plans import history, queries
from rxlake.plans.silver import merge_updates, write_silver
from rxlake.sources.tables import PartitionedTable
from tests.helpers import (
    START,
    claim,
    list_data_files,
    make_dataframe,
    update,
    values,
)

NEWER_UPDATES = [
    update(1, day=5, who=1, cost="5"),
    update(2, day=5, who=2, withdrawn=True),
]
OLDER_UPDATES = [update(10 + i, day=1, who=i, cost="1") for i in (1, 2, 3)]


def merge(warehouse, updates):
    merge_updates(
        warehouse, make_dataframe(warehouse.spark, updates, schemas.CLAIM_UPDATES)
    )


def read_costs(warehouse):
    """Return (NPI, cost) pairs from silver, asserting that the table and its catalog view match."""
    rows = values(warehouse.silver.read(), "npi", "total_drug_cost")
    assert rows == values(
        warehouse.spark.table(warehouse.silver.name), "npi", "total_drug_cost"
    )
    return [(int(prescriber), cost) for prescriber, cost in rows]


@pytest.fixture
def loaded(spark, warehouse):
    claims = [claim(1), claim(1, cost="101"), claim(2), claim(3), claim(4, 2024)]
    write_silver(warehouse, make_dataframe(spark, claims), [2023, 2024])
    return warehouse


def test_merge_across_all_shards_does_not_rewrite_base_files(
    spark, new_warehouse, either_size
):
    warehouse = new_warehouse(shards=4)
    write_silver(warehouse, make_dataframe(spark, map(claim, range(40))), [2023])
    files_before = list_data_files(warehouse.silver.location)
    merge(warehouse, [update(i, day=0, who=i, cost="1") for i in range(30)])
    assert read_costs(warehouse) == [(i, 1 if i < 30 else 100) for i in range(40)]
    assert list_data_files(warehouse.silver.location) == files_before
    assert len({Path(file).parent for file in warehouse.silver.pending.files()}) == 4


@pytest.mark.parametrize("compact", [False, True])
def test_late_arriving_update_does_not_overwrite_newer_version(loaded, compact):
    merge(loaded, NEWER_UPDATES)
    if compact:
        loaded.silver.compact()
    merge(loaded, OLDER_UPDATES)
    assert read_costs(loaded) == [(1, 5), (3, 1), (4, 100)]
    merge(loaded, NEWER_UPDATES)
    assert read_costs(loaded) == [(1, 5), (3, 1), (4, 100)]


def test_compaction_keeps_only_current_rows_and_one_version_per_claim(loaded):
    for updates in (OLDER_UPDATES, NEWER_UPDATES, NEWER_UPDATES):
        merge(loaded, updates)
    silver = loaded.silver
    num_files_before = len(loaded.silver.files())
    silver.compact()
    assert values(silver.base.read(), "total_drug_cost") == [1, 5, 100]
    assert values(silver.folded.read(), "update_id") == [1, 2, 13]
    assert not silver.pending.files() and len(silver.files()) == 3 < num_files_before


def test_withdrawing_last_claim_empties_year_partition(loaded):
    merge(loaded, [update(1, day=0, who=4, year=2024, withdrawn=True)])
    assert loaded.silver.read([2024]).isEmpty()
    loaded.silver.compact([2024])
    assert loaded.silver.base.read([2024]).isEmpty()


def test_reloading_year_discards_its_updates(spark, loaded):
    merge(loaded, NEWER_UPDATES)
    write_silver(loaded, make_dataframe(spark, [claim(1), claim(2)]), [2023])
    assert read_costs(loaded) == [(1, 100), (2, 100), (4, 100)]


@pytest.mark.parametrize("failing_swap", range(5))
def test_crash_during_any_overwrite_loses_no_data(
    loaded, new_warehouse, monkeypatch, failing_swap
):
    original_overwrite = PartitionedTable._overwrite
    call_counter = count()

    def delete_and_crash(table, periods, df):
        if next(call_counter) != failing_swap:
            return original_overwrite(table, periods, df)
        for period in periods:
            table._clear((period, 0))
        raise ConnectionError(
            "lost between removing the old files and moving in the new"
        )

    merge(loaded, NEWER_UPDATES)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(PartitionedTable, "_overwrite", delete_and_crash)
        loaded.silver.compact()

    reopened = new_warehouse()
    files_after_crash = list_data_files(loaded.location)
    assert read_costs(reopened) == read_costs(loaded) == [(1, 5), (3, 100), (4, 100)]
    assert list_data_files(loaded.location) == files_after_crash
    reopened.silver.compact()
    assert read_costs(reopened) == [(1, 5), (3, 100), (4, 100)]
    merge(reopened, OLDER_UPDATES)
    assert read_costs(reopened) == [(1, 5), (3, 1), (4, 100)]


def test_history_reconstructs_point_in_time_silver_snapshots(spark, warehouse):
    history.initialize_history(
        warehouse, make_dataframe(spark, [claim(1), claim(2)]), [2023]
    )
    for updates in (NEWER_UPDATES, OLDER_UPDATES, NEWER_UPDATES):
        history.record_updates(
            warehouse, make_dataframe(spark, updates, schemas.CLAIM_UPDATES)
        )
    versions = history.read_history(warehouse)
    assert versions.count() == 6
    for day, expected_costs in {
        0: [100, 100],
        1: [1, 1, 1],
        4: [1, 1, 1],
        5: [1, 5],
    }.items():
        snapshot = history.silver_as_of(versions, START + timedelta(days=day))
        assert values(snapshot, "total_drug_cost") == expected_costs
