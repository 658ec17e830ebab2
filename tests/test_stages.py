"""Tests for individual stages and the full load pipeline, using tables in a temporary directory."""

from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest
from rxlake.catalog import get_all_queries
from rxlake.plans import load
from rxlake.plans.load import LoadPipeline, run_all
from rxlake.plans.silver import load_silver, merge_updates, quarantine_rejects
from rxlake.settings import NATIONAL, REGIONAL
from rxlake.sources.columns import MissingColumnsError
from tests.helpers import (
    claim,
    csv_text,
    list_data_files,
    make_dataframe,
    write_landing_file,
    npi,
    update,
    values,
    write_data_folder,
)


@pytest.fixture
def landing(tmp_path):
    folder = tmp_path / "landing"
    for year in NATIONAL.years:
        rows = [claim(1), claim(1), claim(2, prscrbr_state_abrvtn="NY"), claim("bad")]
        write_landing_file(folder, year, "claims.csv", csv_text(rows))
    return str(folder)


def test_schema_validation_fails_only_on_missing_required_columns(spark, tmp_path):
    folder = write_data_folder(tmp_path, raw_claims=[claim()])
    path = f"{folder}/raw_claims.parquet"
    pq.write_table(pq.read_table(path).drop_columns("ge65_tot_clms"), path)
    assert get_all_queries()["typed_claims"](spark, folder).count() == 1

    pq.write_table(pq.read_table(path).drop_columns("tot_benes"), path)
    with pytest.raises(MissingColumnsError, match="raw_claims.parquet: tot_benes"):
        get_all_queries()["silver_claims"](spark, folder)


def test_silver_rerun_preserves_rows_and_appends_to_quality_log(spark, warehouse):
    raw_df = make_dataframe(
        spark, [claim(1), claim(1), claim("bad"), claim(2, 2024, cost="n/a")]
    )
    for day in (1, 2):
        report_df = load_silver(
            warehouse, raw_df, [2023, 2024], datetime(2026, 1, day, tzinfo=UTC)
        )
        assert values(report_df, "year", "bronze_rows", "silver_rows") == [
            (2023, 3, 1),
            (2024, 1, 0),
        ]
    assert values(warehouse.silver.read(), "npi", "year") == [(npi(1), 2023)]
    check_counts_df = (
        warehouse.quality_log.read().groupBy("checked_at", "file_year").count()
    )
    assert values(check_counts_df, "count") == [16] * 4


def test_corrected_year_is_removed_from_quarantine(spark, warehouse):
    quarantine_rejects(
        warehouse, make_dataframe(spark, [claim(None), claim("x", 2024)]), [2023, 2024]
    )
    quarantine_rejects(warehouse, make_dataframe(spark, [claim(1)]), [2023])
    assert values(warehouse.quarantine.read(), "file_year", "reasons") == [
        (2024, "bad_npi")
    ]


def test_full_rerun_overwrites_layers_and_appends_to_both_logs(warehouse, landing):
    for run_count in (1, 2):
        report_df = run_all(warehouse, landing, NATIONAL)
        assert (
            values(report_df, "bronze_rows", "silver_rows", "gold_rows")
            == [(8, 4, 4)] * 3
        )
        assert warehouse.quality_log.read().count() == 32 * run_count
        assert values(warehouse.model_runs.read(), "run_id") == list(
            range(1, 3 * run_count + 1)
        )


@pytest.mark.parametrize("step", ["load_silver", "load_gold"])
def test_load_resumes_after_crash_between_write_and_checkpoint(
    new_warehouse, landing, monkeypatch, step
):
    original_step = getattr(load, step)

    def write_and_crash(*args):
        original_step(*args)
        raise ConnectionError("lost before the step was noted")

    crashed_warehouse = new_warehouse()
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(load, step, write_and_crash)
        LoadPipeline(crashed_warehouse, landing, NATIONAL).run()
    bronze_files = list_data_files(crashed_warehouse.bronze(2023).location)

    reopened_warehouse = new_warehouse()
    LoadPipeline(reopened_warehouse, landing, NATIONAL, resume=True).run()

    assert values(reopened_warehouse.gold.read(), "total_claims") == [20] * 4
    assert set(values(reopened_warehouse.quality_log.read(), "file_year")) == {
        2023,
        2024,
    }
    assert list_data_files(reopened_warehouse.bronze(2023).location) == bronze_files


def test_missing_landing_folder_raises_and_preserves_existing_data(warehouse, landing):
    LoadPipeline(warehouse, landing, NATIONAL).run()
    with pytest.raises(FileNotFoundError, match="nothing to load for 2023"):
        LoadPipeline(warehouse, f"{landing}-mistyped", NATIONAL).run()
    assert (warehouse.read_bronze().count(), warehouse.gold.read().count()) == (8, 4)


def test_reading_missing_year_raises_with_table_name(warehouse):
    with pytest.raises(FileNotFoundError, match="bronze_claims_2019"):
        warehouse.read_bronze([2019])


def test_resume_ignores_checkpoint_when_settings_change(warehouse, landing):
    LoadPipeline(warehouse, landing, NATIONAL).run(stop_after=("bronze", 2023))
    assert LoadPipeline(warehouse, landing, NATIONAL, resume=True).pending(
        "bronze"
    ) == [2024]
    assert LoadPipeline(warehouse, landing, REGIONAL, resume=True).pending(
        "bronze"
    ) == [2023, 2024]


def test_bronze_preview_returns_ten_raw_rows_from_feature_year(spark, odd_folder):
    raw_rows = pq.read_table(f"{odd_folder}/raw_claims.parquet").to_pylist()
    preview_rows = (
        get_all_queries()["bronze_preview"](spark, odd_folder).toArrow().to_pylist()
    )
    assert len(preview_rows) == 10
    assert all(row["file_year"] == 2023 and row in raw_rows for row in preview_rows)
