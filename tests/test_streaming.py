"""Tests for streaming ingestion, with restarts between file arrivals and replayed batches."""

import logging
from pathlib import Path

import pytest
from rxlake.claims.queries import quality_report
from rxlake.plans.silver import merge_updates
from rxlake.streaming import audited
from tests.helpers import (
    claim,
    csv_text,
    write_landing_file,
    npi,
    update,
    values,
)


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "inbox"


def test_each_run_audits_all_rows_in_affected_years(warehouse, inbox, caplog):
    write_landing_file(inbox, 2023, "a.csv", csv_text([claim(1)]))
    write_landing_file(inbox, 2024, "a.csv", csv_text([claim(None)]))
    audited.load_files(warehouse, str(inbox))
    write_landing_file(inbox, 2023, "b.csv", csv_text([claim(1), claim(2)]))
    with caplog.at_level(logging.WARNING, "rxlake"):
        for _ in range(2):
            audited.load_files(warehouse, str(inbox))

    duplicate_checks_df = warehouse.quality_log.read().filter(
        "check_name = 'duplicate_keys'"
    )
    before_cleaning_df = duplicate_checks_df.filter("stage = 'before_cleaning'")
    assert values(before_cleaning_df, "file_year", "check_value") == [
        (2023, 0),
        (2023, 1),
        (2024, 0),
    ]
    assert warehouse.quality_log.read().count() == 3 * 16
    assert "2023 before_cleaning: duplicate_keys failed" in caplog.text
    assert values(warehouse.gold.read(), "npi", "total_cost") == [
        (npi(1), 100),
        (npi(2), 100),
    ]


@pytest.mark.parametrize("text", ["", " \n"])
def test_batch_with_only_empty_file_loads_nothing(warehouse, inbox, text):
    write_landing_file(inbox, 2023, "empty.csv", text)
    audited.load_files(warehouse, str(inbox))
    assert warehouse.read_bronze().isEmpty() and warehouse.quality_log.read().isEmpty()
