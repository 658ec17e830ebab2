"""End-to-end tests for typical CLI workflows."""

import uuid

import pytest

from rxlake import schemas
from rxlake.catalog import get_all_queries
from rxlake.cli import main
from tests.helpers import (
    claim,
    csv_text,
    write_landing_file,
    npi,
    update,
    values,
    write_parquet,
)


@pytest.fixture
def schema():
    return f"test_{uuid.uuid4().hex}"


@pytest.fixture
def command(spark, schema, tmp_path, capsys):
    def run_cli(*args):
        main(
            [
                *map(str, args),
                "--warehouse",
                str(tmp_path / "tables"),
                "--schema",
                schema,
            ]
        )
        return capsys.readouterr().out

    return run_cli


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(get_all_queries())
    assert all(description.endswith(".") for description in descriptions.values())


def test_stages_run_individually(spark, schema, command, tmp_path):
    for year in (2021, 2022):
        rows = [claim(1), claim(2), claim(3, prscrbr_state_abrvtn="NY"), claim("bad")]
        write_landing_file(tmp_path / "landing", year, "claims.csv", csv_text(rows))
    year_args = ["--years", 2021, 2022]
    assert "stored_rows" in command(
        "bronze", tmp_path / "landing", *year_args, "--states", "CT"
    )
    assert "silver_rows" in command("silver", *year_args)
    assert "bad_npi" in command("quarantine", *year_args)
    assert "|2022|2 " in command("gold", *year_args)
    assert f"{npi(2)}|2021" in command(
        "report", "top_brand_spenders", "--feature-year", 2021
    )
    assert "baseline" in command("models", "--feature-year", 2021, "--states", "CT")
    runs_df = spark.table(f"{schema}.model_runs")
    assert set(values(runs_df, "label_year", "states")) == {(2022, "CT")}

    withdrawal = update(1, day=0, withdrawn=True, who=1, year=2021)
    write_parquet(tmp_path / "updates.parquet", [withdrawal], schemas.CLAIM_UPDATES)
    command("merge", tmp_path / "updates.parquet")
    assert values(
        spark.table(f"{schema}.gold_profiles").filter("year = 2021"), "npi"
    ) == [npi(2)]


def test_run_executes_full_pipeline(command, tmp_path):
    for year in (2023, 2024):
        (tmp_path / f"claims_{year}.csv").write_text(csv_text([claim(1), claim(2)]))
    assert "gradient_boosted_trees" in command("run", tmp_path / "claims_{year}.csv")


def test_report_fails_on_missing_warehouse_without_creating_it(command, tmp_path):
    with pytest.raises(SystemExit, match="no warehouse at"):
        command("report", "top_brand_spenders")
    assert not (tmp_path / "tables").exists()


def test_stream_processes_available_data_and_stops(spark, schema, command, tmp_path):
    write_parquet(tmp_path / "inbox" / "first.parquet", [claim(1), claim(1)])
    command("stream", "silver", tmp_path / "inbox")
    spark.catalog.refreshTable(f"{schema}.silver_claims")
    assert values(spark.table(f"{schema}.silver_claims"), "npi") == [npi(1)]


def test_chained_streams_load_landing_files_into_gold(spark, schema, command, tmp_path):
    for filename, rows in {
        "a.csv": [claim(1)],
        "b.csv": [claim(1), claim(1, cost="5")],
    }.items():
        write_landing_file(tmp_path / "landing", 2023, filename, csv_text(rows))
        command("stream", "bronze", tmp_path / "landing")
        command("stream", "gold", tmp_path / "tables" / "bronze_arrivals")
    spark.catalog.refreshTable(f"{schema}.gold_profiles")
    assert values(spark.table(f"{schema}.gold_profiles"), "year", "total_cost") == [
        (2023, 105)
    ]


def test_query_writes_full_result(spark, odd_folder, tmp_path):
    main(["query", "typed_claims", odd_folder, "--output", str(tmp_path / "typed")])
    raw_df = spark.read.parquet(f"{odd_folder}/raw_claims.parquet")
    assert spark.read.parquet(str(tmp_path / "typed")).count() == raw_df.count()


def test_query_leaves_no_temporary_schema_in_catalog(spark, odd_folder, capsys):
    initial_schema_count = spark.sql("SHOW SCHEMAS").count()
    main(["query", "rejected_claims", odd_folder])
    assert "bad_npi" in capsys.readouterr().out
    assert spark.sql("SHOW SCHEMAS").count() == initial_schema_count


def test_invalid_bronze_path_fails_and_preserves_table(
    spark, schema, command, tmp_path
):
    write_landing_file(tmp_path / "landing", 2023, "claims.csv", csv_text([claim(1)]))
    command("bronze", tmp_path / "landing")
    (tmp_path / "bare" / "file_year=2023").mkdir(parents=True)
    for invalid_dir in ("landnig", "bare"):
        with pytest.raises(SystemExit, match=f"{invalid_dir} has no file"):
            command("bronze", tmp_path / invalid_dir)
    assert spark.table(f"{schema}.bronze_claims_2023").count() == 1


def test_streamed_files_are_audited_and_can_be_compacted(
    spark, schema, command, tmp_path
):
    write_landing_file(
        tmp_path / "landing",
        2023,
        "a.csv",
        csv_text([claim(1, prscrbr_state_abrvtn="NY")]),
    )
    command("stream", "files", tmp_path / "landing")
    command("compact")
    assert "duplicate_keys" in command("report", "quality_history")
    assert values(spark.table(f"{schema}.gold_profiles"), "npi") == [npi(1)]

    for args in (["report", "top_brand_spenders"], ["models"]):
        with pytest.raises(SystemExit, match="also holds claims of the state NY"):
            command(*args, "--states", "CT")


def test_yearly_rollover_runs_from_bronze(command, tmp_path):
    for year in (2023, 2024):
        write_landing_file(
            tmp_path / "landing", year, "claims.csv", csv_text([claim(1), claim(2)])
        )
    command("bronze", tmp_path / "landing")
    assert "|2025 " in command("rollover", 2024)
