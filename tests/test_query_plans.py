"""Test physical plan properties that cannot be verified from query results alone."""

import re

import pytest

from rxlake.claims.cleaning import clean_claims, reject_claims
from rxlake.claims.profiles import build_profiles
from rxlake.layers import DataFolder
from rxlake.reports.prescribers import top_spenders
from tests.helpers import claim, configured, make_dataframe

# The JVM skips JIT compilation for methods above this bytecode size, so they run several times slower.
COMPILED_METHOD_LIMIT = 8000


@pytest.fixture
def data(spark, odd_folder):
    return DataFolder(spark, odd_folder)


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield explain


def test_year_filter_is_pushed_down_through_cleaning(data, plan_of):
    plan = plan_of(data.profiles().filter("year = 2023"))
    assert "EqualTo(file_year,2023)" in plan
    assert "ge65_tot_clms" not in plan


def test_cleaning_parses_each_number_once_and_shuffles_once(data, plan_of):
    plan = plan_of(data.claims())
    assert len(re.findall(r"try_cast\(tot_drug_cst", plan)) == 1
    assert len(re.findall(r"\) Exchange", plan)) == 1


@pytest.mark.parametrize("job", [clean_claims, reject_claims])
def test_cleaning_codegen_stays_within_jit_limit(data, plan_of, job):
    code = plan_of(job(data.raw()), "codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code)))
        < COMPILED_METHOD_LIMIT
    )


def test_profiles_avoid_python_udfs_joins_and_object_hash_aggregates(data, plan_of):
    assert not re.search("Python|Join|ObjectHashAggregate", plan_of(data.profiles()))


@pytest.mark.parametrize(
    "measures, shuffles", [(["brand_cost", "cost_per_claim"], 2), ([], 3)]
)
def test_profiles_add_at_most_two_shuffles_after_cleaning(
    data, plan_of, measures, shuffles
):
    assert (
        len(re.findall(r"\) Exchange", plan_of(data.profiles(*measures)))) == shuffles
    )


def test_top_spenders_applies_window_group_limit_before_shuffle(data, plan_of):
    plan = plan_of(top_spenders(data.profiles()), "simple")
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_gold_prunes_silver_partitions_and_columns(spark, warehouse, plan_of):
    warehouse.silver.replace([2023], clean_claims(make_dataframe(spark, [claim()])))
    plan = plan_of(build_profiles(warehouse.silver.read([2023])))
    assert re.search(r"PartitionFilters: .*year#\d+ = 2023", plan)
    assert "last_org_name" not in plan
