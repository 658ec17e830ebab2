"""Unit tests for the claims business rules, using small synthetic inputs."""

import logging
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from rxlake import schemas
from rxlake.claims import cleaning, labels
from rxlake.claims.profiles import build_profiles
from rxlake.claims.quality import AFTER, BEFORE, audit_delivery, audit_load
from rxlake.claims.updates import (
    build_corrected_claims,
    get_latest_updates,
    get_valid_updates,
)
from rxlake.settings import NATIONAL, Settings
from rxlake.sources.columns import MissingColumnsError
from rxlake.sources.literals import create_local_dataframe
from tests.helpers import claim, make_dataframe, npi, update, values

SPEND_SCHEMA = "npi string, year int, brand_cost double"


def build_single_profile(spark, *claims):
    [row] = build_profiles(
        cleaning.clean_claims(make_dataframe(spark, claims))
    ).collect()
    return row


def failed_checks(audit_df, stage):
    failed_df = audit_df.filter((F.col("stage") == stage) & ~F.col("passed"))
    return dict(values(failed_df, "check_name", "check_value"))


def test_cast_matches_silver_schema_and_drops_extra_columns(spark):
    typed_df = cleaning.cast_claims(
        make_dataframe(spark, [claim()]).withColumn("surplus", F.lit(1))
    )
    assert typed_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in schemas.SILVER
    ]


def test_text_is_normalized_per_column(spark):
    raw_claim = claim(
        "  ",
        brand=" genol   hcl ",
        generic="\tstraße",
        prscrbr_state_abrvtn="ri",
        prscrbr_city="   ",
        prscrbr_type="heart  Care",
    )
    row = cleaning.cast_claims(make_dataframe(spark, [raw_claim])).first()
    assert (row.npi, row.brand_name, row.generic_name) == ("", "GENOL HCL", " STRASSE")
    assert (row.state, row.city, row.specialty) == ("RI", None, "heart Care")


def test_raw_column_names_are_case_insensitive(spark):
    raw_df = make_dataframe(spark, [claim()])
    assert (
        cleaning.clean_claims(raw_df.toDF(*map(str.upper, raw_df.columns))).count() == 1
    )


def test_error_lists_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match="prscrbr_city, tot_benes"):
        cleaning.clean_claims(
            make_dataframe(spark, [claim()]).drop("tot_benes", "prscrbr_city")
        )


def test_every_row_is_valid_or_rejected_with_all_reasons(spark):
    valid = [
        claim(1),
        claim(2, cost="0"),
        claim(f" {npi(3)} ", tot_benes="*", prscrbr_type=None),
    ]
    invalid = {
        "bad_npi": claim(npi(4) + "\n"),
        "no_brand_name": claim(brand=""),
        "bad_claims": claim(claims="0.9"),
        "bad_cost": claim(cost="-0.01"),
        "bad_npi,no_generic_name,bad_claims,bad_cost": claim(
            "123", 2023, "B", None, None, "NaN"
        ),
    }
    raw_df = make_dataframe(spark, [*valid, *invalid.values()])
    assert values(cleaning.clean_claims(raw_df), "npi") == [npi(1), npi(2), npi(3)]
    rejected = [row.asDict() for row in cleaning.reject_claims(raw_df).collect()]
    assert {row.pop("reasons"): row for row in rejected} == invalid


def test_deduplicates_only_rows_identical_after_cleaning(spark):
    duplicates = [
        claim(),
        claim(),
        claim(brand=" BRANDOL", claims="2e1", ge65_tot_clms="3"),
    ]
    signed_zeros = [
        claim(cost="0", tot_30day_fills="0"),
        claim(cost="-0", tot_30day_fills="-0.0"),
    ]
    swapped_nulls = [
        claim(prscrbr_first_name=None, prscrbr_city="X"),
        claim(prscrbr_first_name="X", prscrbr_city=None),
    ]
    raw_df = make_dataframe(
        spark, [*duplicates, *signed_zeros, *swapped_nulls, claim(year=2024)]
    )
    assert cleaning.clean_claims(raw_df).count() == 5
    assert values(cleaning.count_duplicates(raw_df), "copies") == [1, 1, 1, 2, 3]


@pytest.mark.parametrize("states, kept", [(["RI", "DE"], 1), ([], 4), (None, 4)])
def test_state_filter_matches_raw_code_exactly(spark, states, kept):
    raw_df = make_dataframe(
        spark, [claim(prscrbr_state_abrvtn=code) for code in ("RI", "ri", " RI", None)]
    )
    assert cleaning.filter_states(raw_df, states).count() == kept


def test_clean_rows_pass_all_sixteen_checks(spark):
    assert (
        values(audit_delivery(make_dataframe(spark, [claim(1), claim(2)])), "passed")
        == [True] * 16
    )


def test_failed_checks_are_reported_and_logged_without_raising(spark, caplog):
    raw_df = make_dataframe(
        spark, [claim(1), claim(1), claim(2, cost="-10"), claim(3, claims="n/a")]
    )
    with caplog.at_level(logging.INFO, "rxlake"):
        audit_df = audit_delivery(raw_df)
    expected_failures = {
        "duplicate_keys": 1,
        "negative_cost_rows": 1,
        "null_rate:total_claims": 0.25,
    }
    assert failed_checks(audit_df, BEFORE) == expected_failures
    assert failed_checks(audit_df, AFTER) == {}
    assert [record.levelname for record in caplog.records].count("WARNING") == 3
    assert "2023 before_cleaning: duplicate_keys failed" in caplog.text
    assert "2023 after_cleaning: duplicate_keys passed" in caplog.text


def test_conflicting_rows_fail_duplicate_check_after_cleaning(spark):
    raw_df = make_dataframe(spark, [claim(cost=cost) for cost in "123"])
    assert failed_checks(audit_delivery(raw_df), AFTER) == {"duplicate_keys": 1}


def test_audit_load_matches_audit_delivery(spark, odd_folder):
    raw_df = spark.read.parquet(f"{odd_folder}/raw_claims.parquet")
    audit_df = audit_load(raw_df, cleaning.clean_claims(raw_df), [2017, 2023])
    assert audit_df.collect() == audit_delivery(raw_df).collect()


def test_empty_year_passes_all_checks(spark):
    empty_df = make_dataframe(spark, [])
    audit_df = audit_load(empty_df, cleaning.clean_claims(empty_df), [2023])
    assert values(audit_df, "year", "check_value", "passed") == [(2023, 0.0, True)] * 16


def test_profile_includes_vaccines_in_totals_but_not_brand_metrics(spark):
    row = build_single_profile(
        spark,
        claim(claims="10", cost="600"),
        claim(brand="Genol", claims="20", cost="100"),
        claim(brand="Shotix", generic="Flu Vaccine", claims="10", cost="300"),
    )
    assert tuple(row) == (
        npi(1),
        2023,
        "Heart Care",
        "CT",
        40,
        1000,
        25,
        10,
        600,
        0.25,
        0.6,
        2,
    )


def test_zero_cost_profile_has_null_cost_share(spark):
    row = build_single_profile(spark, claim(brand="Genol", cost="0", prscrbr_type=None))
    assert (row.brand_claims, row.brand_cost, row.cost_per_claim) == (0, 0, 0)
    assert (row.brand_cost_share, row.specialty) == (None, None)


def test_specialty_and_state_use_mode_with_alphabetical_tiebreak(spark):
    specialty_state_pairs = [
        ("Z", "RI"),
        ("Z", "DE"),
        ("A", "RI"),
        (None, "DE"),
        (None, None),
        (None, None),
    ]
    rows = [
        claim(
            claims=str(1000 * n + 1), prscrbr_type=specialty, prscrbr_state_abrvtn=state
        )
        for n, (specialty, state) in enumerate(specialty_state_pairs)
    ]
    row = build_single_profile(spark, *rows)
    assert (row.specialty, row.state, row.distinct_drugs) == ("Z", "DE", 1)


def test_positive_label_requires_cost_strictly_above_next_year_cutoff(spark):
    label_year_rows = [(f"p{cost}", 2024, float(cost)) for cost in range(1, 11)]
    feature_year_rows = [
        ("p10", 2023, 5.0),
        ("p9", 2023, 7.0),
        ("p1", 2023, 50.0),
        ("gone", 2023, 99.0),
    ]
    spend_df = create_local_dataframe(
        spark, feature_year_rows + label_year_rows, SPEND_SCHEMA
    )
    labeled_df = labels.label_feature_year(spend_df, NATIONAL)
    assert dict(values(labeled_df, "npi", "label")) == {
        "p10": 1,
        "p9": 0,
        "p1": 0,
        "gone": 0,
    }
    quintile_labeled_df = labels.label_feature_year(
        spend_df, NATIONAL, top_share=Fraction(1, 5)
    )
    assert values(quintile_labeled_df.filter("label = 1"), "npi") == ["p10", "p9"]


def test_labels_support_multi_year_horizon(spark):
    label_year_rows = [(f"p{cost}", 2024, float(cost)) for cost in range(1, 11)]
    spend_df = create_local_dataframe(
        spark, [("p10", 2021, 0.0), *label_year_rows], SPEND_SCHEMA
    )
    assert values(
        labels.label_feature_year(spend_df, Settings(2021, 2024)), "label"
    ) == [1]
    assert values(
        labels.label_feature_year(spend_df, Settings(2021, 2022)), "label"
    ) == [0]
    assert labels.label_all_years(spend_df).isEmpty()


def test_settings_require_label_year_after_feature_year():
    with pytest.raises(ValueError, match="label_year"):
        Settings(2024, 2024)


def test_keeps_latest_valid_update_per_claim(spark):
    updates = [
        update(1, day=2, who=1, cost="1"),
        update(2, day=1, who=1, cost="2"),
        update(3, day=9, who=1, cost="unreadable"),
        update(4, day=1, who=2, cost="4"),
        update(5, day=1, who=2, cost="5"),
        update(6, day=1, who=3, cost="6"),
        update(7, day=2, who=3, withdrawn=True),
        update(8, day=1, who="bad", withdrawn=True),
    ]
    latest_df = get_latest_updates(
        get_valid_updates(make_dataframe(spark, updates * 2, schemas.CLAIM_UPDATES))
    )
    assert values(latest_df, "update_id") == [1, 5, 7]
    assert values(build_corrected_claims(latest_df), "npi", "total_drug_cost") == [
        (npi(1), 1),
        (npi(2), 5),
    ]
