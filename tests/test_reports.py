"""Test reports and audits on small sets of synthetic claims against hand-calculated results."""

import math

import pytest
from pyspark.sql import functions as F

from rxlake.audits import repairs
from rxlake.claims.cleaning import clean_claims
from rxlake.claims.profiles import build_profiles, sum_per_drug
from rxlake.models.baseline import compute_share_sensitivity
from rxlake.models.features import summarise_split
from rxlake.reports import drugs, peers, prescribers, prescribing, spending, vaccines
from rxlake.settings import NATIONAL
from rxlake.sources.literals import create_local_dataframe
from tests.helpers import claim, make_dataframe, npi, values

SPEND_SCHEMA = "npi string, year int, specialty string, brand_cost double"
GENERIC_DRUG = {"brand": "Genol", "generic": "Genol"}
OTHER_DRUG = {"brand": "Costlix", "generic": "Raromab"}
VACCINE_DRUG = {"brand": "Shotix", "generic": "Flu Vac"}


@pytest.fixture
def silver(spark):
    return lambda *claims: clean_claims(make_dataframe(spark, claims))


@pytest.fixture
def spend(spark):
    """Return a profile factory taking yearly brand costs by prescriber; None omits a profile."""

    def make_profiles(costs_by_year):
        rows = [
            (npi(i), year, "Heart Care", float(cost))
            for year, costs in costs_by_year.items()
            for i, cost in enumerate(costs)
            if cost is not None
        ]
        return create_local_dataframe(spark, rows, SPEND_SCHEMA)

    return make_profiles


def test_vaccine_share_is_relative_to_non_generic_cost(silver):
    vaccine_claims = [
        claim(1, cost="300", **VACCINE_DRUG),
        claim(2, cost="100", **VACCINE_DRUG),
    ]
    summary = vaccines.vaccine_summary(
        silver(*vaccine_claims, claim(2, cost="600"), claim(3, **GENERIC_DRUG))
    )
    assert summary.collect() == [(2023, 3, 2, 400, 0.4, npi(1), 0.75)]


def test_vaccine_heavy_prescriber_ranks_lower_without_vaccines(silver):
    claims = silver(
        claim(1, cost="900", **VACCINE_DRUG), claim(1, cost="10"), claim(2), claim(3)
    )
    columns = ["npi", "rank_with_vaccines", "rank_without_vaccines"]
    assert values(vaccines.find_vaccine_heavy_prescribers(claims), *columns) == [
        (npi(1), 1, 3)
    ]


def test_vaccine_cost_swing_must_exceed_other_changes_and_ten_percent_of_cost(silver):
    before = [claim(i, 2023, cost="1000") for i in (1, 2, 3)]
    after = [
        claim(i, 2024, cost=cost) for i, cost in [(1, "950"), (2, "1000"), (3, "1500")]
    ]
    vaccine_claims = [
        claim(i, 2024, cost=c, **VACCINE_DRUG)
        for i, c in [(1, "200"), (2, "100"), (3, "200")]
    ]
    swings = vaccines.find_vaccine_cost_swings(silver(*before, *after, *vaccine_claims))
    assert swings.collect() == [(npi(1), 2024, 1000, 1150, 200, -50)]


def test_suggests_npi_only_for_unambiguous_match(spark):
    ambiguous_claims = [
        claim(prescriber, prscrbr_city="Twinton") for prescriber in (2, 3, "y")
    ]
    raw = make_dataframe(
        spark,
        [claim(1), claim("x"), claim("x"), claim("x", cost="n/a"), *ambiguous_claims],
    )
    columns = [
        "delivered_npi",
        "rejected_rows",
        "rejected_cost",
        "candidates",
        "suggested_npi",
    ]
    assert values(repairs.suggest_ids(raw), *columns) == [
        ("x", 2, 200, 1, npi(1)),
        ("y", 1, 100, 2, None),
    ]


def test_plausibility_check_lists_all_violations_and_allows_boundary_values(silver):
    boundary_claim = claim(1, claims="11", tot_30day_fills="11", tot_day_suply="4026")
    claims = silver(
        boundary_claim, claim(2, claims="10"), claim(3, tot_day_suply="7321")
    )
    assert values(repairs.find_implausible_claims(claims), "npi", "problems") == [
        (npi(2), "too_few_claims_to_publish,more_patients_than_claims"),
        (npi(3), "over_a_year_per_claim"),
    ]


def test_savings_use_generic_price_and_are_never_negative(silver):
    claims = silver(
        claim(1, cost="100"), claim(2, cost="30"), claim(3, cost="40", **GENERIC_DRUG)
    )
    savings = prescribing.substitution_savings(claims)
    assert values(savings, "npi", "saving") == [(npi(1), 60), (npi(2), 0)]


def test_cost_outliers_strictly_exceed_three_times_median(silver):
    costs = ["80", "100", "100", "300", "400"]
    totals = sum_per_drug(
        silver(*[claim(i, cost=cost) for i, cost in enumerate(costs)])
    )
    outliers = values(
        prescribing.cost_outliers(totals), "npi", "median_cost_per_claim", "excess_cost"
    )
    assert outliers == [(npi(4), 5, 300)]


def test_cost_bridge_reconciles_year_over_year_change(silver):
    old = [claim(1, 2023, cost="100"), claim(1, 2023, cost="30", **OTHER_DRUG)]
    new = [claim(1, 2024, cost="120"), claim(1, 2024, "Newix", "Novol", cost="7")]
    bridge = prescribing.cost_bridge(
        silver(*old, *new, claim(1, 2024, **VACCINE_DRUG)), 2023, 2024
    )
    assert bridge.collect() == [(npi(1), 1, 1, 1, 130, 7, 30, 20, 127)]


def test_spend_trend_decomposes_into_volume_and_price(silver):
    claims = silver(
        claim(1, 2023), claim(1, 2024, cost="200"), claim(2, 2024), claim(1, 2021)
    )
    columns = ["year", "cost_change", "volume_ratio", "price_ratio"]
    assert sorted(drugs.spend_trend(claims).select(columns).collect()) == [
        (2021, None, None, None),
        (2023, None, None, None),
        (2024, 200, 2, 1.5),
    ]


def test_concentration_of_four_prescribers(spend):
    """The six pairwise differences sum to 180, so the Gini coefficient is 180 / (4 * 100)."""
    summary = spending.concentration(spend({2023: [0, 20, 20, 60]}))
    assert summary.collect() == [(2023, 4, 100, 0.6, 0.6, 1, 0.45)]


def test_rank_correlation_averages_tied_ranks(spend, either_size):
    """The ranks are (1.5, 1.5, 3) in 2023 and (1, 2, 3) in 2024."""
    [row] = spending.compute_cost_correlations(
        spend({2023: [0, 0, 9, 5], 2024: [1, 2, 3, None]})
    ).collect()
    assert (row.prescribers, row.rank_correlation) == (
        3,
        pytest.approx(math.sqrt(3) / 2),
    )


def test_cost_correlations_avoid_join_skew_on_zero_cost(
    spend, like_large_data, monkeypatch
):
    original_join = spending.lookup_join
    max_partition_shares = []

    def join_spy(*args):
        joined = original_join(*args)
        zero_cost = joined.withColumn("task", F.spark_partition_id()).filter("cost = 0")
        max_partition_shares.append(
            max(values(zero_cost.groupBy("task").count(), "count")) / 1000
        )
        return joined

    monkeypatch.setattr(spending, "lookup_join", join_spy)
    spending.compute_cost_correlations(
        spend(dict.fromkeys([2023, 2024], [0] * 1000 + list(range(1, 2001))))
    )
    assert len(max_partition_shares) == 2 and max(max_partition_shares) < 0.6


def test_top_entrants_are_classified_by_history(spend):
    zero_costs = [0] * 30
    costs_by_year = {2022: [9, 0, None], 2023: [0, 0, None], 2024: [9, 9, 9]}
    entrants = prescribers.top_entrants(
        spend({y: costs + zero_costs for y, costs in costs_by_year.items()})
    )
    assert values(entrants, "npi", "entry_type") == [
        (npi(0), "returning"),
        (npi(1), "riser"),
        (npi(2), "newcomer"),
    ]


def test_baseline_is_evaluated_at_each_top_percent(spend):
    """The top two of ten spenders swap ranks, which changes the top 10% but not the top 20%."""
    profiles = spend({2023: range(10), 2024: [*range(8), 9, 8]})
    metrics = compute_share_sensitivity(profiles, NATIONAL, (10, 20))
    assert values(metrics, "top_percent", "cutoff", "auroc", "precision_at_top") == [
        (10, 8, 8 / 9, 0),
        (20, 7, 1, 1),
    ]


def test_split_summary_reports_row_counts_and_positive_rates(spark):
    rows = [
        ("train", 1),
        ("train", 0),
        ("train", 0),
        ("train", 0),
        ("test", 1),
        ("test", 0),
    ]
    summary = summarise_split(
        create_local_dataframe(spark, rows, "split string, label int")
    )
    assert summary.collect() == [(4, 2, 0.25, 0.5)]


def test_peers_require_shared_ingredient_and_rank_by_cosine_similarity(silver):
    multi_drug_claims = [claim(1, claims="30"), claim(1, claims="40", **OTHER_DRUG)]
    claims = silver(
        *multi_drug_claims,
        claim(2, **GENERIC_DRUG),
        claim(3, **OTHER_DRUG),
        claim(4, **VACCINE_DRUG)
    )
    assert sorted(peers.find_similar_prescribers(claims).collect()) == [
        (npi(1), 1, npi(3), 0.8, 1, 1),
        (npi(1), 2, npi(2), 0.6, 1, 0),
        (npi(2), 1, npi(1), 0.6, 0, 1),
        (npi(3), 1, npi(1), 0.8, 1, 1),
    ]


@pytest.mark.parametrize("measures", [["total_claims"], ["total_claims", "state"]])
def test_count_overflow_nulls_only_affected_sum(silver, measures):
    overflow_claims = [claim(1, claims="9e18", cost=cost) for cost in ("1", "2")]
    claims = silver(
        *overflow_claims, claim(1, prscrbr_state_abrvtn="RI"), claim(2, **OTHER_DRUG)
    )
    assert values(build_profiles(claims, measures), "npi", "total_claims") == [
        (npi(1), None),
        (npi(2), 20),
    ]
    for report in (drugs.classify_drugs, drugs.spend_trend, drugs.prescriber_reach):
        assert set(values(report(claims), "total_claims")) == {None, 20}
