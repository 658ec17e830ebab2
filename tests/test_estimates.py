"""Test approximations against exact results and inferences against synthetic ground truth."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxlake.claims.cleaning import clean_claims
from rxlake.layers import DataFolder
from rxlake.reports.misclassification import find_misclassified_drugs
from rxlake.reports.peers import find_similar_prescribers
from rxlake.reports.suppression import estimate_suppressed
from tests.helpers import claim, expected, make_dataframe, values


@pytest.fixture(scope="module", params=["odd_folder", "population_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def stated(folder):
    return lambda name: expected(folder, name).to_pandas()


def rank_error(population, value, percentile):
    """Return the minimum distance between any rank of the value and the exact percentile's rank."""
    ranks = np.flatnonzero(np.sort(population) == value) + 1
    return np.abs(ranks - math.ceil(len(population) * percentile / 100)).min()


def test_estimates_suppressed_claims_from_published_rows(spark):
    rng = random.Random(4)
    rows = [
        (
            prescriber_id,
            drug,
            max(1, round(rng.lognormvariate(2.4 + prescriber_id % 2, 0.9))),
        )
        for prescriber_id in range(600)
        for drug in range(30)
    ]
    published_rows = [
        claim(prescriber_id, generic=f"G{drug}", claims=str(count), cost=str(8 * count))
        for prescriber_id, drug, count in rows
        if count >= 11
    ]
    edge_case_rows = [claim("bad"), published_rows[0], claim(1, 2020)]
    estimates = estimate_suppressed(
        clean_claims(make_dataframe(spark, published_rows + edge_case_rows))
    ).toPandas()

    [single_row_estimate] = estimates.query("year == 2020").hidden_claims
    assert 0 < single_row_estimate < 100
    estimates_2023 = estimates.query("year == 2023")
    true_totals = [
        sum(n for prescriber_id, _, n in rows if n < 11 and prescriber_id % 2 == cohort)
        for cohort in (0, 1)
    ]
    estimated_totals = estimates_2023.hidden_claims.groupby(
        estimates_2023.npi.astype(int) % 2
    ).sum()
    assert estimated_totals.sum() == pytest.approx(sum(true_totals), rel=0.2)
    assert list(estimated_totals / estimated_totals.sum()) == pytest.approx(
        np.divide(true_totals, sum(true_totals)), abs=0.1
    )
    assert estimates_2023.hidden_cost.sum() == pytest.approx(
        8 * estimated_totals.sum(), rel=1e-3
    )


def test_estimates_held_out_claims_from_remaining_rows(spark, given_folder):
    observed_df = DataFolder(spark, given_folder).claims().where("total_claims > 20")
    estimates = (
        estimate_suppressed(observed_df, range(11, 21))
        .toPandas()
        .set_index(["npi", "year"])
    )

    claims = expected(given_folder, "silver_claims").to_pandas()
    held_out = (
        claims[claims.total_claims.between(11, 20)]
        .groupby(["npi", "year"])
        .total_claims
    )
    true_totals = held_out.sum().reindex(estimates.index, fill_value=0)
    assert estimates.hidden_claims.sum() == pytest.approx(true_totals.sum(), rel=0.25)
    assert estimates.hidden_claims.corr(true_totals) > 0.7


def test_detects_injected_misclassifications_without_false_positives(
    spark, either_size
):
    drug_prices = {
        ("Genol", "Genol"): 5,
        ("Brandol", "Genol"): 200,
        ("Cheapol", "Genol"): 6,
        ("Origix", "Raromab"): 900,
        ("Similix", "Raromab-abcd"): 600,
        ("Firstix", "Alonumab"): 1000,
        ("Secondix", "Alonumab"): 950,
        ("Thirdix", "Alonumab"): 700,
        ("Dearinib", "Dearinib"): 3000,
    }
    vaccine_prices = {
        ("Shotix", "Flu Vac"): 70,
        ("Boostal", "Tet Toxoid"): 60,
        ("Hidix", "Quietal"): 250,
    }
    rows = [
        claim(
            prescriber_id,
            2023,
            *drug,
            claims="20",
            cost=str(20 * price + prescriber_id % 5),
        )
        for prescriber_id in range(200)
        for drug, price in (
            vaccine_prices if prescriber_id < 40 else drug_prices
        ).items()
    ]
    rows += [
        claim(50, 2023, "Onceol", "Genol", cost="1"),
        claim(51, cost="n/a"),
        rows[0],
    ]
    flagged_df = find_misclassified_drugs(clean_claims(make_dataframe(spark, rows)))
    assert dict(values(flagged_df, "brand_name", "suspected_class")) == {
        "CHEAPOL": "branded_generic",
        "ONCEOL": "branded_generic",
        "SIMILIX": "biosimilar",
        "THIRDIX": "biosimilar",
        "DEARINIB": "brand_priced_generic",
        "HIDIX": "unflagged_vaccine",
    }
    support = {
        row.brand_name: (row.n_rows, row.confidence) for row in flagged_df.collect()
    }
    assert (support["ONCEOL"], support["CHEAPOL"]) == ((1, 0.25), (160, 160 / 163))


def test_detects_biosimilars_in_provided_data(spark, given_folder):
    flagged_df = find_misclassified_drugs(DataFolder(spark, given_folder).claims())
    assert "biosimilar" in values(flagged_df, "suspected_class")


def test_dominant_pharmacy_chain_does_not_cause_vaccine_false_positive(spark):
    vaccines = [("Shotix", "Flu Vac"), ("Boostal", "Tet Toxoid")]
    generic_drug = ("Plainex", "Plainex")
    rows = [
        claim(prescriber_id, 2023, *drug)
        for prescriber_id in range(400)
        for drug in (
            vaccines
            if prescriber_id < 20
            else [generic_drug, *((f"G{n}", f"G{n}") for n in range(20))]
        )
    ]
    chain_df = make_dataframe(
        spark, [claim(999, 2023, *drug) for drug in [*vaccines, generic_drug]]
    )
    outlets_df = chain_df.withColumn(
        "outlet", F.explode(F.sequence(F.lit(1), F.lit(3000)))
    )
    outlet_claims_df = outlets_df.withColumn(
        "prscrbr_city", F.col("outlet").cast("string")
    ).drop("outlet")
    assert find_misclassified_drugs(
        clean_claims(make_dataframe(spark, rows).unionByName(outlet_claims_df))
    ).isEmpty()


@pytest.mark.parametrize(
    "data, block_rows", [("odd_folder", 512), ("given_folder", 48)]
)
def test_peer_similarity_is_close_to_exact_nearest_neighbors(
    spark, request, data, block_rows
):
    folder = request.getfixturevalue(data)
    claims = expected(folder, "silver_claims").to_pandas().query("year == 2024")
    vectors = claims.pivot_table(
        "total_claims", "npi", "generic_name", "sum", 0
    ).astype(float)
    vectors = vectors.div(np.linalg.norm(vectors, axis=1), axis=0)
    similarity_matrix = (vectors @ vectors.T).mask(np.eye(len(vectors), dtype=bool), 0)

    claims_df = DataFolder(spark, folder).stored_claims("*", years=[2024])
    peers = (
        find_similar_prescribers(claims_df, block_rows=block_rows)
        .toPandas()
        .sort_values("peer_rank")
    )
    exact_similarities = [
        similarity_matrix.at[pair] for pair in zip(peers.npi, peers.peer_npi)
    ]
    assert list(peers.similarity) == pytest.approx(exact_similarities)
    similarities_by_npi = peers.groupby("npi").similarity
    assert similarities_by_npi.is_monotonic_decreasing.all()
    expected_counts = (similarity_matrix > 0).sum().clip(upper=5)
    assert (
        similarities_by_npi.size().to_dict()
        == expected_counts[expected_counts > 0].to_dict()
    )
    similarity_ratio = similarities_by_npi.sum() / similarity_matrix.apply(
        lambda column: column.nlargest(5).sum()
    )
    assert (
        similarity_ratio.mean() > 0.95
        and (similarity_ratio.dropna() > 0.8).mean() > 0.95
    )
