"""Issues to raise with the data provider: recoverable prescriber ids and implausible values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxlake.claims.cleaning import is_valid, rejection_reasons, cast_claims
from rxlake.functions.money import sum_dollars
from rxlake.functions.numbers import ratio
from rxlake.operators.joins import lookup_join
from rxlake.schemas import SUPPRESSION_THRESHOLD
from rxlake.sources.scratch import materialize

# Columns other than the NPI that identify a prescriber within a year.
MATCH_COLUMNS = ["last_org_name", "first_name", "city", "state"]

_MAX_DAYS_PER_CLAIM = 366


def suggest_ids(raw: DataFrame) -> DataFrame:
    """Suggest NPIs for rows rejected only for an invalid NPI, matching on name and location.

    Returns one row per year, name, location and delivered NPI. ``candidates`` counts the matching
    valid NPIs; ``suggested_npi`` is set if there is exactly one and ``last_org_name`` is not null.
    """
    # A struct join key is null-safe, so rows still match when e.g. the first name is missing.
    match_key = F.struct("year", *MATCH_COLUMNS).alias("listing")
    npi_totals = materialize(
        cast_claims(raw, details=MATCH_COLUMNS)
        .withColumn("valid", is_valid())
        .filter(F.col("valid") | (rejection_reasons() == "bad_npi"))
        .groupBy(match_key, "npi", "valid")
        .agg(F.count("*").alias("rows"), sum_dollars("total_drug_cost").alias("cost"))
    )
    candidates = (
        npi_totals.filter("valid")
        .groupBy("listing")
        .agg(F.count("*").alias("candidates"), F.min("npi").alias("owner"))
    )
    is_unique_match = (F.col("candidates") == 1) & F.col(
        "listing.last_org_name"
    ).isNotNull()
    return lookup_join(
        npi_totals.filter(~F.col("valid")), candidates, ["listing"], "left"
    ).select(
        "listing.*",
        F.col("npi").alias("delivered_npi"),
        F.col("rows").alias("rejected_rows"),
        F.col("cost").alias("rejected_cost"),
        F.zeroifnull("candidates").alias("candidates"),
        F.when(is_unique_match, F.col("owner")).alias("suggested_npi"),
    )


def find_implausible_claims(claims: DataFrame) -> DataFrame:
    """Return the silver rows that fail plausibility checks, with comma-separated ``problems``."""
    problems = [
        F.when(condition, name)
        for name, condition in _implausibility_conditions().items()
    ]
    return claims.withColumn("problems", F.concat_ws(",", *problems)).filter(
        F.col("problems") != ""
    )


def _implausibility_conditions() -> dict[str, Column]:
    """Map each problem name to the condition that detects it.

    Every claim should have at least one fill, at least one day of supply, and exactly one patient.
    """
    claims = F.col("total_claims")
    patients = F.col("total_beneficiaries")
    fills = F.col("total_30day_fills")
    days = F.col("total_day_supply")
    return {
        "too_few_claims_to_publish": claims < SUPPRESSION_THRESHOLD,
        "fewer_fills_than_claims": fills < claims,
        "fewer_days_than_claims": days < claims,
        "over_a_year_per_claim": ratio(days, claims) > _MAX_DAYS_PER_CLAIM,
        "no_patients": patients < 1,
        "more_patients_than_claims": patients > claims,
    }
