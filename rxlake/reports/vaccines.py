"""Reports on how excluding vaccines from brand cost affects prescribers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxlake.claims.profiles import build_profiles, value_at_year_offset
from rxlake.functions.drugs import is_generic, is_vaccine
from rxlake.functions.money import from_micros, round_dollars, to_micros
from rxlake.functions.numbers import ratio
from rxlake.operators.joins import lookup_join, materialize_and_measure
from rxlake.operators.ordering import rank_distinct_values
from rxlake.schemas import PROFILE_KEY
from rxlake.sources.scratch import materialize


def vaccine_summary(claims: DataFrame) -> DataFrame:
    """Return each year's vaccine cost, its share of non-generic cost, and its top prescriber."""
    vaccine, branded = F.col("vaccine"), ~is_generic()
    filters = {
        "vaccines": vaccine,
        "branded": branded,
        "branded_vaccines": vaccine & branded,
    }
    cost_micros = to_micros("total_drug_cost")
    per_prescriber = (
        claims.withColumn("vaccine", is_vaccine())
        .groupBy(PROFILE_KEY)
        .agg(
            *[
                F.sum(F.when(cond, cost_micros)).alias(name)
                for name, cond in filters.items()
            ]
        )
    )
    costs = {name: from_micros(F.sum(name)) for name in filters}
    sort_key = F.struct((-from_micros(F.col("vaccines"))).alias("negated_cost"), "npi")
    top_prescriber = F.min(F.when(F.col("vaccines").isNotNull(), sort_key))
    return per_prescriber.groupBy("year").agg(
        F.count("*").alias("prescribers"),
        F.count("vaccines").alias("vaccine_prescribers"),
        costs["vaccines"].alias("vaccine_cost"),
        ratio(costs["branded_vaccines"], costs["branded"]).alias(
            "share_of_non_generic_cost"
        ),
        top_prescriber["npi"].alias("top_npi"),
        ratio(-top_prescriber["negated_cost"], costs["vaccines"]).alias("top_share"),
    )


def find_vaccine_heavy_prescribers(claims: DataFrame) -> DataFrame:
    """Return prescribers whose branded vaccine cost exceeds their brand cost.

    Each is ranked by brand cost both with and without vaccines.
    """
    branded_vaccines = {"vaccine_cost": is_vaccine() & ~is_generic()}
    profiles = build_profiles(
        claims, ["specialty", "brand_cost"], subtotals=branded_vaccines
    )
    profiles = materialize(
        profiles.select(*PROFILE_KEY, "specialty", "vaccine_cost", "brand_cost")
    )
    cost_by_basis = {
        "rank_with_vaccines": round_dollars(
            F.col("vaccine_cost") + F.col("brand_cost")
        ),
        "rank_without_vaccines": F.col("brand_cost"),
    }
    costs = profiles.withColumns(cost_by_basis).unpivot(
        "year", list(cost_by_basis), "basis", "cost"
    )
    join_key = ["year", "basis", "cost"]
    ranks = materialize_and_measure(
        rank_distinct_values(costs, ["year", "basis"], "cost").select(
            *join_key, "above"
        )
    )

    vaccine_heavy_df = profiles.filter(F.col("vaccine_cost") > F.col("brand_cost"))
    for basis, cost in cost_by_basis.items():
        keyed_df = vaccine_heavy_df.withColumns({"basis": F.lit(basis), "cost": cost})
        rank = (F.col("above") + 1).alias(basis)
        vaccine_heavy_df = lookup_join(keyed_df, ranks, join_key).select(
            *vaccine_heavy_df.columns, rank
        )
    return vaccine_heavy_df


def find_vaccine_cost_swings(claims: DataFrame, min_share: float = 0.1) -> DataFrame:
    """Return profiles whose vaccine cost changed more year over year than their non-vaccine cost.

    The absolute vaccine change must also exceed ``min_share`` of the previous year's total cost.
    """
    subtotals = {"vaccine_cost": is_vaccine(), "other_cost": ~is_vaccine()}
    profiles = build_profiles(claims, ["total_cost"], subtotals=subtotals)

    def yoy_change(column: str) -> Column:
        return F.round(F.col(column) - value_at_year_offset(-1, column), 2)

    changes = profiles.select(
        *PROFILE_KEY,
        value_at_year_offset(-1, "total_cost").alias("previous_total_cost"),
        "total_cost",
        yoy_change("vaccine_cost").alias("vaccine_change"),
        yoy_change("other_cost").alias("other_change"),
    )
    threshold = F.greatest(
        F.abs("other_change"), min_share * F.col("previous_total_cost")
    )
    return changes.filter(F.abs("vaccine_change") > threshold)
