"""Drug-level reports: classification, trends and families of related names."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxlake.functions.drugs import is_brand, is_generic, is_vaccine
from rxlake.functions.money import from_micros, sum_dollars, to_micros
from rxlake.functions.numbers import ratio, try_sum_counts
from rxlake.operators.components import connected_components
from rxlake.operators.joins import lookup_join
from rxlake.schemas import DRUG_KEY
from rxlake.sources.scratch import materialize

# A HyperLogLog (HLL) sketch with 2^14 registers has a standard error below 1%.
_REACH_SKETCH_BITS = 14
_PRICE_SKETCH_ACCURACY = 2000


def classify_drugs(claims: DataFrame) -> DataFrame:
    """Return each drug's class and volume. Name-based rules run once per drug, not per claim."""
    aggregates = {
        "silver_rows": F.count("*"),
        "total_claims": F.try_sum("total_claims"),
        "total_cost": sum_dollars("total_drug_cost"),
    }
    drugs_df = claims.groupBy(DRUG_KEY).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return drugs_df.select(
        *DRUG_KEY,
        is_generic().alias("is_generic"),
        is_vaccine().alias("is_vaccine"),
        is_brand().alias("is_brand"),
        *aggregates,
    )


def spend_trend(claims: DataFrame) -> DataFrame:
    """Return yearly cost and prescribers per drug, splitting cost changes into volume and price."""
    prior_year_window = (
        Window.partitionBy(DRUG_KEY).orderBy("year").rangeBetween(-1, -1)
    )

    def get_prior_year_value(column: str) -> Column:
        return F.max(column).over(prior_year_window)

    yoy_changes = {
        "cost_change": F.round(
            F.col("total_cost") - get_prior_year_value("total_cost"), 2
        ),
        "volume_ratio": ratio("total_claims", get_prior_year_value("total_claims")),
        "price_ratio": ratio("cost_per_claim", get_prior_year_value("cost_per_claim")),
    }
    return (
        claims.groupBy("year", *DRUG_KEY)
        .agg(
            F.count_distinct("npi").alias("prescribers"),
            F.try_sum("total_claims").alias("total_claims"),
            sum_dollars("total_drug_cost").alias("total_cost"),
        )
        .withColumn("cost_per_claim", ratio("total_cost", "total_claims"))
        .withColumns(yoy_changes)
    )


def price_quantiles(claims: DataFrame) -> DataFrame:
    """Return exact min/max and approximate percentiles of cost per claim by ingredient and year."""
    price = F.col("total_drug_cost") / F.col("total_claims")
    percents = [50, 90, 99]
    quantiles = F.percentile_approx(
        price, [p / 100 for p in percents], _PRICE_SKETCH_ACCURACY
    )
    return claims.groupBy("year", "generic_name", is_generic().alias("is_generic")).agg(
        F.count("*").alias("n_rows"),
        F.min(price).alias("min_price"),
        *[
            F.get(quantiles, index).alias(f"p{percent}")
            for index, percent in enumerate(percents)
        ],
        F.max(price).alias("max_price"),
    )


def prescriber_reach(claims: DataFrame) -> DataFrame:
    """Estimate distinct prescribers by ingredient and year, merging HLL sketches for 'all'."""
    yearly_df = claims.groupBy("generic_name", "year").agg(
        F.try_sum("total_claims").alias("total_claims"),
        F.hll_sketch_agg("npi", _REACH_SKETCH_BITS).alias("sketch"),
    )
    periods = F.array(F.col("year").cast("string"), F.lit("all"))
    return (
        yearly_df.withColumn("period", F.explode(periods))
        .groupBy("generic_name", "period")
        .agg(
            try_sum_counts("total_claims").alias("total_claims"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("prescribers"),
        )
    )


def group_drug_families(claims: DataFrame) -> DataFrame:
    """Group generic names into families using connected components over shared brand names."""
    drugs_df = materialize(
        claims.groupBy(DRUG_KEY).agg(
            F.sum(to_micros("total_drug_cost")).alias("micros")
        )
    )
    # Link each generic name to its brand's minimum generic name to avoid generating all pairs.
    anchors_df = drugs_df.groupBy("brand_name").agg(
        F.min("generic_name").alias("anchor")
    )
    edges_df = lookup_join(drugs_df, anchors_df, ["brand_name"])
    components_df = connected_components(
        edges_df.select("generic_name", "anchor").toDF("a", "b")
    )

    generic_names_df = materialize(
        edges_df.groupBy("generic_name")
        .agg(
            F.count_if(F.col("anchor") == F.col("generic_name")).alias("brands"),
            F.sum("micros").alias("micros"),
        )
        .join(
            components_df.withColumnRenamed("node", "generic_name"),
            "generic_name",
            "left",
        )
        .withColumn("component", F.coalesce("component", "generic_name"))
    )
    aggregates = {
        "family": F.min("generic_name"),
        "family_size": F.count("*"),
        "family_brands": F.sum("brands"),
        "family_cost": from_micros(F.sum("micros")),
    }
    families_df = generic_names_df.groupBy("component").agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return lookup_join(generic_names_df, families_df, ["component"]).select(
        "generic_name", *aggregates
    )
