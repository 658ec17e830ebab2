"""Drug-level spending and savings opportunities for each prescriber.

``totals`` is the materialized output of ``sum_per_drug``: one row per prescriber, drug and year.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxlake.claims.labels import compute_exact_cutoffs, exceeds_cutoff, with_cutoff
from rxlake.claims.profiles import build_profiles
from rxlake.functions.drugs import is_brand, is_generic
from rxlake.functions.money import from_micros, round_dollars, to_micros
from rxlake.functions.numbers import ratio
from rxlake.operators.joins import lookup_join
from rxlake.operators.ordering import MEDIAN, is_quantile_value, rank_distinct_values
from rxlake.operators.sizing import estimate_num_partitions
from rxlake.schemas import DRUG_KEY, PROFILE_KEY
from rxlake.sources.scratch import materialize

INGREDIENT_KEY = ["year", "generic_name"]


def substitution_savings(claims: DataFrame) -> DataFrame:
    """Compute each prescriber's brand cost in excess of that year's equivalent generic price.

    ``claims`` is scanned twice, so it should be materialized.
    """
    prices = (
        claims.filter(is_generic())
        .groupBy(INGREDIENT_KEY)
        .agg(
            (F.sum("total_drug_cost") / F.try_sum("total_claims")).alias(
                "generic_price"
            )
        )
    )
    excess_cost = F.col("total_drug_cost") - F.col("total_claims") * F.col(
        "generic_price"
    )
    return (
        lookup_join(claims.filter(is_brand()), prices, INGREDIENT_KEY)
        .groupBy(PROFILE_KEY)
        .agg(
            F.count_distinct("generic_name").alias("substitutable_drugs"),
            F.try_sum("total_claims").alias("substitutable_claims"),
            F.sum("total_drug_cost").alias("substitutable_cost"),
            F.sum(F.greatest(excess_cost, F.lit(0.0))).alias("saving"),
        )
    )


def outreach_topics(totals: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each top spender's ``top_n`` brand drugs by cost, flagging generic availability."""
    spend = materialize(build_profiles(totals, ["brand_cost"]))
    top_spenders = with_cutoff(spend, compute_exact_cutoffs(spend)).filter(
        exceeds_cutoff()
    )
    # Filtering on the rank lets Spark keep only the top N drugs per prescriber before the shuffle.
    cost_window = Window.partitionBy(PROFILE_KEY).orderBy(
        F.desc("drug_cost"), *DRUG_KEY
    )
    top_drugs = (
        totals.filter(is_brand())
        .withColumn("drug_cost", round_dollars("total_drug_cost"))
        .withColumn("drug_rank", F.row_number().over(cost_window))
        .filter(F.col("drug_rank") <= top_n)
    )
    generics = (
        totals.filter(is_generic())
        .select(*INGREDIENT_KEY, F.lit(True).alias("used"))
        .distinct()
    )
    topics = lookup_join(
        top_drugs.join(top_spenders, PROFILE_KEY), generics, INGREDIENT_KEY, "left"
    )
    return topics.select(
        *PROFILE_KEY,
        "drug_rank",
        *DRUG_KEY,
        F.col("total_claims").alias("drug_claims"),
        "drug_cost",
        ratio("drug_cost", "brand_cost").alias("share_of_brand_cost"),
        F.col("used").isNotNull().alias("generic_available"),
    )


def cost_outliers(
    totals: DataFrame, factor: float = 3.0, min_peers: int = 5
) -> DataFrame:
    """Find prescribers whose cost per claim for a drug exceeds ``factor`` times the exact median."""
    group_keys = ["year", *DRUG_KEY]
    unit_costs = totals.select(
        *group_keys,
        "npi",
        "total_claims",
        round_dollars("total_drug_cost").alias("total_cost"),
    ).withColumn("cost_per_claim", ratio("total_cost", "total_claims"))
    median = F.col("median_cost_per_claim")
    medians = (
        rank_distinct_values(unit_costs, group_keys, "cost_per_claim")
        .filter(is_quantile_value(MEDIAN))
        .select(*group_keys, "group_size", "cost_per_claim")
        .toDF(*group_keys, "peers", "median_cost_per_claim")
        .filter((F.col("peers") >= min_peers) & (median > 0))
    )
    return (
        lookup_join(unit_costs, medians, group_keys)
        .filter(F.col("cost_per_claim") > factor * median)
        .withColumn("excess_cost", F.col("total_cost") - F.col("total_claims") * median)
    )


def cost_bridge(claims: DataFrame, old_year: int, new_year: int) -> DataFrame:
    """Break down each prescriber's change in brand cost by started, dropped and continued drugs."""
    cost_micros = to_micros("total_drug_cost")
    drug_costs = (
        claims.filter(F.col("year").isin(old_year, new_year) & is_brand())
        .groupBy("npi", *DRUG_KEY)
        .agg(
            F.sum(F.when(F.col("year") == old_year, cost_micros)).alias("old"),
            F.sum(F.when(F.col("year") == new_year, cost_micros)).alias("new"),
        )
    )
    old_cost, new_cost = F.col("old"), F.col("new")
    amounts = {
        "old_cost": old_cost,
        "started_cost": F.when(old_cost.isNull(), new_cost),
        "dropped_cost": F.when(new_cost.isNull(), old_cost),
        "continued_change": new_cost - old_cost,
        "new_cost": new_cost,
    }
    return drug_costs.groupBy("npi").agg(
        F.count_if(old_cost.isNull()).alias("started_drugs"),
        F.count_if(new_cost.isNull()).alias("dropped_drugs"),
        F.count(new_cost - old_cost).alias("continued_drugs"),
        *[from_micros(F.sum(amount)).alias(name) for name, amount in amounts.items()],
    )


def cost_index(claims: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute each prescriber's ratio of actual to expected cost from one year of claims.

    Fits cost = claims * drug price * prescriber index by alternating price and index updates.
    Claims are pre-aggregated by prescriber and drug, which limits each prescriber to one row per
    drug. The result is cached partitioned by prescriber, so an iteration only shuffles per-drug sums.
    """
    drug_totals = materialize(
        claims.groupBy("npi", *DRUG_KEY).agg(
            F.try_sum("total_claims").alias("claims"),
            F.sum("total_drug_cost").alias("cost"),
        )
    )
    cached_totals = (
        drug_totals.repartition(estimate_num_partitions(drug_totals), "npi")
        .sortWithinPartitions("npi")
        .persist()
    )
    price = F.zeroifnull(
        ratio(F.sum("cost"), F.sum(F.col("claims") * F.col("cost_index")))
    )
    index = F.coalesce(ratio("total_cost", "expected_cost"), F.lit(1.0))
    sums = {
        "total_cost": F.sum("cost"),
        "expected_cost": F.sum(F.col("claims") * F.col("price")),
    }
    prescriber_sums = {
        name: total.over(Window.partitionBy("npi")) for name, total in sums.items()
    }
    try:
        with_index = cached_totals.withColumn("cost_index", F.lit(1.0))
        for _ in range(iterations):
            with_prices = lookup_join(
                cached_totals,
                with_index.groupBy(DRUG_KEY).agg(price.alias("price")),
                DRUG_KEY,
            )
            with_index = with_prices.withColumns(prescriber_sums).withColumn(
                "cost_index", index
            )
        prescribers = with_prices.groupBy("npi").agg(
            *[v.alias(name) for name, v in sums.items()]
        )
        return materialize(prescribers.withColumn("cost_index", index))
    finally:
        cached_totals.unpersist()
