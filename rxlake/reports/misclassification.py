"""Detect drugs whose price or prescriber mix contradicts their name-based classification."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxlake.functions.drugs import is_brand, is_generic, is_vaccine
from rxlake.functions.money import from_micros, to_micros
from rxlake.functions.numbers import ratio, sum_where
from rxlake.operators.joins import lookup_join
from rxlake.schemas import DRUG_KEY
from rxlake.sources.scratch import materialize

# Maximum brand-to-generic price ratio for a branded generic. Brands usually cost several times more.
GENERIC_LIKE_PRICE = 1.5
# If no generic exists, a brand priced below this fraction of another may be its biosimilar.
BIOSIMILAR_PRICE = 0.85
# Prior weight, in rows, for shrinking a drug's price towards the price expected from its name.
PRIOR_ROWS = 3
# Prior weight, in prescribers, for shrinking vaccine affinity towards the non-vaccine mean.
PRIOR_PRESCRIBERS = 10
# A biosimilar may carry the name of its ingredient followed by a hyphen and four letters.
_BIOSIMILAR_NAME_PATTERN = r"\A(.+)-[A-Z]{4}\z"


def _compute_drug_stats(claims: DataFrame) -> DataFrame:
    """Compute the volume, price and vaccine affinity of each drug.

    ``witnesses`` counts the drug's prescribers who also prescribe other drugs, and ``affinity``
    sums the vaccine share of their other rows. The score is therefore independent of the drug's
    own name, and a pharmacy chain counts once regardless of how many outlets it lists.
    """
    prescriber_drugs = materialize(
        claims.groupBy("npi", *DRUG_KEY)
        .agg(
            F.count("*").alias("rows"),
            F.sum(F.col("total_claims").cast("double")).alias("total_claims"),
            F.sum(to_micros("total_drug_cost")).alias("micros"),
        )
        .withColumn("vaccine_rows", F.when(is_vaccine(), F.col("rows")).otherwise(0))
    )
    prescriber_totals = prescriber_drugs.groupBy("npi").agg(
        F.sum("rows").alias("all_rows"), F.sum("vaccine_rows").alias("all_vaccine_rows")
    )
    vaccine_share = ratio(
        F.col("all_vaccine_rows") - F.col("vaccine_rows"),
        F.col("all_rows") - F.col("rows"),
    )
    return (
        lookup_join(prescriber_drugs, prescriber_totals, ["npi"])
        .groupBy(DRUG_KEY)
        .agg(
            F.sum("rows").alias("rows"),
            F.count("*").alias("prescribers"),
            F.sum("total_claims").alias("total_claims"),
            from_micros(F.sum("micros")).alias("total_cost"),
            F.count(vaccine_share).alias("witnesses"),
            F.zeroifnull(F.sum(vaccine_share)).alias("affinity"),
        )
        .withColumn("cost_per_claim", ratio("total_cost", "total_claims"))
    )


def _cost_per_claim_where(condition: Column) -> Column:
    return ratio(
        sum_where(condition, "total_cost"), sum_where(condition, "total_claims")
    )


def _smoothed_price(prior_price: Column) -> Column:
    """Shrink the drug's price towards ``prior_price``, more strongly when it has few rows."""
    weight = _price_confidence()
    return F.pow("cost_per_claim", weight) * F.pow(prior_price, 1 - weight)


def _price_confidence() -> Column:
    return F.col("rows") / (F.col("rows") + PRIOR_ROWS)


def _add_benchmark_prices(drugs: DataFrame) -> DataFrame:
    """Add the average generic, average brand and highest brand price of each drug's ingredient."""
    stem = F.regexp_extract("generic_name", _BIOSIMILAR_NAME_PATTERN, 1)
    ingredient = F.when(stem != "", stem).otherwise(F.col("generic_name"))
    with_ingredient = drugs.withColumns(
        {"suffixed": stem != "", "ingredient": ingredient}
    )
    prices = with_ingredient.groupBy("ingredient").agg(
        _cost_per_claim_where(is_generic()).alias("generic_price"),
        _cost_per_claim_where(is_brand()).alias("brand_price"),
    )
    with_prices = lookup_join(with_ingredient, prices, ["ingredient"])
    # Cap at the smoothed price so that one outlier row cannot make all other brands look cheap.
    capped_price = F.least("cost_per_claim", _smoothed_price(F.col("brand_price")))
    reference_brands = with_prices.filter(is_brand() & ~F.col("suffixed")).groupBy(
        "ingredient"
    )
    reference_prices = reference_brands.agg(F.max(capped_price).alias("original_price"))
    return lookup_join(with_prices, reference_prices, ["ingredient"], "left")


def _build_finding(suspected_class: str, evidence: str, *metrics: Column) -> Column:
    names = ("observed", "shrunk", "benchmark", "confidence")
    return F.struct(
        F.lit(suspected_class).alias("suspected_class"),
        F.lit(evidence).alias("evidence"),
        *[metric.alias(name) for name, metric in zip(names, metrics, strict=True)],
    )


def _build_price_finding(
    suspected_class: str, benchmark: Column, prior_price: Column
) -> Column:
    metrics = (
        F.col("cost_per_claim"),
        _smoothed_price(prior_price),
        benchmark,
        _price_confidence(),
    )
    return _build_finding(suspected_class, "cost_per_claim", *metrics)


def find_misclassified_drugs(claims: DataFrame) -> DataFrame:
    """Return one row per suspect drug, regardless of volume, with the first matching finding.

    - ``unflagged_vaccine``: not a vaccine by name, but its vaccine affinity approaches that of
      known vaccines.
    - ``biosimilar``: a brand priced well below another brand of the same ingredient, where no
      generic exists. If its name has a biosimilar suffix, any lower price qualifies.
    - ``branded_generic``: classified as a brand, but priced like the generic of its ingredient.
    - ``brand_priced_generic``: generic by name, but priced above the average brand claim.

    ``shrunk`` is the observed value after shrinkage towards the name-based prior, and
    ``confidence``, from 0 to 1, is the weight given to the drug's own ``n_rows`` in that estimate.
    """
    drugs = materialize(_compute_drug_stats(claims))

    def mean_affinity_where(condition: Column) -> Column:
        return ratio(
            sum_where(condition, "affinity"), sum_where(condition, "witnesses")
        )

    affinities = mean_affinity_where(is_vaccine()), mean_affinity_where(~is_vaccine())
    baselines = drugs.agg(
        *affinities,
        _cost_per_claim_where(is_brand()),
        _cost_per_claim_where(is_generic()),
    )
    vaccine_baseline, other_baseline, avg_brand_price, avg_generic_price = (
        F.lit(x) * 1.0 for x in baselines.first()
    )

    total_weight = F.col("witnesses") + PRIOR_PRESCRIBERS
    affinity = (F.col("affinity") + PRIOR_PRESCRIBERS * other_baseline) / total_weight
    # Affinity is only informative if the vaccine baseline clearly exceeds that of other drugs.
    is_vaccine_like = (vaccine_baseline > 2 * other_baseline) & (
        affinity > (2 * vaccine_baseline + other_baseline) / 3
    )
    metrics = (
        ratio("affinity", "witnesses"),
        affinity,
        other_baseline,
        F.col("witnesses") / total_weight,
    )

    price, generic_price, brand_price, reference_price = map(
        F.col, ["cost_per_claim", "generic_price", "brand_price", "original_price"]
    )
    is_discounted = generic_price.isNull() & (
        price < BIOSIMILAR_PRICE * reference_price
    )
    is_biosimilar_like = is_brand() & (
        is_discounted | (F.col("suffixed") & (price < reference_price))
    )
    is_generic_like = is_brand() & (price <= GENERIC_LIKE_PRICE * generic_price)
    is_brand_like = is_generic() & (price > avg_brand_price)
    finding = (
        F.when(is_vaccine(), None)
        .when(
            is_vaccine_like,
            _build_finding("unflagged_vaccine", "vaccine_affinity", *metrics),
        )
        .when(
            is_biosimilar_like,
            _build_price_finding("biosimilar", reference_price, reference_price),
        )
        .when(
            is_generic_like,
            _build_price_finding("branded_generic", generic_price, avg_brand_price),
        )
        .when(
            is_brand_like,
            _build_price_finding(
                "brand_priced_generic", avg_brand_price, avg_generic_price
            ),
        )
    )
    return (
        _add_benchmark_prices(drugs)
        .withColumn("finding", finding)
        .filter(F.col("finding").isNotNull())
        .select(
            *DRUG_KEY,
            F.when(is_generic(), "generic").otherwise("brand").alias("class_by_name"),
            "finding.*",
            F.col("rows").alias("n_rows"),
            "prescribers",
            F.col("total_claims").try_cast("long").alias("total_claims"),
            "total_cost",
        )
    )
