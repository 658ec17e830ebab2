"""Aggregate silver claims into gold spending profiles, one per prescriber and year."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxlake.claims.cleaning import deduplicate_claims, get_valid_claims
from rxlake.functions.drugs import is_brand
from rxlake.functions.money import MICROS_PER_DOLLAR, from_micros, to_micros
from rxlake.functions.numbers import ratio
from rxlake.functions.reuse import built_once
from rxlake.operators.grouping import aggregate_high_cardinality
from rxlake.schemas import CLAIM_KEY, GOLD, PROFILE_KEY

# The non-key columns of a profile.
MEASURES = tuple(name for name in GOLD.names if name not in PROFILE_KEY)
_BRAND_SUM_COLUMNS = {"brand_claims", "brand_cost"}

# A prescriber may have several values for these columns; the profile uses the most frequent.
ATTRIBUTES = ["specialty", "state"]


def build_profiles(
    claims: DataFrame,
    measures: Sequence[str] = MEASURES,
    within: Sequence[str] = (),
    subtotals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute the requested gold ``measures``, grouped by ``npi``, ``year`` and ``within``.

    Sums and their ratios take one shuffle; specialty, state or the drug count add a second. Each
    ``subtotals`` entry adds a column with the cost of the rows matching its condition. A claim
    total that overflows 64 bits is null, as are the ratios derived from it.
    """
    group_keys = [*PROFILE_KEY, *within]
    subtotal_exprs = {
        name: F.when(condition, _cost_micros())
        for name, condition in (subtotals or {}).items()
    }
    amounts = {**_amount_expressions(), **subtotal_exprs}
    attributes = [name for name in ATTRIBUTES if name in measures]
    count_drugs = "distinct_drugs" in measures

    amounts_df = claims.withColumns(amounts)
    if attributes or count_drugs:
        sums = _aggregate_sums_and_modes(
            amounts_df, group_keys, list(amounts), attributes, count_drugs
        )
    else:
        sums = amounts_df.groupBy(group_keys).agg(
            *[F.try_sum(name).alias(name) for name in amounts]
        )
    return _with_ratios(sums, *subtotal_exprs).select(
        *group_keys, *measures, *subtotal_exprs
    )


def build_streaming_profiles(claims: DataFrame) -> DataFrame:
    """Build gold profiles with a single aggregation, suitable for stateful streaming.

    Each prescriber's streaming state holds the sums, counts per specialty and state, and the set
    of generic names.
    """
    sums = claims.groupBy(PROFILE_KEY).agg(
        *[
            F.try_sum(amount).alias(name)
            for name, amount in _amount_expressions().items()
        ],
        *[F.mode(name, deterministic=True).alias(name) for name in ATTRIBUTES],
        F.size(F.collect_set("generic_name")).cast("long").alias("distinct_drugs"),
    )
    return _with_ratios(sums).select(GOLD.names)


def _with_ratios(sums: DataFrame, *subtotal_columns: str) -> DataFrame:
    dollars = {
        name: from_micros(F.col(name))
        for name in ("total_cost", "brand_cost", *subtotal_columns)
    }
    ratios = {"cost_per_claim": ratio("total_cost", "total_claims"), **brand_shares()}
    return sums.withColumns(dollars).withColumns(ratios)


def build_profiles_from_raw(
    raw: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Clean raw claims and build profiles, shuffling less if only brand sums are requested.

    For brand sums, a non-brand row only shows that its prescriber was active. Nulling the non-key
    columns turns such rows into duplicates, which are removed before the shuffle.
    """
    claims = get_valid_claims(raw)
    if _BRAND_SUM_COLUMNS.issuperset(measures):
        non_key_columns = [name for name in claims.columns if name not in PROFILE_KEY]
        masked_columns = {
            name: F.when(F.col("is_brand"), F.col(name)) for name in non_key_columns
        }
        claims = claims.withColumn("is_brand", is_brand()).withColumns(masked_columns)
    return build_profiles(deduplicate_claims(claims), measures)


def _aggregate_sums_and_modes(
    df: DataFrame,
    group_keys: list[str],
    amounts: list[str],
    attributes: list[str],
    count_drugs: bool,
) -> DataFrame:
    """Compute the summed amounts, each attribute's mode and ``distinct_drugs`` per group.

    A single pass counts a prescriber's rows per value of each relevant column. This spreads a
    skewed prescriber over many tasks and needs only fixed-size buffers, whereas ``mode`` would
    hold and shuffle a hash map for every group.
    """
    counted_columns = [*attributes, "generic_name"] if count_drugs else attributes
    column_index = F.col("column")
    n_rows = F.col("n_rows")
    # Each column's value counts cover every row once, so sum amounts for the first column only.
    is_first_column = column_index == 0
    value_counts = aggregate_high_cardinality(
        df.select(
            *group_keys,
            *amounts,
            F.posexplode(F.array(*counted_columns)).alias("column", "value"),
        ),
        [*group_keys, "value", "column"],
        F.count("*").alias("n_rows"),
        *[
            F.try_sum(F.when(is_first_column, F.col(name))).alias(name)
            for name in amounts
        ],
    )

    agg_exprs = {name: F.try_sum(name) for name in amounts}
    for name in ("total_claims", "brand_claims"):
        agg_exprs[name] = F.when(
            F.count(name) == F.count_if(is_first_column), agg_exprs[name]
        )
    for name in attributes:
        is_candidate = (column_index == counted_columns.index(name)) & F.col(
            "value"
        ).isNotNull()
        sort_key = F.when(is_candidate, F.struct(-n_rows, "value"))
        agg_exprs[name] = F.min(sort_key)["value"]
    if count_drugs:
        # Count distinct drugs as rows minus duplicates. Most occur once and can be filtered out.
        is_drug_column = column_index == counted_columns.index("generic_name")
        n_duplicates = F.sum(F.when(is_drug_column, n_rows - 1).otherwise(0))
        agg_exprs["distinct_drugs"] = (
            F.sum(F.when(is_first_column, n_rows)) - n_duplicates
        )
        value_counts = value_counts.filter(
            is_first_column | ~is_drug_column | (n_rows > 1)
        )
    return value_counts.groupBy(group_keys).agg(
        *[expr.alias(name) for name, expr in agg_exprs.items()]
    )


@built_once
def _cost_micros() -> Column:
    return to_micros("total_drug_cost")


@built_once
def _amount_expressions() -> dict[str, Column]:
    """Return the per-row amounts summed into a profile, with costs in microdollars."""
    return {
        "total_claims": F.col("total_claims"),
        "total_cost": _cost_micros(),
        "brand_claims": F.when(is_brand(), F.col("total_claims")).otherwise(0),
        "brand_cost": F.when(is_brand(), _cost_micros()),
    }


@built_once
def brand_shares() -> dict[str, Column]:
    """Return the brand share of claims and of cost, for individual or aggregated profiles."""
    return {
        "brand_claim_share": ratio("brand_claims", "total_claims"),
        "brand_cost_share": ratio("brand_cost", "total_cost"),
    }


def sum_per_drug(claims: DataFrame) -> DataFrame:
    """Sum claims and unrounded cost per claim key, across all outlets that list the prescriber."""
    return aggregate_high_cardinality(
        claims,
        CLAIM_KEY,
        F.try_sum("total_claims").alias("total_claims"),
        (F.sum(_cost_micros()) / MICROS_PER_DOLLAR).alias("total_drug_cost"),
    )


def specialty_or_unknown() -> Column:
    """Replace a null specialty with "Unknown", grouping it with the source's own unknowns."""
    return F.coalesce("specialty", F.lit("Unknown"))


def value_at_year_offset(offset: int, value: Column | str) -> Column:
    """Return the prescriber's value at ``year + offset``, or null if that year has no profile.

    A prescriber has one profile per year, so this window is always small.
    """
    return F.max(value).over(
        Window.partitionBy("npi").orderBy("year").rangeBetween(offset, offset)
    )
