"""Data profiling and reconciliation for raw claim deliveries and their cleaned output."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from rxlake import schemas
from rxlake.claims.cleaning import (
    count_duplicates,
    is_valid,
    deduplicate_claims,
    cast_claims,
)
from rxlake.claims.profiles import ATTRIBUTES
from rxlake.functions.money import from_micros, sum_dollars, to_micros
from rxlake.functions.numbers import parse_double, parse_long, sum_where
from rxlake.functions.text import is_blank
from rxlake.operators.sizing import bound_partition_size, partition_scan
from rxlake.schemas import CLAIM_KEY, PROFILE_KEY
from rxlake.sources.scratch import materialize


def profile_raw_columns(raw: DataFrame) -> DataFrame:
    """Profile each column per year: null, blank, distinct and unparseable counts, and max length.

    Rows are pre-aggregated by value, so each distinct value is checked only once.
    """

    def has_target_type(*data_types: DataType) -> Column:
        return F.col("column_name").isin(
            [f.raw for f in schemas.CLAIM_FIELDS if f.kind in data_types]
        )

    value = F.col("value")
    is_numeric = has_target_type(schemas.LONG, schemas.DOUBLE)
    parsed = F.when(has_target_type(schemas.LONG), parse_long(value)).otherwise(
        parse_double(value)
    )
    parse_failed = is_numeric & parsed.isNull() & ~is_blank(value)
    return (
        raw.unpivot("file_year", schemas.RAW_TEXT_COLUMNS, "column_name", "value")
        .groupBy("file_year", "column_name", "value")
        .agg(F.count("*").alias("rows"))
        .groupBy("file_year", "column_name")
        .agg(
            F.sum("rows").alias("n_rows"),
            sum_where(value.isNull(), "rows").alias("null_rows"),
            sum_where(is_blank(value), "rows").alias("blank_rows"),
            F.count(value).alias("distinct_values"),
            F.max(F.length(value)).alias("max_length"),
            F.when(is_numeric, sum_where(parse_failed, "rows")).alias("unparsed_rows"),
        )
    )


def reconcile_cleaning(raw: DataFrame) -> DataFrame:
    """Break down each year's bronze row count and cost into invalid, duplicate and silver."""
    copies, valid = F.col("copies"), F.col("valid")
    weights = {
        "bronze": copies,
        "invalid": F.when(~valid, copies),
        "duplicate": F.when(valid, copies - 1),
        "silver": F.when(valid, 1),
    }
    micros = to_micros("total_drug_cost")
    row_counts = [
        F.zeroifnull(F.sum(n)).alias(f"{name}_rows") for name, n in weights.items()
    ]
    costs = [
        from_micros(F.sum(n * micros)).alias(f"{name}_cost")
        for name, n in weights.items()
    ]
    raw, n_rows = partition_scan(raw)
    return bound_partition_size(
        count_duplicates(raw).groupBy("year").agg(*row_counts, *costs), n_rows
    )


def find_duplicate_keys(raw: DataFrame) -> DataFrame:
    """Find duplicate claim keys. ``conflict`` flags differing valid rows, all kept in silver."""
    raw, n_rows = partition_scan(raw)
    duplicates = (
        count_duplicates(raw)
        .groupBy(CLAIM_KEY)
        .agg(
            F.sum("copies").alias("typed_rows"),
            F.count("*").alias("versions"),
            F.count_if("valid").alias("silver_rows"),
            sum_dollars("total_drug_cost", F.col("valid")).alias("silver_cost"),
        )
        .filter(F.col("typed_rows") > 1)
        .withColumn("conflict", F.col("silver_rows") > 1)
    )
    return bound_partition_size(duplicates, n_rows)


def diff_deliveries(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the claim keys whose cleaned rows differ between two raw deliveries.

    A single aggregation over their union deduplicates and matches identical rows, avoiding a join.
    """
    combined = old.withColumn("is_new", F.lit(False)).unionByName(
        new.withColumn("is_new", F.lit(True))
    )
    combined, n_rows = partition_scan(combined)
    valid = cast_claims(combined, keep=["is_new"]).filter(is_valid())
    versions = deduplicate_claims(
        valid, old=F.bool_or(~F.col("is_new")), new=F.bool_or("is_new")
    )
    sides = ("old", "new")
    totals = {
        **{f"{side}_rows": F.count_if(side) for side in sides},
        **{f"{side}_claims": sum_where(F.col(side), "total_claims") for side in sides},
        **{
            f"{side}_cost": sum_dollars("total_drug_cost", F.col(side))
            for side in sides
        },
    }
    change_type = (
        F.when(~F.bool_or("old"), "added")
        .when(~F.bool_or("new"), "removed")
        .when(F.bool_or(F.col("old") != F.col("new")), "changed")
    )
    changes = (
        versions.groupBy(CLAIM_KEY)
        .agg(
            change_type.alias("change_type"),
            *[expr.alias(name) for name, expr in totals.items()],
        )
        .filter(F.col("change_type").isNotNull())
    )
    return bound_partition_size(changes, n_rows)


def measure_state_filter(raw: DataFrame) -> DataFrame:
    """Summarize, per year and state, the valid rows a filter on the raw state code would miss."""
    is_missed = F.col(schemas.RAW_STATE) != F.col("state")
    per_prescriber = (
        cast_claims(raw, keep=[schemas.RAW_STATE], details=["state"])
        .filter(is_valid() & F.col("state").isNotNull())
        .groupBy("year", "state", "npi")
        .agg(
            F.count_if(~is_missed).alias("matched"),
            F.count_if(is_missed).alias("missed"),
            sum_where(is_missed, to_micros("total_drug_cost")).alias("micros"),
        )
    )
    any_matched = F.col("matched") > 0
    any_missed = F.col("missed") > 0
    return per_prescriber.groupBy("year", "state").agg(
        F.sum("matched").alias("matched_rows"),
        F.sum("missed").alias("missed_rows"),
        from_micros(F.sum("micros")).alias("missed_cost"),
        F.count_if(~any_matched).alias("lost_prescribers"),
        F.count_if(any_matched & any_missed).alias("understated_prescribers"),
    )


def find_attribute_conflicts(claims: DataFrame) -> DataFrame:
    """Find prescribers with multiple specialties or states in a year, and the two most frequent."""
    group_keys = [*PROFILE_KEY, "attribute"]
    value_counts = materialize(
        claims.unpivot(PROFILE_KEY, ATTRIBUTES, "attribute", "value")
        .filter(F.col("value").isNotNull())
        .groupBy(*group_keys, "value")
        .agg(F.count("*").alias("rows"))
    )
    conflicts = (
        value_counts.groupBy(group_keys)
        .agg(F.count("*").alias("n_values"), F.sum("rows").alias("filled_rows"))
        .filter(F.col("n_values") > 1)
    )

    def value_at_rank(rank: int, column: str) -> Column:
        return F.max(F.when(F.col("place") == rank, F.col(column)))

    # Filtering on the row number lets Spark keep only two values per group before the shuffle.
    frequency_window = Window.partitionBy(group_keys).orderBy(F.desc("rows"), "value")
    top_values = (
        value_counts.withColumn("place", F.row_number().over(frequency_window))
        .filter(F.col("place") <= 2)
        .groupBy(group_keys)
        .agg(
            value_at_rank(1, "value").alias("chosen_value"),
            value_at_rank(1, "rows").alias("chosen_rows"),
            value_at_rank(2, "value").alias("runner_up"),
            (value_at_rank(1, "rows") == value_at_rank(2, "rows")).alias("tied"),
        )
    )
    return conflicts.join(top_values, group_keys)
