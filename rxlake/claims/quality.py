"""Data quality checks per year, before and after cleaning. Failed checks only log a warning."""

import logging
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxlake.claims.cleaning import DETAIL_COLUMNS, count_duplicates, cast_claims
from rxlake.functions.numbers import ratio, sum_where
from rxlake.functions.reuse import built_once
from rxlake.operators.grouping import aggregate_high_cardinality
from rxlake.operators.sizing import bound_partition_size, partition_scan
from rxlake.schemas import CLAIM_KEY
from rxlake.sources.literals import create_local_dataframe

log = logging.getLogger(__name__)

BEFORE = "before_cleaning"
AFTER = "after_cleaning"

# Maximum allowed null rate per column.
NULL_RATE_LIMITS = {
    "npi": 0.0,
    "brand_name": 0.0,
    "generic_name": 0.0,
    "total_claims": 0.0,
    "total_drug_cost": 0.0,
    "specialty": 0.01,
}

_CHECKED_DETAIL_COLUMNS = [name for name in NULL_RATE_LIMITS if name in DETAIL_COLUMNS]


def audit_delivery(raw: DataFrame) -> DataFrame:
    """Check the raw rows and the rows that would remain after cleaning, in a single scan."""
    raw, n_rows = partition_scan(raw)
    weights = {BEFORE: F.col("copies"), AFTER: F.col("valid").cast("long")}
    stages = [
        F.struct(F.lit(stage).alias("stage"), *_count_aggregates(weight))
        for stage, weight in weights.items()
    ]
    key_counts = aggregate_high_cardinality(
        count_duplicates(raw), CLAIM_KEY, F.array(*stages).alias("stages")
    )
    check_results = _evaluate_checks(key_counts.select(*CLAIM_KEY, F.inline("stages")))
    return _run_and_log_checks(bound_partition_size(check_results, n_rows))


def audit_load(raw: DataFrame, silver: DataFrame, years: Sequence[int]) -> DataFrame:
    """Check raw rows and the silver rows loaded from them. Empty years are reported too."""
    before = cast_claims(raw, details=_CHECKED_DETAIL_COLUMNS).withColumn(
        "stage", F.lit(BEFORE)
    )
    after = silver.withColumn("stage", F.lit(AFTER)).select(before.columns)
    key_counts = aggregate_high_cardinality(
        before.unionByName(after), [*CLAIM_KEY, "stage"], *_count_aggregates(F.lit(1))
    )
    year_stage_pairs = product(years, (BEFORE, AFTER))
    stages = create_local_dataframe(
        raw.sparkSession, year_stage_pairs, "year int, stage string"
    )
    check_results = _evaluate_checks(
        key_counts.unionByName(stages, allowMissingColumns=True)
    )
    # Nearly every row is aggregated twice: once from raw and once from silver.
    return _run_and_log_checks(bound_partition_size(check_results, 2 * raw.count()))


def _count_aggregates(weight: Column) -> list[Column]:
    """Build the count aggregates per claim key, counting each row ``weight`` times.

    The duplicate check requires grouping by key, so all other counts reuse that shuffle.
    """
    null_conditions = {
        name: F.col(name).isNull() for name in NULL_RATE_LIMITS if name not in CLAIM_KEY
    }
    conditions = {**null_conditions, "negative": F.col("total_drug_cost") < 0}
    return [
        F.sum(weight).alias("rows"),
        *[
            F.sum(F.when(condition, weight)).alias(f"{name}_rows")
            for name, condition in conditions.items()
        ],
    ]


def _evaluate_checks(key_counts: DataFrame) -> DataFrame:
    """Evaluate the eight checks for each year and stage."""
    return (
        key_counts.groupBy("year", "stage")
        .agg(
            F.zeroifnull(F.sum("rows")).alias("n_rows"),
            _check_metrics().alias("checks"),
        )
        .select("year", "stage", "n_rows", F.inline("checks"))
        .withColumn("passed", F.col("check_value") <= F.col("threshold"))
    )


@built_once
def _check_metrics() -> Column:
    """Aggregate the counts per claim key into each check's name, value and threshold."""

    def build_null_rate_check(name: str) -> Column:
        is_key_column = name in CLAIM_KEY
        n_nulls = (
            sum_where(F.col(name).isNull(), "rows")
            if is_key_column
            else F.sum(f"{name}_rows")
        )
        return _check_struct(
            f"null_rate:{name}", ratio(n_nulls, F.sum("rows")), NULL_RATE_LIMITS[name]
        )

    return F.array(
        *[build_null_rate_check(name) for name in NULL_RATE_LIMITS],
        _check_struct("negative_cost_rows", F.sum("negative_rows")),
        _check_struct("duplicate_keys", F.count_if(F.col("rows") > 1)),
    )


def _check_struct(name: str, value: Column, threshold: float = 0.0) -> Column:
    return F.struct(
        F.lit(name).alias("check_name"),
        F.zeroifnull(value).cast("double").alias("check_value"),
        F.lit(threshold).alias("threshold"),
    )


def _run_and_log_checks(check_results: DataFrame) -> DataFrame:
    """Run the checks once and log the results. Safe to collect: each year has only 16 rows."""
    rows = sorted(check_results.collect())
    for row in rows:
        log.log(
            logging.INFO if row.passed else logging.WARNING,
            "%s %s: %s %s with %g against a limit of %g",
            row.year,
            row.stage,
            row.check_name,
            "passed" if row.passed else "failed",
            row.check_value,
            row.threshold,
        )
    return create_local_dataframe(
        check_results.sparkSession, rows, check_results.schema
    )
