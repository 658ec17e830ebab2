"""Daily data quality checks on the update feed, for both streaming and batch DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxlake.claims.cleaning import is_valid, cast_claims
from rxlake.claims.quality import NULL_RATE_LIMITS
from rxlake.functions.numbers import ratio
from rxlake.schemas import FEED_QUALITY
from rxlake.streaming.copies import without_copies

FEED_DAY_KEY = ["issue_date", "year"]

_SECONDS_PER_DAY = 24 * 60 * 60
_LATE_AFTER_MICROS = _SECONDS_PER_DAY * 10**6


def daily_feed_quality(updates_df: DataFrame) -> DataFrame:
    """Deduplicate updates and compute counts and pass/fail per UTC issue date and claim year."""
    metadata_columns = ["update_id", "issued_at", "received_at", "withdrawn"]
    utc_day = F.floor(F.unix_seconds("issued_at") / _SECONDS_PER_DAY).cast("int")
    conditions = _count_conditions()
    flags_df = cast_claims(
        updates_df, keep=metadata_columns, details=["specialty"]
    ).select(
        "update_id",
        F.date_from_unix_date(utc_day).alias("issue_date"),
        "year",
        *[condition.alias(name) for name, condition in conditions.items()],
    )
    null_rate = F.zeroifnull(
        ratio("no_specialty", F.col("updates") - F.col("withdrawals"))
    )
    passed = (F.col("invalid_rows") == 0) & (null_rate <= NULL_RATE_LIMITS["specialty"])
    return (
        without_copies(flags_df)
        .groupBy(FEED_DAY_KEY)
        .agg(
            F.count("*").alias("updates"),
            *[F.count_if(name).alias(name) for name in conditions],
        )
        .withColumns({"specialty_null_rate": null_rate, "passed": passed})
        .select(FEED_QUALITY.names)
    )


def _count_conditions() -> dict[str, Column]:
    """Map each count metric to its predicate on typed updates.

    Withdrawals have no payload to validate, so the content checks exclude them.
    """
    delay_micros = F.unix_micros("received_at") - F.unix_micros("issued_at")
    not_withdrawn = ~F.col("withdrawn")
    return {
        "withdrawals": F.col("withdrawn"),
        "late_updates": delay_micros > _LATE_AFTER_MICROS,
        "invalid_rows": not_withdrawn & ~is_valid(),
        "negative_cost_rows": not_withdrawn & (F.col("total_drug_cost") < 0),
        "no_specialty": not_withdrawn & F.col("specialty").isNull(),
    }
