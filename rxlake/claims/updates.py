"""Corrections (upserts) and withdrawals (deletes) of individual claims."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlake.claims.cleaning import has_claim_key, is_valid, cast_claims
from rxlake.schemas import CLAIM_KEY, SILVER, TYPED_UPDATES, UPDATE_VERSION


def get_valid_updates(updates: DataFrame) -> DataFrame:
    """Cast updates and keep the valid ones. A withdrawal has no amounts and only needs its key."""
    typed_updates = cast_claims(updates, keep=["update_id", "issued_at", "withdrawn"])
    return typed_updates.filter(
        F.when(F.col("withdrawn"), has_claim_key()).otherwise(is_valid())
    )


def get_latest_updates(
    valid_updates: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Return the latest update per claim key and ``within`` group, breaking ties by highest id."""
    group_keys = [*CLAIM_KEY, *within]
    payload = F.struct(
        *[name for name in TYPED_UPDATES.names if name not in group_keys]
    )
    latest = F.max_by(payload, F.struct(*UPDATE_VERSION.names)).alias("latest")
    return valid_updates.groupBy(group_keys).agg(latest).select(*group_keys, "latest.*")


def build_corrected_claims(latest_updates: DataFrame) -> DataFrame:
    """Return the silver rows to upsert from the latest updates, excluding withdrawals."""
    return latest_updates.filter(~F.col("withdrawn")).select(SILVER.names)
