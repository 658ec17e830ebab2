"""Claim version history for point-in-time reconstruction of the silver table.

The history is append-only. Each version's end time is derived on read from the claim's next
update, so late-arriving updates do not require rewriting existing rows.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlake.claims.cleaning import clean_claims_on_disk
from rxlake.claims.updates import get_latest_updates, get_valid_updates
from rxlake.operators.joins import sparse_join
from rxlake.operators.ordering import add_next_value
from rxlake.schemas import CLAIM_KEY, SILVER, TYPED_UPDATES
from rxlake.sources.scratch import scratch_scope
from rxlake.sources.warehouse import Warehouse


def initialize_history(
    warehouse: Warehouse, raw_df: DataFrame, years: Sequence[int]
) -> None:
    """Reset the history for the given years, using the cleaned claims as the original versions."""
    with scratch_scope():
        warehouse.claim_versions.replace(
            years, clean_claims_on_disk(raw_df).to(TYPED_UPDATES)
        )


def record_updates(warehouse: Warehouse, updates_df: DataFrame) -> None:
    """Append raw claim updates to the history. Out-of-order and duplicate updates are safe."""
    warehouse.claim_versions.append(
        get_latest_updates(get_valid_updates(updates_df), ["issued_at"])
    )


def read_history(warehouse: Warehouse) -> DataFrame:
    """Return claim versions with validity intervals ``[valid_from, valid_to)``; null is unbounded.

    A withdrawal closes the current version without opening a new one.
    """
    versions_df = warehouse.claim_versions.read()
    is_original = F.col("update_id").isNull()
    updates_df = versions_df.filter(~is_original)
    first_updates_df = updates_df.groupBy(CLAIM_KEY).agg(
        F.min("issued_at").alias("valid_to")
    )
    originals_df = sparse_join(
        versions_df.filter(is_original), first_updates_df, CLAIM_KEY, "left"
    )
    revisions_df = add_next_value(
        get_latest_updates(updates_df, ["issued_at"]),
        CLAIM_KEY,
        "issued_at",
        "valid_to",
    )
    return originals_df.unionByName(revisions_df.filter(~F.col("withdrawn"))).select(
        *SILVER.names, "update_id", F.col("issued_at").alias("valid_from"), "valid_to"
    )


def silver_as_of(history_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return a snapshot of silver reflecting all updates issued at or before ``as_of``."""
    has_started = F.col("valid_from").isNull() | (F.col("valid_from") <= as_of)
    not_expired = F.col("valid_to").isNull() | (F.col("valid_to") > as_of)
    return history_df.filter(has_started & not_expired).select(SILVER.names)
