"""Skew-aware joins between a large table and a lookup table of unknown size."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from rxlake.operators.sieve import split_by_bloom_filter
from rxlake.sources import folders
from rxlake.sources.scratch import materialize, create_scratch_folder

BROADCAST_LIMIT_SETTING = "spark.rxlake.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
_VARIABLE_WIDTH = (StringType, BinaryType, ArrayType, MapType, StructType)
_MAX_SALTS = 1000
_SALT = "_salt"


@dataclass(frozen=True)
class SizedDataFrame:
    """A materialized DataFrame and a flag indicating whether it is small enough to broadcast."""

    rows: DataFrame
    small: bool

    def select(self, *columns: Column | str) -> SizedDataFrame:
        """Select columns without remeasuring. The projection may widen rows by at most a flag."""
        return SizedDataFrame(self.rows.select(*columns), self.small)


def materialize_and_measure(rows: DataFrame) -> SizedDataFrame:
    """Materialize ``rows`` and check whether they fit within the broadcast limit.

    Compressed files can understate the data size, so files under the limit are also scanned.
    """
    spark = rows.sparkSession
    limit = int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT)))
    folder = create_scratch_folder(spark, "lookup")
    materialized_df = materialize(rows, folder)
    can_broadcast = (
        folders.size_in_bytes(spark, folder) <= limit
        and _estimate_size_in_bytes(materialized_df) <= limit
    )
    return SizedDataFrame(materialized_df, can_broadcast)


def _estimate_size_in_bytes(rows: DataFrame) -> int:
    row_size = F.lit(8 * (len(rows.columns) + 1)).cast("long")
    for field in rows.schema:
        if isinstance(field.dataType, _VARIABLE_WIDTH):
            row_size += F.zeroifnull(F.octet_length(F.col(field.name).cast("string")))
    return rows.agg(F.sum(row_size)).first()[0] or 0


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame | SizedDataFrame,
    on: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Equi-join ``rows`` to a table with few rows per key: inner, left, left_semi or left_anti.

    If the lookup table fits within the broadcast limit, it is broadcast and ``rows`` is not
    shuffled. Otherwise a salted join shuffles both sides and spreads skewed keys across tasks.
    Detecting those keys requires an extra scan of ``rows``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup join cannot be of type {how!r}")
    if isinstance(lookup, DataFrame):
        lookup = materialize_and_measure(lookup)
    if lookup.small:
        return rows.join(F.broadcast(lookup.rows), list(on), how)
    return salted_join(rows, lookup.rows, on, how)


def sparse_join(
    rows: DataFrame,
    lookup: DataFrame | SizedDataFrame,
    on: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run a ``lookup_join`` optimized for materialized ``rows`` with a low match rate.

    If the lookup table is too large to broadcast, a Bloom filter of its join keys is broadcast
    instead. Only rows that pass the filter are shuffled and joined; the rest cannot match.
    """
    if isinstance(lookup, DataFrame):
        lookup = materialize_and_measure(lookup)
    key_types_match = rows.select(*on).dtypes == lookup.rows.select(*on).dtypes
    if lookup.small or not key_types_match:
        return lookup_join(rows, lookup, on, how)
    key_hash = F.xxhash64(*on)
    candidates_df, unmatched_df = split_by_bloom_filter(
        rows, key_hash, lookup.rows.select(key_hash)
    )
    joined_df = lookup_join(candidates_df, lookup, on, how)
    if how in ("inner", "left_semi"):
        return joined_df
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)


def salted_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a sort-merge join, salting each skewed key of ``rows`` in proportion to its frequency.

    The salt is a hash of the whole row, so it is deterministic across task retries. Duplicate
    rows therefore get the same salt: keep an ID in ``rows``, or aggregate duplicates first.
    """
    key_hash = F.hash(*on)
    salts_per_key = _estimate_salts_per_key(rows, key_hash)
    if not salts_per_key:
        return rows.join(lookup.hint("merge"), list(on), how)
    salt_counts = F.map_from_arrays(
        F.lit(list(salts_per_key)), F.lit(list(salts_per_key.values()))
    )
    n_salts = F.coalesce(F.try_element_at(salt_counts, key_hash), F.lit(1))
    salted_df = rows.withColumn(
        _SALT, F.pmod(F.xxhash64(*rows.columns), n_salts).cast("int")
    )
    replicated_df = lookup.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_df.hint("merge"), [*on, _SALT], how).drop(_SALT)


def _estimate_salts_per_key(rows: DataFrame, key_hash: Column) -> dict[int, int]:
    """Return the number of salts for each skewed key hash.

    A key's frequency is estimated from the number of evenly spaced quantiles it spans.
    """
    n_quantiles = min(
        2 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), _MAX_SALTS
    )
    probabilities = F.expr(
        f"array({', '.join(f'{(i + 0.5) / n_quantiles}D' for i in range(n_quantiles))})"
    )
    quantiles = rows.agg(
        F.percentile_approx(key_hash, probabilities, 4 * n_quantiles)
    ).first()[0]
    return {
        value: 2 * count for value, count in Counter(quantiles).items() if count > 1
    }
