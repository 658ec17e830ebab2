"""Bloom filtering to separate definite non-matches from candidate rows without a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxlake.sources.scratch import materialize

# Table-backed Bloom filter: a hash's high bits select a 64-bit word; its low bits set four bits.
_WORD_BITS = 21
_WORD = f"shiftrightunsigned(_digest, {64 - _WORD_BITS})"
_MASK = " | ".join(
    f"shiftleft(1L, int(shiftright(_digest, {6 * n}) & 63))" for n in range(4)
)


def split_by_bloom_filter(
    rows: DataFrame, key_hash: Column, hashes_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into candidate matches and definite non-matches by 64-bit ``key_hash``.

    The filter is built from the single column of ``hashes_df`` and has no false negatives. It is
    broadcast and capped at about two million words, so more hashes only raise the false positive
    rate (about 1% at ten million). Each output rescans ``rows``, so materialize them first.
    """
    grouped_by_word = hashes_df.toDF("_digest").groupBy(F.expr(_WORD).alias("_word"))
    bloom_filter_df = materialize(
        grouped_by_word.agg(F.bit_or(F.expr(_MASK)).alias("_bits"))
    )
    probe_df = rows.withColumn("_digest", key_hash).withColumn("_word", F.expr(_WORD))
    probe_df = probe_df.join(F.broadcast(bloom_filter_df), "_word", "left")
    might_match = F.expr(f"(({_MASK}) & ~coalesce(_bits, 0L)) = 0")
    return probe_df.filter(might_match).select(rows.columns), probe_df.filter(
        ~might_match
    ).select(rows.columns)
