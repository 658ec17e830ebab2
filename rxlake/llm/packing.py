"""Pack documents into training sequences of several allowed lengths without dropping tokens.

Only lengths are shuffled. Document pieces are hash-partitioned into shards of bounded size, so each
shard sees the full length distribution and packs nearly as tightly as a single global pass would.
"""

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlake.llm import best_fit
from rxlake.llm.bpe import BytePairCodec
from rxlake.llm.documents import KEY_TYPE, document_key
from rxlake.sources.scratch import materialize

SHARD_PIECES = 10_000

_PLACEMENTS_SCHEMA = (
    f"key {KEY_TYPE}, token_start long, n_tokens long, "
    "sequence_id long, sequence_length long, sequence_offset long"
)


def plan_sequences(
    lengths: DataFrame,
    costs: Mapping[int, float] | None = None,
    shard_pieces: int = SHARD_PIECES,
) -> DataFrame:
    """Build a packing plan for ``(key, n_tokens)``, given the cost of each allowed sequence length.

    Each output row places ``n_tokens`` of a document, starting at ``token_start``, at
    ``sequence_offset`` in sequence ``sequence_id`` of length ``sequence_length``. Only documents
    above the maximum length are split. A zero or null length yields one row with no sequence. Every
    input row is placed, including duplicates and rows with a null id. Ties in length are broken by
    a hash, so the plan does not depend on how the input is partitioned.
    """
    costs = dict(best_fit.compute_training_costs() if costs is None else costs)
    if not costs or min(costs) < 1:
        raise ValueError(
            "at least one sequence length is needed, and all must be positive"
        )
    max_length = max(costs)
    length = F.greatest(F.zeroifnull("n_tokens"), F.lit(0)).cast("long")
    starts = F.sequence(
        F.lit(0), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(max_length)
    )
    pieces = materialize(
        lengths.groupBy("key", length.alias("length"))
        .count()
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "count")))
        .withColumn("token_start", F.explode(starts))
        .select(
            "key",
            "token_start",
            F.least(F.col("length") - F.col("token_start"), F.lit(max_length)).alias(
                "n_tokens"
            ),
            F.xxhash64("key", "copy", "token_start").alias("lot"),
        )
    )
    num_shards = max(1, math.ceil(pieces.count() / shard_pieces))
    return (
        pieces.withColumn("shard", F.pmod("lot", F.lit(num_shards)))
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _pack_shard(costs, num_shards, shard), _PLACEMENTS_SCHEMA
        )
    )


def pack_documents(
    docs: DataFrame,
    codec: BytePairCodec,
    costs: Mapping[int, float] | None = None,
    shard_pieces: int = SHARD_PIECES,
) -> DataFrame:
    """Return a packing plan keyed by ``doc_id`` and ``text_hash``, treating null text as empty."""
    lengths = docs.select(document_key(), codec.count("text").alias("n_tokens"))
    plan = plan_sequences(lengths, costs, shard_pieces)
    return plan.select("key.*", *plan.columns[1:])


def assemble_sequences(
    plan: DataFrame, docs: DataFrame, codec: BytePairCodec, pad_id: int
) -> DataFrame:
    """Build the planned sequences: ``sequence_id``, padded ``ids`` and piece offsets ``starts``."""
    texts = docs.select(document_key(), "text").dropDuplicates(["key"])
    tokens = texts.select("key", codec.encode("text").alias("ids"))
    placements = plan.filter(F.col("n_tokens") > 0).withColumn(
        "key", F.struct("doc_id", "text_hash")
    )
    piece = F.slice(
        "ids", (F.col("token_start") + 1).cast("int"), F.col("n_tokens").cast("int")
    )
    pieces = F.sort_array(
        F.collect_list(F.struct("sequence_offset", piece.alias("ids")))
    )
    pad_length = (F.col("sequence_length") - F.sum("n_tokens")).cast("int")
    return (
        placements.join(tokens, "key")
        .groupBy("sequence_id", "sequence_length")
        .agg(
            pieces.alias("pieces"),
            F.array_repeat(F.lit(pad_id), pad_length).alias("padding"),
        )
        .select(
            "sequence_id",
            F.concat(F.flatten("pieces.ids"), "padding").alias("ids"),
            F.col("pieces.sequence_offset").alias("starts"),
        )
    )


def _pack_shard(
    costs: Mapping[int, float], num_shards: int, pieces: pa.Table
) -> pa.Table:
    pieces = pieces.sort_by([("n_tokens", "ascending"), ("lot", "ascending")])
    sizes = pieces["n_tokens"].to_numpy()
    bins, offsets, capacities = best_fit.pack_best_fit(sizes[sizes > 0].tolist(), costs)
    unplaced = [None] * np.count_nonzero(sizes == 0)
    shard_id = pieces["shard"][0].as_py()
    placement = {
        "sequence_id": [bin_id * num_shards + shard_id for bin_id in bins],
        "sequence_length": [capacities[bin_id] for bin_id in bins],
        "sequence_offset": offsets,
    }
    return pa.table(
        {name: pieces[name] for name in ("key", "token_start", "n_tokens")}
        | {
            name: pa.array(unplaced + values, pa.int64())
            for name, values in placement.items()
        }
    )
