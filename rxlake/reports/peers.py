"""Approximate nearest-neighbour search on ingredient mix, using blocking to avoid a cross join.

Each ingredient's prescribers are sorted by their top other ingredient, then by this ingredient's
weight, and split into blocks. Exact cosine similarity is computed within each block. Similar
prescribers tend to sort close together for an ingredient that both weight heavily. To improve
recall for rare mixes, every block also includes the ingredient's highest-weight prescribers.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxlake.claims.profiles import build_profiles
from rxlake.operators.ordering import add_row_number
from rxlake.sources.scratch import materialize

DEFAULT_NUM_PEERS = 5
BLOCK_ROWS = 512

_STRONGEST = 32


def find_similar_prescribers(
    claims: DataFrame, num_peers: int = DEFAULT_NUM_PEERS, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Find peers by cosine similarity of claim counts, given one year of materialized claims.

    Returns ``num_peers`` peers sharing an ingredient with each prescriber, or all if fewer exist.
    """
    counts = claims.groupBy("npi", F.xxhash64("generic_name").alias("ingredient")).agg(
        F.sum(F.col("total_claims").cast("double")).alias("claims")
    )
    vectors = materialize(
        counts.groupBy("npi").agg(
            F.sort_array(
                F.collect_list(F.struct("claims", "ingredient")), asc=False
            ).alias("mix"),
            F.sqrt(F.sum(F.col("claims") ** 2)).alias("norm"),
        )
    )
    candidate_pairs = (
        _assign_blocks(vectors, max(block_rows, 2 * num_peers + 2))
        .join(vectors, "npi")
        .groupBy("ingredient", "block")
        .applyInArrow(
            _make_block_search(num_peers),
            "npi string, peer_npi string, similarity double",
        )
        .groupBy("npi", "peer_npi")
        .agg(F.least(F.max("similarity"), F.lit(1.0)).alias("similarity"))
    )
    rank = F.row_number().over(
        Window.partitionBy("npi").orderBy(F.desc("similarity"), "peer_npi")
    )
    shares = build_profiles(claims, ["brand_claim_share"]).drop("year")
    return (
        candidate_pairs.withColumn("peer_rank", rank)
        .filter(F.col("peer_rank") <= num_peers)
        .join(shares, "npi")
        .join(shares.toDF("peer_npi", "peer_brand_claim_share"), "peer_npi")
        .select(
            "npi",
            "peer_rank",
            "peer_npi",
            "similarity",
            "brand_claim_share",
            "peer_brand_claim_share",
        )
    )


def _assign_blocks(vectors: DataFrame, block_rows: int) -> DataFrame:
    """Assign prescribers to comparison blocks, returning ``(npi, ingredient, block)`` rows."""
    primary, secondary = (F.get("mix", index)["ingredient"] for index in (0, 1))
    exploded = vectors.select(
        "npi", "norm", primary.alias("main"), secondary.alias("second"), F.inline("mix")
    )
    other_ingredient = F.when(
        F.col("ingredient") == F.col("main"), F.col("second")
    ).otherwise(F.col("main"))
    weight = F.col("claims") / F.col("norm")
    numbered = add_row_number(
        exploded, ["ingredient"], [other_ingredient, weight, "npi"]
    )

    num_blocks = F.ceil(F.col("group_size") / block_rows)
    block_id = F.floor((F.col("position") - 1) * num_blocks / F.col("group_size"))
    weight_rank = F.row_number().over(
        Window.partitionBy("ingredient").orderBy(weight.desc(), "npi")
    )
    top_weighted = numbered.withColumn("strength", weight_rank).filter(
        F.col("strength") <= _STRONGEST
    )
    return (
        numbered.select("npi", "ingredient", block_id.alias("block"))
        .union(
            top_weighted.select(
                "npi", "ingredient", F.explode(F.sequence(F.lit(0), num_blocks - 1))
            )
        )
        .distinct()
    )


def _make_block_search(num_peers: int) -> Callable[[pa.Table], pa.Table]:
    def find_nearest_neighbours(block: pa.Table) -> pa.Table:
        block = block.sort_by("npi")
        mix = block["mix"].combine_chunks()
        claims, ingredients = (column.to_numpy() for column in mix.flatten().flatten())
        col_indices = np.unique(ingredients, return_inverse=True)[1]
        vectors = np.zeros((len(block), col_indices.max() + 1))
        vectors[mix.value_parent_indices().to_numpy(), col_indices] = claims
        vectors /= block["norm"].to_numpy()[:, None]

        similarities = vectors @ vectors.T
        np.fill_diagonal(similarities, -1)
        peer_indices = np.argsort(-similarities, axis=1, kind="stable")[
            :, : min(num_peers, len(block) - 1)
        ]
        row_indices = np.repeat(np.arange(len(block)), peer_indices.shape[1])
        return pa.table(
            {
                "npi": block["npi"].take(row_indices),
                "peer_npi": block["npi"].take(peer_indices.ravel()),
                "similarity": similarities[row_indices, peer_indices.ravel()],
            }
        )

    return find_nearest_neighbours
