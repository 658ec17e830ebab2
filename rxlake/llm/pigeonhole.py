"""The partition filter for set similarity joins (Deng, Li, Wen and Feng, PVLDB 2015).

Two sets that meet the similarity threshold differ in at most ``d`` tokens. If tokens are hashed
into more than ``d`` segments, the sets must agree on a whole segment. More generally, a set may
allocate a budget of ``d + 1`` units freely across its segments: one unit matches sets that are
equal in that segment, and a second matches those that differ there by one token. A set with no
match differs in more than ``d`` tokens.

The number of segments depends on the size band. Each pair is matched in the band of its larger
set, so a set belongs to its own band (*resident*) and may be replicated to the next (*visitor*).
"""

from dataclasses import dataclass

import numpy as np

from rxlake.llm.shingles import mix64


@dataclass(frozen=True)
class JaccardSimilarity:
    """A Jaccard similarity threshold of ``percent`` over shingles of ``shingle_words`` words."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the percentage must be from 1 to 100"
            )

    def links(self, overlap: int, size: int, other_size: int) -> bool:
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def bands(self, size: int) -> list[int]:
        """Return the upper bound of the set's size band, and of the next if it may hold a match."""
        band = 4
        while band < size:
            band = self._next_band(band)
        return (
            [band, self._next_band(band)]
            if self._largest_partner(size) > band
            else [band]
        )

    def segment_count(self, band: int) -> int:
        return self._largest_partner(band) - band + 1

    def max_difference(self, size: int, band: int) -> int:
        """Return the maximum number of tokens by which a set can differ from a match in a band."""
        total_size = size + min(band, self._largest_partner(size))
        return (100 - self.percent) * total_size // (100 + self.percent)

    def partition(self, tokens: np.ndarray, band: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's segment and each segment's signature.

        Signatures are additive: subtracting a token gives the signature of the segment without it.
        """
        count = self.segment_count(band)
        segments = (
            (tokens >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)
        ).astype(np.int32)
        signatures = mix64(np.arange(count, dtype=np.uint64) + np.uint64(band << 32))
        np.add.at(signatures, segments, tokens)
        return segments, signatures

    def _largest_partner(self, size: int) -> int:
        return 100 * size // self.percent

    def _next_band(self, band: int) -> int:
        return max(3 * band // 2, self._largest_partner(band))


def allocate(costs: np.ndarray, budget: int) -> np.ndarray:
    """Allocate 0 to 2 units to each segment, given the costs of its first and second unit.

    The second unit requires the first. If the second is cheaper, both are assigned their mean
    cost, so greedy selection by cost is optimal except for the last unit.
    """
    means = costs.mean(axis=1)
    unit_costs = np.column_stack(
        [np.minimum(costs[:, 0], means), np.maximum(costs[:, 1], means)]
    )
    cheapest = np.argsort(unit_costs.ravel(), kind="stable")[:budget]
    return np.bincount(cheapest // 2, minlength=len(costs))
