"""A homomorphic fingerprint of the multiset of a text's paragraphs (Bellare and Micciancio, 1997).

Each paragraph (non-empty line) is hashed to a wide vector, and the fingerprint is the sum of these
vectors modulo 2**32. It depends on paragraph counts but not on their order, and can be updated for
an inserted or deleted paragraph without reading the rest of the text.

The first lanes hold uniformly distributed values, which make equality checks reliable. The others
hold +1 or -1, so the angle between two sums estimates the paragraph overlap between two texts.

All functions map columns row by row, independently of ids, duplicate rows and other columns. Null
text is treated as empty and has an all-zero fingerprint. A null fingerprint gives a null result.
"""

from collections import Counter
from collections.abc import Callable
from hashlib import shake_128

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from rxlake.llm.documents import text_bytes

UNIFORM_LANES = 32
SIGN_LANES = 128

_LANE = np.dtype("<i4")
_UNIFORM_BYTES = UNIFORM_LANES * _LANE.itemsize
_HASH_BYTES = _UNIFORM_BYTES + SIGN_LANES // 8
_PARAGRAPHS_PER_BATCH = 4096


def fingerprint(text: Column | str) -> Column:
    """Compute the fingerprint of the full text as a binary column."""

    @F.arrow_udf("binary")
    def paragraph_sum(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_sum_paragraph_hashes(text.as_py()) for text in texts], pa.binary()
        )

    return paragraph_sum(text_bytes(text))


def insert(base_fingerprint: Column | str, paragraphs: Column | str) -> Column:
    """Return the fingerprint after adding the given paragraphs."""
    return _apply_pairwise(
        base_fingerprint,
        fingerprint(paragraphs),
        "binary",
        lambda a, b: (a + b).tobytes(),
    )


def delete(base_fingerprint: Column | str, paragraphs: Column | str) -> Column:
    """Return the fingerprint after removing one occurrence of each given paragraph."""
    return _apply_pairwise(
        base_fingerprint,
        fingerprint(paragraphs),
        "binary",
        lambda a, b: (a - b).tobytes(),
    )


def fingerprint_similarity(first: Column | str, second: Column | str) -> Column:
    """Estimate the cosine similarity of the paragraph counts, from 0 to 1, to within about 0.1.

    Equal fingerprints score exactly 1. An empty text scores 0 against any non-empty text.
    """
    return _apply_pairwise(first, second, "double", _estimate_cosine)


def _sum_paragraph_hashes(text: bytes) -> bytes:
    counts = Counter(filter(None, text.splitlines()))
    paragraphs = list(counts)
    total = np.zeros(UNIFORM_LANES + SIGN_LANES, _LANE)
    for start in range(0, len(paragraphs), _PARAGRAPHS_PER_BATCH):
        batch = paragraphs[start : start + _PARAGRAPHS_PER_BATCH]
        hashes = b"".join(
            [shake_128(paragraph).digest(_HASH_BYTES) for paragraph in batch]
        )
        hash_matrix = np.frombuffer(hashes, np.uint8).reshape(len(batch), _HASH_BYTES)
        signs = (
            2 * np.unpackbits(hash_matrix[:, _UNIFORM_BYTES:], axis=1).astype(_LANE) - 1
        )
        vectors = np.hstack([hash_matrix[:, :_UNIFORM_BYTES].view(_LANE), signs])
        total += np.array([counts[paragraph] for paragraph in batch], _LANE) @ vectors
    return total.tobytes()


def _estimate_cosine(first: np.ndarray, second: np.ndarray) -> float:
    if np.array_equal(first, second):
        return 1.0
    a = first[UNIFORM_LANES:].astype(float)
    b = second[UNIFORM_LANES:].astype(float)
    dot_product = a @ b
    return (
        min(1.0, dot_product / np.sqrt((a @ a) * (b @ b))) if dot_product > 0 else 0.0
    )


def _apply_pairwise(
    first: Column | str, second: Column | str, return_type: str, combine: Callable
) -> Column:
    @F.arrow_udf(return_type)
    def combine_fingerprints(first_batch: pa.Array, second_batch: pa.Array) -> pa.Array:
        results = [
            (
                combine(np.frombuffer(a, _LANE), np.frombuffer(b, _LANE))
                if a and b
                else None
            )
            for a, b in zip(first_batch.to_pylist(), second_batch.to_pylist())
        ]
        return pa.array(results, pa.type_for_alias(return_type))

    return combine_fingerprints(first, second)
