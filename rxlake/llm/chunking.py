"""Content-defined chunking with a gear rolling hash (Xia et al., FastCDC, USENIX ATC 2016).

A chunk boundary depends only on the few bytes before it. An insertion therefore changes the
surrounding chunks and leaves all later chunks unchanged.
"""

import hashlib
from dataclasses import dataclass

import numpy as np

_HASH_BITS = 16
# One fixed pseudo-random number per byte value.
GEAR_TABLE = np.frombuffer(hashlib.shake_128(b"gear").digest(2 * 256), "<u2")
_WORD_BOUNDARY_WINDOW = 24


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR_TABLE[byte]`` at every byte by doubling the window."""
    hashes = GEAR_TABLE[data]
    for window_size in (1, 2, 4, 8):
        hashes[window_size:] += hashes[:-window_size] << window_size
    return hashes


@dataclass(frozen=True)
class Chunker:
    """Content-defined chunker with sizes in bytes.

    Smaller chunks locate the boundaries of duplicate spans more precisely but produce more rows.
    """

    min_size: int = 12
    mean_size: int = 32
    max_size: int = 128

    def __post_init__(self):
        if not 0 < self.min_size < self.mean_size <= self.max_size:
            raise ValueError(
                "chunk sizes must satisfy 0 < min_size < mean_size <= max_size"
            )

    def cuts(self, text: bytes) -> list[int]:
        """Return ascending chunk offsets from 0 to ``len(text)``, aligned to UTF-8 characters."""
        boundaries, last_boundary = [0], 0
        for candidate in [*self._offers(np.frombuffer(text, np.uint8)), len(text)]:
            while candidate - last_boundary > self.max_size:
                boundaries.append(
                    last_boundary := _character_start(
                        text, last_boundary + self.max_size
                    )
                )
            if candidate - last_boundary >= self.min_size:
                boundaries.append(last_boundary := _character_start(text, candidate))
        return boundaries if last_boundary == len(text) else [*boundaries, len(text)]

    def _offers(self, data: np.ndarray) -> list[int]:
        """Return candidate boundaries at low hash values, snapped to the next word start if nearby."""
        threshold = (1 << _HASH_BITS) // (self.mean_size - self.min_size)
        candidates = np.flatnonzero(gear_hashes(data) < threshold) + 1
        word_starts = np.append(np.flatnonzero(data <= ord(" ")) + 1, len(data))
        aligned = word_starts[np.searchsorted(word_starts, candidates)]
        return np.where(
            aligned - candidates <= _WORD_BOUNDARY_WINDOW, aligned, candidates
        ).tolist()


def _character_start(text: bytes, offset: int) -> int:
    while offset < len(text) and text[offset] & 0xC0 == 0x80:
        offset += 1
    return offset
