"""Word shingling for UTF-8 text.

Only A to Z are lowercased, and only ASCII whitespace separates words. A text shorter than the
shingle length produces a single shingle, and a text without words produces none.
"""

from collections.abc import Iterator, Sequence

import numpy as np
from xxhash import xxh3_64_intdigest, xxh3_128_digest

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_words(text: bytes) -> list[bytes]:
    return text.lower().split()


def normalized_text_digest(words: Sequence[bytes]) -> bytes:
    """Hash the output of ``split_words`` into a digest that ignores case and spacing."""
    return xxh3_128_digest(b" ".join(words))


def word_shingles(words: Sequence[bytes], length: int) -> Iterator[tuple[bytes, ...]]:
    return zip(*(words[offset:] for offset in range(min(length, len(words)))))


def hashed_shingles(words: Sequence[bytes], length: int) -> np.ndarray:
    """Return the distinct shingles as 64-bit hashes in ascending order."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    shingles = word_hashes
    for offset in range(1, min(length, len(words))):
        shingles = mix64(shingles[:-1]) + word_hashes[offset:]
    shingles = np.sort(shingles)
    return np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to 64-bit integers."""
    values = values * _HASH_MULTIPLIER
    return values ^ (values >> np.uint64(29))
