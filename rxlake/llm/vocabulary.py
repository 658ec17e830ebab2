"""A byte-level BPE vocabulary, stored in arrays for vectorized merging and decoding."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Mapping

import numpy as np
import regex

from rxlake.llm.batches import gather_ranges

NO_TOKEN = -1
RANK_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern for the rank file above.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Hexadecimal code points of the letters and numbers added after Unicode 16.
NEWER_UNICODE_CODE_POINTS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F
    12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2
    18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF
    1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
    2CEA2-2CEAD 323B0-33479 3D000-3FC3F
""".split()

_NEWER_UNICODE_RANGES = [
    "-".join(chr(int(end, 16)) for end in span.split("-"))
    for span in NEWER_UNICODE_CODE_POINTS
]
# Testing this many ranges is slow, so rule out Latin, Greek and Cyrillic first.
_NEWER_UNICODE_PATTERN = re.compile(
    rf"[^\0-\u04ff](?<=[{''.join(_NEWER_UNICODE_RANGES)}])"
)


class Vocabulary:
    """A BPE vocabulary in which a token's rank is also its id. Every single byte must be a token."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
            raise ValueError(f"{len(missing)} single bytes are not in the vocabulary")
        self.ranks, self.pattern = dict(ranks), pattern
        self.size = max(ranks.values()) + 1
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )

        tokens_by_id = {rank: token for token, rank in ranks.items()}
        tokens = [tokens_by_id.get(rank, b"") for rank in range(self.size)]
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._offsets = np.cumsum([0, *map(len, tokens)])

        merges = sorted(
            (*parts, rank)
            for token, rank in ranks.items()
            if (parts := self._last_merge(token))
        )
        # A sentinel row sorts after every pair, so binary search always returns a valid index.
        left_ids, right_ids, merged_ids = np.array(
            [*merges, (self.size, 0, NO_TOKEN)], np.int32
        ).T
        self._pairs = self._pair_keys(left_ids, right_ids)
        self._made = merged_ids.copy()
        self.out_of_order = {
            part for *parts, rank in merges for part in parts if part > rank
        }

    @classmethod
    def load(cls, path: str | None = None, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a file with one base64 token and rank per line, by default from ``$TOKENIZER_DIR``."""
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb"
        ) as rank_file:
            entries = [line.split() for line in rank_file if line.strip()]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def pre_tokens(self, text: str) -> list[str]:
        """Split text into pre-tokens using Unicode 16 character classes, to match tiktoken.

        Newer characters are neither letters nor numbers in Unicode 16, so they are replaced with a
        placeholder symbol during matching.
        """
        pattern = regex.compile(self.pattern)
        if text.isascii() or not _NEWER_UNICODE_PATTERN.search(text):
            return pattern.findall(text, concurrent=False)
        matches = pattern.finditer(
            _NEWER_UNICODE_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text),
            concurrent=False,
        )
        return [text[match.start() : match.end()] for match in matches]

    def merged(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return the merged token id for each adjacent pair, or ``NO_TOKEN`` if there is none."""
        keys = self._pair_keys(left_ids, right_ids)
        indices = self._pairs.searchsorted(keys)
        return np.where(self._pairs[indices] == keys, self._made[indices], NO_TOKEN)

    def decode(self, ids: np.ndarray) -> bytes:
        if len(ids) and not 0 <= ids.min() <= ids.max() < self.size:
            raise ValueError(f"token ids must be from 0 to {self.size - 1}")
        return gather_ranges(self._bytes, self._offsets, ids).tobytes()

    @staticmethod
    def _pair_keys(left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        return left_ids.astype(np.int64) << 32 | right_ids

    def _last_merge(self, token: bytes) -> tuple[int, int] | None:
        """Return the pair of token ids that merges into ``token``, or None if no merge produces it.

        The bytes of a token always merge in the same order, regardless of context. Only one of its
        possible two-way splits can therefore occur as an adjacent pair.
        """
        parts = [token[index : index + 1] for index in range(len(token))]
        while len(parts) > 2:
            pair_ranks = [
                self.ranks.get(a + b, self.size) for a, b in zip(parts, parts[1:])
            ]
            best_index = pair_ranks.index(min(pair_ranks))
            if pair_ranks[best_index] == self.size:
                return None
            parts[best_index : best_index + 2] = [
                parts[best_index] + parts[best_index + 1]
            ]
        return (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None
