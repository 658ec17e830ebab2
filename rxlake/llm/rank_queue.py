"""A bucket priority queue for small integer ranks, indexed by a hierarchical bitmap."""

from typing import Generic, TypeVar

Entry = TypeVar("Entry")

_WORD_SHIFT = 6
_WORD_MASK = (1 << _WORD_SHIFT) - 1


class RankQueue(Generic[Entry]):
    """A priority queue with one bucket per rank.

    The lowest bitmap level has one bit per bucket, and each higher level has one bit per 64-bit
    word below it. Push and pop touch one word per level (three for 50,000 ranks), regardless of
    queue size.
    """

    def __init__(self, size: int):
        self._buckets: dict[int, list[Entry]] = {}
        self._levels: list[list[int]] = []
        while size > 1 or not self._levels:
            size = max(1, (size + _WORD_MASK) >> _WORD_SHIFT)
            self._levels.append([0] * size)

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, rank: int, entry: Entry) -> None:
        if bucket := self._buckets.get(rank):
            bucket.append(entry)
            return
        self._buckets[rank] = [entry]
        for words in self._levels:
            words[rank >> _WORD_SHIFT] |= 1 << (rank & _WORD_MASK)
            rank >>= _WORD_SHIFT

    def pop(self) -> tuple[int, list[Entry]]:
        """Remove and return the lowest rank and its bucket, found by each level's first set bit."""
        rank = 0
        for words in reversed(self._levels):
            word = words[rank]
            rank = (rank << _WORD_SHIFT) + (word & -word).bit_length() - 1
        bucket, index = self._buckets.pop(rank), rank
        for words in self._levels:
            index >>= _WORD_SHIFT
            words[index] &= words[index] - 1
            if words[index]:
                break
        return rank, bucket
