"""Byte-pair merging driven by a rank queue.

All pre-tokens in a batch share one linked list of tokens, with no links across pre-tokens. Each
rank's bucket holds the positions of adjacent pairs that would merge to that rank. The lowest bucket
is merged in one step, and the resulting pairs are enqueued. Deletion is lazy: stale entries stay
in their bucket and are skipped when it is popped. Runtime is roughly linear in the number of bytes,
so a one-megabyte pre-token costs no more than a megabyte of words.
"""

from collections.abc import Sequence

import numpy as np

from rxlake.llm.batches import position_in_run, flag_run_starts
from rxlake.llm.rank_queue import RankQueue
from rxlake.llm.vocabulary import NO_TOKEN, Vocabulary

_PAIRS_PER_BATCH = 1 << 18


def merge_pieces(
    vocabulary: Vocabulary, pieces: Sequence[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Encode non-empty pieces, returning the concatenated token ids and each piece's start offset."""
    tokens = _TokenList(vocabulary, pieces)
    while tokens.queue:
        rank, entries = tokens.queue.pop()
        tokens.merge(rank, entries[0] if len(entries) == 1 else np.concatenate(entries))
    return tokens.result()


class _TokenList:
    """Doubly linked list of tokens, indexed by start byte. A shared sentinel ends every piece."""

    def __init__(self, vocabulary: Vocabulary, pieces: Sequence[bytes]):
        self.vocabulary = vocabulary
        self.queue: RankQueue[np.ndarray] = RankQueue(vocabulary.size)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        self.bounds = np.append(0, np.cumsum(sizes))
        starts = self.bounds[:-1]
        sentinel = self.bounds[-1]

        self.ids = np.full(sentinel + 1, NO_TOKEN, np.int32)
        self.ids[:-1] = vocabulary.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        # A piece found in the vocabulary becomes one token, even if no merge sequence produces it.
        piece_ids = np.array(
            [vocabulary.ranks.get(piece, NO_TOKEN) for piece in pieces], np.int32
        )
        in_vocabulary = piece_ids != NO_TOKEN
        self.ids[:-1][np.repeat(in_vocabulary, sizes)] = NO_TOKEN
        self.ids[starts[in_vocabulary]] = piece_ids[in_vocabulary]

        self.before = np.arange(-1, sentinel, dtype=np.int32)
        self.after = np.arange(1, sentinel + 2, dtype=np.int32)
        self.before[starts] = self.after[self.bounds[1:] - 1] = self.after[sentinel] = (
            sentinel
        )
        self.pair_rank = np.full(sentinel + 1, NO_TOKEN, np.int32)
        for start in range(0, sentinel, _PAIRS_PER_BATCH):
            self._enqueue(
                np.arange(
                    start, min(sentinel, start + _PAIRS_PER_BATCH), dtype=np.int32
                )
            )

    def merge(self, rank: int, positions: np.ndarray) -> None:
        """Merge a bucket's pairs, with the same result as merging sequentially from left to right."""
        valid_positions = positions[self.pair_rank[positions] == rank]
        if not len(valid_positions):
            return
        valid_positions.sort()
        left_positions = self._mergeable_together(rank, valid_positions)
        right_positions = self.after[left_positions]
        next_positions = self.after[right_positions]
        self.ids[left_positions] = rank
        self.ids[right_positions] = self.pair_rank[right_positions] = NO_TOKEN
        self.after[left_positions], self.before[next_positions] = (
            next_positions,
            left_positions,
        )

        prev_positions = self.before[left_positions]
        # Two adjacent merged tokens share a pair, so enqueue it only once, through the first token.
        not_adjacent = np.append(True, prev_positions[1:] != left_positions[:-1])
        self._enqueue(np.concatenate([prev_positions[not_adjacent], left_positions]))

    def result(self) -> tuple[np.ndarray, np.ndarray]:
        token_positions = np.flatnonzero(self.ids != NO_TOKEN)
        return self.ids[token_positions], np.searchsorted(token_positions, self.bounds)

    def _mergeable_together(self, rank: int, positions: np.ndarray) -> np.ndarray:
        if rank in self.vocabulary.out_of_order:
            # This token can enable a lower-rank merge, which must run before its next occurrence.
            is_leftmost = flag_run_starts(
                np.searchsorted(self.bounds, positions, "right")
            )
            if not is_leftmost.all():
                self.queue.push(rank, positions[~is_leftmost])
            return positions[is_leftmost]
        overlapping = self.after[positions[:-1]] == positions[1:]
        if overlapping.any():
            return positions[position_in_run(np.append(True, ~overlapping)) % 2 == 0]
        return positions

    def _enqueue(self, positions: np.ndarray) -> None:
        """Enqueue the mergeable pairs that start at the given positions."""
        ranks = self.vocabulary.merged(
            self.ids[positions], self.ids[self.after[positions]]
        )
        self.pair_rank[positions] = ranks
        mergeable = (ranks != NO_TOKEN).nonzero()[0]
        if not len(mergeable):
            return
        order = mergeable[ranks[mergeable].argsort()]
        positions, ranks = positions[order], ranks[order]
        starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]
        ):
            self.queue.push(rank, positions[start:end])
