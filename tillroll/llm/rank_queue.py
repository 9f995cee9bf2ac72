"""A constant-time priority queue for small integer ranks."""

from itertools import pairwise

import numpy as np

_WORD_BITS = 64


class RankQueue:
    """A bucket queue of positions keyed by rank, indexed by a hierarchical bitmap.

    The bottom level sets a bit for each non-empty bucket. Each higher level sets a bit for each
    nonzero word in the level below, so finding the minimum rank takes one find-first-set per level,
    starting from the single root word. Three levels cover 262,144 ranks.
    """

    def __init__(self, rank_count: int) -> None:
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels = [[0] * -(-rank_count // _WORD_BITS)]
        while len(self._levels[-1]) > 1:
            self._levels.append([0] * -(-len(self._levels[-1]) // _WORD_BITS))

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank."""
        if not len(ranks):
            return
        order = ranks.argsort()
        ranks, positions = ranks[order], positions[order]
        starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, (start, stop) in zip(
            ranks[starts].tolist(), pairwise([*starts, len(ranks)])
        ):
            if rank not in self._buckets:
                self._open(rank)
            self._buckets[rank].append(positions[start:stop])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove and return the lowest rank and all its positions, in no particular order."""
        rank = 0
        for level in reversed(self._levels):
            word = level[rank]
            rank = rank * _WORD_BITS + (word & -word).bit_length() - 1
        index = rank
        for level in self._levels:
            index, bit = divmod(index, _WORD_BITS)
            level[index] ^= 1 << bit
            if level[index]:
                break
        return rank, np.concatenate(self._buckets.pop(rank))

    def _open(self, rank: int) -> None:
        self._buckets[rank] = []
        index = rank
        for level in self._levels:
            index, bit = divmod(index, _WORD_BITS)
            level[index] |= 1 << bit
