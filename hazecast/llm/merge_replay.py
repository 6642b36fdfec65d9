"""Vectorized BPE merges, applied in rank order to a whole batch of words at once."""

from collections.abc import Mapping
from heapq import heappop, heappush

import numpy as np

from hazecast.llm.arrays import TOKEN_ID, lengths_to_offsets

_NONE = -1


class MergeRules:
    """Lookup table from token pairs to merged tokens. A token's id is also the rank of the merge that produces it."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        rules = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs, self._ranks = np.array(
            [*rules, (np.iinfo(np.int64).max, _NONE)]
        ).T.copy()

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or -1 if it has no merge rule."""
        pairs = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[indices] == pairs, self._ranks[indices], _NONE)


class MergeReplay:
    """Applies merges to words stored as linked lists of byte positions, using a pair-to-positions inverted index.

    The index is keyed by merge rank. Each merge visits only its own positions and indexes the two new pairs
    adjacent to each. Stale entries are skipped lazily when their rank is popped from the heap.
    """

    def __init__(self, rules: MergeRules, data: np.ndarray, offsets: np.ndarray):
        self._rules, self._offsets = rules, offsets
        # Position -1 is a sentinel with no token. Both ends of every word link to it.
        self._token = np.append(rules.byte_ids[data], np.int32(_NONE))
        self._after = np.arange(1, len(data) + 2, dtype=np.int32)
        self._before = self._after - 2
        self._after[offsets[1:] - 1] = self._before[offsets[:-1]] = _NONE
        self._pair_rank = np.full_like(self._token, _NONE)
        self._positions: dict[int, list[np.ndarray]] = {}
        self._due: list[int] = []
        self._post(np.arange(len(data), dtype=np.int32))

    def run(self) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges and return the flattened token ids with their word offsets."""
        while self._due:
            rank = heappop(self._due)
            positions = np.concatenate(self._positions.pop(rank))
            positions = positions[self._pair_rank[positions] == rank]
            if len(positions):
                self._merge(self._leftmost(np.sort(positions)), rank)
        is_token = self._token != _NONE
        return (
            self._token[is_token].astype(TOKEN_ID),
            lengths_to_offsets(is_token)[self._offsets],
        )

    def _leftmost(self, positions: np.ndarray) -> np.ndarray:
        """Resolve overlapping pairs, as in "aaaaa", by keeping every other one starting from the left."""
        overlaps = self._after[positions[:-1]] == positions[1:]
        if not overlaps.any():
            return positions
        index = np.arange(len(positions))
        run_start = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, index)
        )
        return positions[(index - run_start) % 2 == 0]

    def _merge(self, positions: np.ndarray, rank: int) -> None:
        right_positions = self._after[positions]
        self._token[positions] = rank
        self._token[right_positions] = self._pair_rank[right_positions] = _NONE
        self._after[positions] = following = self._after[right_positions]
        self._before[following] = positions
        preceding = self._before[positions]
        preceding = preceding[(preceding != _NONE) & (self._token[preceding] != rank)]
        self._post(np.concatenate((preceding, positions)))

    def _post(self, positions: np.ndarray) -> None:
        ranks = self._rules.rank_of(
            self._token[positions], self._token[self._after[positions]]
        )
        self._pair_rank[positions] = ranks
        entries = np.sort((ranks << 32 | positions)[ranks != _NONE])
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        starts = np.flatnonzero(np.diff(ranks, prepend=_NONE)).tolist()
        for rank, start, stop in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]
        ):
            if rank not in self._positions:
                heappush(self._due, rank)
            self._positions.setdefault(rank, []).append(positions[start:stop])
