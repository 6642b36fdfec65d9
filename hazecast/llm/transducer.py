"""A deterministic token-counting transducer compiled from a SentencePiece BPE vocabulary.

Each state represents the pending text: the input since the last token boundary that further input cannot
change. A transition consumes one character and emits the number of tokens it finalizes. Few of the possible
states occur in practice, so transitions are compiled lazily on first use.

A barrier is a pair of adjacent characters that appears in no token. At a barrier, the pending text is flushed
and the state resets. A state's row therefore needs slots only for the characters that can follow its last
character within a token. A state's id is the offset of its row in a flat transition table.
"""

import sys
from collections.abc import Mapping
from itertools import pairwise

import numpy as np

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
MAX_TABLE_SLOTS = 1 << 24

START = 0
PADDING = 0
_UNCOMPILED = -1
# Symbol 0 is padding. Symbols 1 to 4 represent characters that never merge; the symbol is their token count.
_BYTE_FALLBACK_SYMBOLS = "".join(chr(0xD800 + num_tokens) for num_tokens in range(5))


class Transducer:
    """Counts tokens under BPE with byte fallback. The highest-scoring pair merges first; ties go to the leftmost."""

    def __init__(self, scores: Mapping[str, float]):
        self._scores = dict(scores)
        self._unfinished = {
            piece[:end] for piece in scores for end in range(len(piece))
        } | {""}
        pairs = sorted({pair for piece in scores for pair in pairwise(piece)})
        self._alphabet = _BYTE_FALLBACK_SYMBOLS + "".join(
            sorted({char for pair in pairs for char in pair})
        )

        utf8_lengths = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], np.arange(sys.maxunicode + 1), "right"
        )
        self.symbol_of = utf8_lengths.astype(np.min_scalar_type(len(self._alphabet)))
        self.symbol_of[[ord(piece) for piece in scores if len(piece) == 1]] = 1
        self.symbol_of[list(map(ord, self._alphabet))] = np.arange(len(self._alphabet))
        self.symbol_of[ord(" ")] = self.symbol_of[ord(SPACE_MARK)]

        self._followers = dict.fromkeys(self._alphabet, 0)
        self._slot_of = np.zeros((len(self._alphabet),) * 2, self.symbol_of.dtype)
        for first, second in pairs:
            self._followers[first] += 1
            self._slot_of[self.symbol_of[ord(first)], self.symbol_of[ord(second)]] = (
                self._followers[first]
            )
        self._reset()

    def is_barrier(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the symbol pairs that are never adjacent within a token."""
        return self._slot_of[left, right] == 0

    def run(
        self, states: np.ndarray, previous: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume each row of `symbols`, given its state and `previous` symbol. Return exit states and token counts."""
        counts = np.zeros(len(states), np.int64)
        for current in np.ascontiguousarray(symbols.T):
            slots = self._slot_of[previous, current]
            counts += self._emitted[states] * (slots == 0)
            slots = np.where(
                (slots == 0) | (states == START), current + np.int32(1), states + slots
            )
            targets = self._targets[slots]
            if len(misses := np.flatnonzero(targets == _UNCOMPILED)):
                misses = misses[np.unique(slots[misses], return_index=True)[1]]
                for slot, state, symbol in zip(
                    slots[misses].tolist(),
                    states[misses].tolist(),
                    current[misses].tolist(),
                ):
                    self._compile(
                        slot, state if slot > len(self._alphabet) else START, symbol
                    )
                targets = self._targets[slots]
            counts += self._emitted[slots]
            states, previous = targets, current
        return states, counts

    def trim(self) -> None:
        """Reset the transition table if it exceeds `MAX_TABLE_SLOTS`, invalidating previously returned state ids."""
        if self._used > MAX_TABLE_SLOTS:
            self._reset()

    def _reset(self) -> None:
        self._state_of, self._pending = {"": START}, {START: ""}
        self._known_boundaries = {"": 1}
        self._used = 1 + len(self._alphabet)
        self._targets = np.full(self._used, _UNCOMPILED, np.int32)
        self._emitted = np.zeros(self._used, np.int16)

    def _compile(self, slot: int, state: int, symbol: int) -> None:
        text = self._pending[state] + self._alphabet[symbol]
        # For any continuation, a token starts at some position where the remaining text is a proper token prefix,
        # and the text before it is tokenized independently. Boundaries shared by all such cases are final.
        final_boundaries = -1
        for start in range(len(text) + 1):
            if text[start:] in self._unfinished:
                final_boundaries &= self._boundaries(text[:start])
        last_boundary = final_boundaries.bit_length() - 1
        target = self._state(text[last_boundary:])
        self._targets[slot], self._emitted[slot] = target, self._count(
            text[:last_boundary]
        )

    def _state(self, pending: str) -> int:
        """Get or create the state for a pending text. Slot 0 of its row stores the token count emitted on flush."""
        if pending not in self._state_of:
            state = self._state_of[pending] = self._used
            self._pending[state] = pending
            self._used += 1 + self._followers[pending[-1]]
            if self._used > len(self._targets):
                pad_width = (0, self._used + self._used // 4 - len(self._targets))
                self._targets = np.pad(
                    self._targets, pad_width, constant_values=_UNCOMPILED
                )
                self._emitted = np.pad(self._emitted, pad_width)
            self._emitted[state] = self._count(pending)
        return self._state_of[pending]

    def _count(self, text: str) -> int:
        if len(text) == 1 and text in _BYTE_FALLBACK_SYMBOLS:
            return _BYTE_FALLBACK_SYMBOLS.index(text)
        return self._boundaries(text).bit_count() - 1

    def _boundaries(self, text: str) -> int:
        """Return the token boundaries of a short text as a bitmask."""
        if text not in self._known_boundaries:
            offsets = list(range(len(text) + 1))
            no_merge_score = -np.inf
            while len(offsets) > 2:
                scores = [
                    self._scores.get(text[start:stop], no_merge_score)
                    for start, stop in zip(offsets, offsets[2:])
                ]
                if (best_score := max(scores)) == no_merge_score:
                    break
                del offsets[scores.index(best_score) + 1]
            self._known_boundaries[text] = sum(1 << offset for offset in offsets)
        return self._known_boundaries[text]
