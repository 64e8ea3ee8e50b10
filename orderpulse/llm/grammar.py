"""Re-Pair grammar compression of one shard of token ids (Larsson and Moffat, "Off-line dictionary-based
compression", 2000), with random access.

The original algorithm replaces one pair at a time. Here each pass replaces every frequent pair that is more frequent
than the pairs it overlaps, which gives nearly the same order and can be vectorized with NumPy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from orderpulse.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

MARK_INTERVAL = 256
# A rule costs about three symbols of storage, and each use saves one.
_MIN_PAIR_COUNT = 4
_MIN_GAIN_PER_PASS = 0.02


@dataclass(frozen=True)
class Grammar:
    """A compressed sequence. Symbols below ``len(terminals)`` map to token ids; the rest expand to symbol pairs."""

    terminals: np.ndarray
    """Distinct token ids in ascending order."""
    rules: np.ndarray
    """Left and right symbols of each nonterminal, interleaved."""
    lengths: np.ndarray
    """Number of tokens that each symbol expands to."""
    sequence: np.ndarray
    marks: np.ndarray
    """Token offset of every ``MARK_INTERVAL``-th symbol in the sequence."""

    @classmethod
    def of(cls, token_ids: np.ndarray) -> Grammar:
        """Compress a non-empty array of non-negative token ids."""
        present = np.bincount(token_ids) > 0
        sequence = (present.cumsum() - 1)[token_ids]
        rules = [np.zeros((0, 2), np.int64)]
        lengths = np.ones(present.sum(), np.int64)
        while len(sequence) >= 2 * _MIN_PAIR_COUNT:
            prev_length = len(sequence)
            sequence, pairs = _replace_pairs(sequence, len(lengths))
            rules.append(pairs)
            lengths = np.concatenate([lengths, lengths[pairs].sum(axis=1)])
            if len(sequence) > (1 - _MIN_GAIN_PER_PASS) * prev_length:
                break
        spans = np.add.reduceat(
            lengths[sequence], np.arange(0, len(sequence), MARK_INTERVAL)
        )
        return cls(
            np.flatnonzero(present),
            np.concatenate(rules).ravel(),
            lengths,
            sequence,
            spans.cumsum() - spans,
        )

    def ids(self, start: int, end: int) -> np.ndarray:
        """Decode the token ids in ``[start, end)``, expanding only the symbols that overlap this range."""
        if start >= end:
            return self.terminals[:0]
        first, last = np.searchsorted(self.marks, [start, end - 1], side="right")
        symbols = self.sequence[(first - 1) * MARK_INTERVAL : last * MARK_INTERVAL]
        offset = int(self.marks[first - 1])
        ends = offset + self.lengths[symbols].cumsum(dtype=np.int64)
        first, last = np.searchsorted(ends, [start, end - 1], side="right")
        boundary_parts = [
            self._part(symbols[i], int(ends[i]), start, end)
            for i in sorted({first, last})
        ]
        return self.terminals[
            self._expand(
                np.concatenate(
                    [boundary_parts[0], symbols[first + 1 : last], *boundary_parts[1:]]
                )
            )
        ]

    def _part(self, symbol: int, symbol_end: int, start: int, end: int) -> np.ndarray:
        """Return the largest symbols in the parse tree of ``symbol`` that lie entirely within ``[start, end)``."""
        contained, stack = [], [(int(symbol), symbol_end)]
        while stack:
            symbol, symbol_end = stack.pop()
            symbol_start = symbol_end - int(self.lengths[symbol])
            if start <= symbol_start and symbol_end <= end:
                contained.append(symbol)
            elif start < symbol_end and symbol_start < end:
                left, right = self.rules.reshape(-1, 2)[
                    symbol - len(self.terminals)
                ].tolist()
                stack += [
                    (right, symbol_end),
                    (left, symbol_end - int(self.lengths[right])),
                ]
        return np.array(contained, np.int64)

    def _expand(self, symbols: np.ndarray) -> np.ndarray:
        """Expand symbols to terminals, one grammar level per pass, writing each symbol at its output offset."""
        lengths = self.lengths.astype(np.int64)
        pairs = self.rules.astype(np.int64).reshape(-1, 2).T.copy()
        ends = lengths.take(symbols).cumsum()
        expanded = np.empty(ends[-1], np.int64)
        offsets = np.concatenate([[0], ends[:-1]])
        while len(symbols):
            expanded[offsets] = symbols
            nonterminal_indices = np.flatnonzero(symbols >= len(self.terminals))
            left, right = pairs.take(
                symbols.take(nonterminal_indices) - len(self.terminals), axis=1
            )
            offsets = offsets.take(nonterminal_indices)
            symbols = np.concatenate([left, right])
            offsets = np.concatenate([offsets, offsets + lengths.take(left)])
        return expanded


def _replace_pairs(
    sequence: np.ndarray, num_symbols: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run one replacement pass. Return the shortened sequence and the new rules, numbered from ``num_symbols``."""
    pairs, pair_ids, counts = _unique_with_counts(
        sequence[:-1] * num_symbols + sequence[1:], num_symbols**2
    )
    # Break ties by hash so that a long repeat, whose pairs are all equally frequent, shrinks by a third per pass.
    pair_priority = np.where(
        counts >= _MIN_PAIR_COUNT,
        counts << 32 | np.arange(len(pairs)) * 0x9E3779B1 & 0xFFFFFFFF,
        0,
    )
    position_priority = pair_priority.take(pair_ids)
    selected = position_priority > 0
    selected[1:] &= position_priority[1:] >= position_priority[:-1]
    selected[:-1] &= position_priority[:-1] >= position_priority[1:]
    # Selected pairs can overlap only within a run of one symbol; deselect every second one.
    overlaps = np.flatnonzero(selected[:-1] & selected[1:])
    selected[overlaps | 1] = False

    positions = np.flatnonzero(selected)
    pair_ids = pair_ids.take(positions)
    # A pair that lost a few occurrences to higher-priority neighbours still offsets the cost of its rule.
    has_rule = np.bincount(pair_ids, minlength=len(pairs)) >= _MIN_PAIR_COUNT - 1
    replace_indices = np.flatnonzero(has_rule.take(pair_ids))
    positions = positions.take(replace_indices)
    sequence[positions] = (has_rule.cumsum() + num_symbols - 1).take(
        pair_ids.take(replace_indices)
    )
    keep_mask = np.ones(len(sequence), bool)
    keep_mask[positions + 1] = False
    return sequence.compress(keep_mask), np.column_stack(
        np.divmod(pairs[has_rule], num_symbols)
    )


def _unique_with_counts(
    keys: np.ndarray, upper_bound: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like ``np.unique`` with inverse and counts, but several times faster by sorting packed (key, position) values."""
    position_bits = len(keys).bit_length()
    if upper_bound.bit_length() + position_bits > 63:
        return np.unique(keys, return_inverse=True, return_counts=True)
    keys <<= position_bits
    keys |= np.arange(len(keys))
    keys.sort()
    positions = keys & (1 << position_bits) - 1
    keys >>= position_bits
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    counts = np.diff(starts, append=len(keys))
    inverse = np.empty(len(keys), np.int64)
    inverse[positions] = np.repeat(np.arange(len(starts)), counts)
    return keys.take(starts), inverse, counts
