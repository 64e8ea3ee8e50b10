"""Aligning two sequences of integers, inside a task."""

import math

import numpy as np

from orderpulse.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

MATCH, MISMATCH, GAP = 2, -1, 1


def compute_lcs_mask(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Mark the elements of ``left`` that form a longest common subsequence with ``right``.

    This is Hirschberg's method, which needs linear memory, over bit-parallel rows.
    """
    marked = np.zeros(len(left), bool)
    shared = set(left.tolist()) & set(right.tolist())
    places = np.flatnonzero([value in shared for value in left.tolist()])
    pending = [
        (places, right[np.array([value in shared for value in right.tolist()], bool)])
    ]
    while pending:
        places, other = pending.pop()
        own = left[places]
        if np.array_equal(own, other) or len(own) == 1 and own[0] in other:
            marked[places] = True
        elif len(own) > 1 and len(other):
            middle = len(own) // 2
            through = (
                _compute_lcs_lengths(own[:middle], other)
                + _compute_lcs_lengths(own[middle:][::-1], other[::-1].copy())[::-1]
            )
            cut = through.argmax()
            pending += [(places[:middle], other[:cut]), (places[middle:], other[cut:])]
    return marked


def smith_waterman(
    query: np.ndarray, passage: np.ndarray, move: float = math.inf
) -> int:
    """The score of the best local alignment: 2 per equal element, -1 per changed, inserted or missing one.

    With a penalty for a ``move``, the elements outside that alignment are aligned again, and so on. Each further
    alignment adds what it scores beyond the penalty, so parts count in any order but no element counts twice.
    """
    gains = np.where(query[:, None] == passage, MATCH, MISMATCH)
    scores = _compute_local_alignment_scores(gains)
    total = scores.max()
    while scores.max() > move and total + move < MATCH * len(query):
        row, column = np.unravel_index(scores.argmax(), scores.shape)
        backwards = _compute_local_alignment_scores(np.flip(gains[:row, :column]))
        height, width = np.unravel_index(backwards.argmax(), backwards.shape)
        gains[row - height : row] = gains[:, column - width : column] = MISMATCH
        scores = _compute_local_alignment_scores(gains)
        total += max(scores.max() - move, 0)
    return int(total)


def _compute_local_alignment_scores(gains: np.ndarray) -> np.ndarray:
    """For each pair of prefixes, the empty ones first, the score of the best alignment that ends where they do."""
    ramp = GAP * np.arange(gains.shape[1])
    scores = np.zeros(np.add(gains.shape, 1), np.int64)
    for above, row, gain in zip(scores, scores[1:], gains):
        entering = np.maximum(np.maximum(above[:-1] + gain, above[1:] - GAP), 0)
        # With a linear penalty, the best gap from the left is a running maximum.
        row[1:] = np.maximum.accumulate(entering + ramp) - ramp
    return scores


def _compute_lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The length of the longest common subsequence of ``left`` with each prefix of ``right``, the empty one first."""
    row = full = (1 << len(right)) - 1
    for value in left:
        matched = row & int.from_bytes(
            np.packbits(right == value, bitorder="little").tobytes(), "little"
        )
        row = ((row + matched) | (row - matched)) & full
    rises = np.frombuffer(
        (row ^ full).to_bytes((len(right) + 7) // 8, "little"), np.uint8
    )
    return np.concatenate(
        [
            [0],
            np.unpackbits(rises, count=len(right), bitorder="little").cumsum(
                dtype=np.int64
            ),
        ]
    )
