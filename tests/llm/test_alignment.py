"""Test sequence alignment against the textbook dynamic programming recurrences."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from orderpulse.llm.alignment import compute_lcs_mask, smith_waterman

sequences = st.lists(st.integers(0, 4), max_size=25).map(
    lambda values: np.array(values, np.int64)
)


def best_alignment_score(left, right, recurrence):
    scores = np.zeros((len(left) + 1, len(right) + 1), int)
    for i, j in np.ndindex(len(left), len(right)):
        scores[i + 1, j + 1] = recurrence(
            left[i] == right[j], scores[i, j], max(scores[i, j + 1], scores[i + 1, j])
        )
    return scores.max()


@settings(max_examples=300)
@given(sequences, sequences)
def test_lcs_mask_selects_a_longest_common_subsequence(left, right):
    subsequence = left[compute_lcs_mask(left, right)]
    right_iter = iter(right)
    assert all(value in right_iter for value in subsequence)
    assert len(subsequence) == best_alignment_score(
        left,
        right,
        lambda is_match, diagonal, adjacent: max(diagonal + is_match, adjacent),
    )


@settings(max_examples=300)
@given(sequences, sequences)
def test_smith_waterman_returns_optimal_score(left, right):
    expected = best_alignment_score(
        left,
        right,
        lambda is_match, diagonal, adjacent: max(
            0, diagonal + (2 if is_match else -1), adjacent - 1
        ),
    )
    assert smith_waterman(left, right) == expected


def test_moved_segments_are_penalized_and_not_double_counted():
    first, second, third = np.split(np.arange(30), 3)
    assert (
        smith_waterman(np.arange(30), np.concatenate([third, second, first]), move=8)
        == 60 - 2 * 8
    )
    assert (
        smith_waterman(np.tile(first, 3), first, move=8)
        == smith_waterman(first, np.tile(first, 3), move=8)
        == 20
    )


@settings(max_examples=300)
@given(sequences, sequences)
def test_score_with_moves_is_bounded_by_base_score_and_overlap(left, right):
    overlap = np.minimum(
        np.bincount(left, minlength=5), np.bincount(right, minlength=5)
    ).sum()
    assert (
        smith_waterman(left, right)
        <= smith_waterman(left, right, move=1)
        <= 2 * overlap
    )
