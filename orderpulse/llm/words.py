"""Vectorized word hashing for batches of texts."""

import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex

from orderpulse.llm.batches import iter_texts
from orderpulse.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

_CHARS_PER_CHUNK = 2**17
_SEPARATOR, _LETTER, _WORD_BY_ITSELF = range(3)
_CHAR_CLASS_PATTERNS = {
    _LETTER: r"[\p{L}\p{M}\p{N}]+",
    _WORD_BY_ITSELF: r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]+",
}
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


class HashedWords(NamedTuple):
    """Word hashes for a chunk starting at ``first_row``. Its i-th row maps to ``hashes[bounds[i]:bounds[i + 1]]``."""

    first_row: int
    hashes: np.ndarray
    bounds: np.ndarray


class WordHasher:
    """Split text into words and hash them case-insensitively.

    A word is a run of letters and digits, or a single character in scripts written without spaces.
    """

    def __init__(self):
        all_chars = (
            np.arange(sys.maxunicode + 1, dtype="<u4")
            .tobytes()
            .decode("utf-32-le", "surrogatepass")
        )
        self._ranges = [
            (char_class, *match.span())
            for char_class, pattern in _CHAR_CLASS_PATTERNS.items()
            for match in regex.finditer(pattern, all_chars)
        ]

    def read(self, texts: pa.Array) -> Iterator[HashedWords]:
        """Yield word hashes for all rows, in chunks of whole texts sized to fit in the CPU cache."""
        class_lookup = np.zeros(sys.maxunicode + 1, np.uint8)
        for char_class, start, end in self._ranges:
            class_lookup[start:end] = char_class
        chunk, char_count = [], 0
        for row_number, text in enumerate(iter_texts(texts), start=1):
            chunk.append(text.casefold())
            char_count += len(text)
            if char_count >= _CHARS_PER_CHUNK or row_number == len(texts):
                yield HashedWords(
                    row_number - len(chunk), *_hash_words(chunk, class_lookup)
                )
                chunk, char_count = [], 0


def hash_ngrams(hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Hash the n-gram at ascending ``offsets`` from each word position. The offsets themselves are not hashed."""
    ngram_count = max(len(hashes) - offsets[-1], 0)
    ngram_hashes = np.zeros(ngram_count, np.uint64)
    for offset in offsets:
        ngram_hashes = ngram_hashes * _GOLDEN_RATIO_64 + hashes[
            offset : offset + ngram_count
        ].view(np.uint64)
    return ngram_hashes.view(np.int64)


def _hash_words(
    texts: list[str], class_lookup: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    code_points = np.frombuffer(" ".join(["", *texts]).encode("utf-32-le"), "<u4")
    char_classes = class_lookup.take(code_points)
    word_starts = (
        np.flatnonzero(
            (char_classes[1:] == _WORD_BY_ITSELF)
            | (char_classes[1:] == _LETTER) & (char_classes[:-1] != _LETTER)
        )
        + 1
    )
    bounds = np.searchsorted(
        word_starts, np.cumsum([0, *(len(text) + 1 for text in texts)])
    )
    if not len(word_starts):
        return np.zeros(0, np.int64), bounds
    # A word's hash is the sum of its hashed (position, character) pairs; separators hash to zero.
    terms = np.arange(len(code_points), dtype=np.uint64)
    terms[word_starts[0] :] -= np.repeat(
        word_starts.view(np.uint64), np.diff(word_starts, append=len(code_points))
    )
    terms <<= np.uint64(21)
    terms += code_points
    terms *= char_classes != _SEPARATOR
    for _ in range(2):
        terms *= _GOLDEN_RATIO_64
        terms ^= terms >> np.uint64(29)
    return np.add.reduceat(terms, word_starts).view(np.int64), bounds
