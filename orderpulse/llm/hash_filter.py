"""A Bloom filter over 64-bit hashes, built with Spark and queried inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

_BITS_PER_HASH = 64
# Caps the filter at 32 MB. Exceeding its capacity raises the false positive rate but never causes false negatives.
_MAX_ADDRESS_BITS = 28
_PROBE_MULTIPLIERS = np.random.default_rng(0).integers(
    2**64, size=6, dtype=np.uint64
) | np.uint64(1)


@dataclass(frozen=True)
class BloomFilter:
    """A memory-bounded set of hashes with a false positive rate of about one in two million."""

    bits: np.ndarray

    @classmethod
    def of(cls, hashes: DataFrame) -> BloomFilter:
        """Build a filter from a DataFrame with a single column of longs."""
        address_bits = min(
            max(hashes.count() * _BITS_PER_HASH, 2**16).bit_length(), _MAX_ADDRESS_BITS
        )

        def emit_bit_indices(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                bit_indices = [
                    _compute_bit_indices(batch[0].to_numpy(), multiplier, address_bits)
                    for multiplier in _PROBE_MULTIPLIERS
                ]
                yield pa.record_batch([np.concatenate(bit_indices)], ["address"])

        nonzero_words = (
            hashes.mapInArrow(emit_bit_indices, "address long")
            .groupBy(F.expr("address DIV 64 AS word"))
            .agg(F.expr("bit_or(shiftleft(1L, int(address % 64))) AS bits"))
            .toArrow()
        )
        words = np.zeros(2**address_bits // 64, "<i8")
        words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(words.view(np.uint8))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the positions of the hashes that may be in the set."""
        positions = np.arange(len(hashes))
        for multiplier in _PROBE_MULTIPLIERS:
            bit_indices = _compute_bit_indices(
                hashes, multiplier, len(self.bits).bit_length() + 2
            )
            hits = np.flatnonzero(
                self.bits[bit_indices >> 3] >> (bit_indices & 7).astype(np.uint8) & 1
            )
            positions, hashes = positions[hits], hashes[hits]
        return positions


def _compute_bit_indices(
    hashes: np.ndarray, multiplier: np.uint64, address_bits: int
) -> np.ndarray:
    return (hashes.view(np.uint64) * multiplier >> np.uint64(64 - address_bits)).view(
        np.int64
    )
