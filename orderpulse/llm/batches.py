"""Reading Arrow batches inside tasks without holding a second copy of them."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from orderpulse.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)


def iter_slices(
    rows: pa.RecordBatch | pa.Array, size: int
) -> Iterator[pa.RecordBatch | pa.Array]:
    """Consecutive views of at most ``size`` rows."""
    return (rows.slice(start, size) for start in range(0, len(rows), size))


def iter_encoded_texts(column: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text; null is empty."""
    return (
        text or b""
        for part in iter_slices(column, 64)
        for text in part.cast(pa.large_binary()).to_pylist()
    )


def iter_texts(column: pa.Array) -> Iterator[str]:
    """Each text as a string; null is empty, and bytes that are no UTF-8 become U+FFFD."""
    return (text.decode(errors="replace") for text in iter_encoded_texts(column))


def iter_numeric_arrays(column: pa.ListArray) -> Iterator[np.ndarray]:
    """Each list of a column of non-null numbers as a view."""
    values = column.values.to_numpy()
    offsets = column.offsets.to_numpy()
    return (values[start:end] for start, end in zip(offsets, offsets[1:]))


def normalize_embeddings(embeddings: pa.ListArray, width: int) -> np.ndarray:
    """Non-zero vectors scaled to length one in double precision, then cut or padded to ``width`` components."""
    lengths = embeddings.value_lengths().to_numpy()
    starts = lengths.cumsum() - lengths
    row = np.repeat(np.arange(len(lengths)), lengths)
    values = embeddings.flatten().to_numpy().astype(np.float64)
    # Scaling by the largest component first keeps the squares from overflowing.
    values /= np.maximum.reduceat(np.abs(values), starts)[row]
    values /= np.sqrt(np.add.reduceat(values**2, starts))[row]
    column = np.arange(len(values)) - starts[row]
    matrix = np.zeros((len(lengths), width))
    matrix[row[column < width], column[column < width]] = values[column < width]
    return matrix
