"""Hashed text features as sparse rows."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from courtledger.llm.batches import (
    CHUNK_ROWS,
    to_list_array,
    lengths_to_offsets,
    records,
    sum_segments,
)

SPARSE_ROW_SCHEMA = "columns array<int>, values array<float>"

# The row index within a chunk and the hash bucket are packed into one 32-bit sort key.
MAX_BITS = 32 - (CHUNK_ROWS - 1).bit_length()

_SPACE = ord(" ")
_GOLDEN_RATIO_32 = np.uint32(0x9E3779B1)


class FeatureOccurrences(NamedTuple):
    """The row index and hash of each feature occurrence in a chunk of texts."""

    rows: np.ndarray
    hashes: np.ndarray


class SparseRows(NamedTuple):
    """A CSR sparse matrix; the ``columns`` and ``values`` of row i start at ``offsets[i]``."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def counting(
        cls, features: Iterable[FeatureOccurrences], n_rows: int, bits: int
    ) -> Self:
        """Build a matrix of per-text feature counts over ``2 ** bits`` hash buckets."""
        if bits > MAX_BITS or n_rows > CHUNK_ROWS:
            raise ValueError(
                f"At most {CHUNK_ROWS} texts and {MAX_BITS} bits fit into a key."
            )
        keys = np.concatenate(
            [
                rows << bits
                | (hashes >> 8 * hashes.itemsize - bits).astype(np.uint32, copy=False)
                for rows, hashes in features
            ]
        )
        keys.sort()
        is_boundary = np.ones(len(keys) + 1, bool)
        is_boundary[1:-1] = keys[1:] != keys[:-1]
        boundaries = np.flatnonzero(is_boundary)
        unique_keys = keys.take(boundaries[:-1])
        return cls(
            np.searchsorted(
                unique_keys >> bits, np.arange(n_rows + 1, dtype=np.uint32)
            ),
            (unique_keys & (1 << bits) - 1).view(np.int32),
            np.diff(boundaries).astype(np.float32),
        )

    @classmethod
    def from_arrow(cls, rows: pa.ChunkedArray) -> Self:
        """Build a matrix from any number of Arrow chunks; the inverse of :meth:`to_arrow`."""
        columns, values = rows.flatten()
        offsets = lengths_to_offsets(pc.list_value_length(columns).to_numpy())
        return cls(
            offsets,
            _flatten_to_numpy(columns, np.int32),
            _flatten_to_numpy(values, np.float32),
        )

    def to_arrow(self) -> pa.StructArray:
        """Convert the rows to an Arrow struct array matching ``SPARSE_ROW_SCHEMA``."""
        columns = self.columns.astype(np.int32)
        values = self.values.astype(np.float32)
        return records(
            columns=to_list_array(self.offsets, columns),
            values=to_list_array(self.offsets, values),
        )

    def row(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the column indices and values of one row."""
        span = slice(self.offsets[index], self.offsets[index + 1])
        return self.columns[span], self.values[span]

    def spread(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each per-row value once for every stored entry in that row."""
        return np.repeat(row_values, np.diff(self.offsets))

    def divided_by(self, divisors: np.ndarray) -> Self:
        """Divide each row by its corresponding divisor."""
        return self._replace(
            values=self.values / self.spread(divisors.astype(np.float32))
        )

    def renumbered(self, column_mapping: np.ndarray) -> Self:
        """Remap column indices, dropping columns that map to a negative index."""
        columns = column_mapping.take(self.columns)
        valid_idx = np.flatnonzero(columns >= 0)
        return type(self)(
            np.searchsorted(valid_idx, self.offsets),
            columns[valid_idx],
            self.values[valid_idx],
        )

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply by a dense vector or matrix."""
        return sum_segments(
            (matrix.take(self.columns, axis=0).T * self.values).T, self.offsets
        )


def _flatten_to_numpy(chunked_lists: pa.ChunkedArray, dtype: type) -> np.ndarray:
    arrays = (chunk.flatten().to_numpy() for chunk in chunked_lists.chunks)
    return np.concatenate([np.zeros(0, dtype), *arrays])


def character_ngrams(
    texts: pa.Array, sizes: range, within_words: bool = False
) -> Iterator[FeatureOccurrences]:
    """Yield hashed code point n-grams for each size in ``sizes``.

    Each text is padded with a space on both sides, and control characters are replaced by spaces.
    With ``within_words``, spaces occur only at the ends of an n-gram, marking word boundaries.
    """
    padded = [f" {text} " for text in texts.to_pylist()]
    code_points = np.maximum(
        np.frombuffer("".join(padded).encode("utf-32-le"), "<u4"), _SPACE
    )
    rows = np.repeat(
        np.arange(len(padded), dtype=np.uint32), [len(text) for text in padded]
    )
    hashes = np.zeros(len(code_points), np.uint32)
    is_valid = np.ones(len(code_points), bool)
    for size in range(1, sizes.stop):
        last_chars = code_points[size - 1 :]
        count = len(last_chars)
        hashes = ((hashes ^ hashes >> 15)[:count] + last_chars) * _GOLDEN_RATIO_32
        is_valid = is_valid[:count] & (rows[:count] == rows[size - 1 :])
        if size in sizes:
            yield FeatureOccurrences(rows[:count][is_valid], hashes[is_valid])
        if within_words and size > 1:
            is_valid = is_valid & (last_chars != _SPACE)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
