"""Vectorized word tokenization and hashing for batches of texts."""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from courtledger.llm.batches import (
    get_byte_buffers,
    lengths_to_offsets,
    segment_indices,
)

# Lookup table of the bytes allowed in a word: everything except ASCII whitespace.
NOT_SPACE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading it in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    block_counts = np.maximum((lengths + 7) >> 3, 1)
    span_idx, block_idx = segment_indices(block_counts)
    bytes_left = lengths[span_idx] - 8 * block_idx
    blocks = (
        uint64_view[starts[span_idx] + 8 * block_idx]
        & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
    )
    block_hashes = mix64(mix64(blocks) + bytes_left.astype(np.uint64) * GOLDEN_RATIO_64)
    return np.add.reduceat(block_hashes, lengths_to_offsets(block_counts)[:-1])


def hash_values(values: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each value in a string or binary array."""
    data, offsets = get_byte_buffers(values)
    return hash_spans(data, offsets[:-1], np.diff(offsets))


class WordSpans(NamedTuple):
    """Words stored as byte spans of ``data``; the spans of text i start at index ``offsets[i]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_byte_mask: np.ndarray = NOT_SPACE) -> Self:
        """Tokenize texts into maximal runs of the bytes allowed by ``word_byte_mask``."""
        data, text_offsets = get_byte_buffers(texts)
        in_word = word_byte_mask.take(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(data, starts, ends - starts, np.searchsorted(starts, text_offsets))

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """Return the row index of each word's source text."""
        return np.repeat(
            np.arange(len(self.offsets) - 1, dtype=np.uint32), self.counts()
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.lengths)
