"""Word shingle sets and signatures for finding candidate similar pairs without false negatives."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from courtledger.llm.batches import lengths_to_offsets, segment_indices
from courtledger.llm.hashing import GOLDEN_RATIO_64, WordSpans, mix64


@dataclass(frozen=True)
class SimilaritySettings:
    """Shingle size and the minimum Jaccard similarity, in ``percent``, for two texts to match."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and percent must be from 1 to 100."
            )

    def holds(self, overlap, size, other_size):
        """Return whether sets with the given overlap and sizes meet the Jaccard threshold."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def largest_partner(self, size: int) -> int:
        """Return the maximum size of a set that can be similar to a set of ``size`` shingles."""
        return size * 100 // self.percent

    def most_differences(self, size: int) -> int:
        """Return the maximum Hamming distance between a set of this size and any similar set."""
        return self.largest_partner(size) - size

    @cached_property
    def band_starts(self) -> list[int]:
        """Lower bound of each size band. Similar sets fall in the same or adjacent bands."""
        starts = [1]
        while starts[-1] < 1 << 31:
            starts.append(
                max(self.largest_partner(starts[-1]), starts[-1] * 9 // 8) + 1
            )
        return starts


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than
    ``shingle_words`` words yields one shingle of all its words, or an empty set if it has none.
    """
    words = WordSpans.of(pc.ascii_lower(texts))
    word_counts = words.counts()
    word_hashes = words.hashes()
    shingle_counts = np.maximum(
        word_counts - shingle_words + 1, np.minimum(word_counts, 1)
    )
    text_indices, positions = segment_indices(shingle_counts)
    starts = words.offsets[text_indices] + positions
    text_lengths = word_counts[text_indices]
    hashes = word_hashes[starts]
    for offset in range(1, shingle_words):
        extended_hashes = mix64(hashes) + word_hashes.take(starts + offset, mode="clip")
        hashes = np.where(offset < text_lengths, extended_hashes, hashes)
    return [
        _sorted_distinct(segment)
        for segment in np.split(hashes, lengths_to_offsets(shingle_counts)[1:-1])
    ]


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    values.sort()
    is_duplicate = values[1:] == values[:-1]
    return (
        np.delete(values, np.flatnonzero(is_duplicate))
        if is_duplicate.any()
        else values
    )


def fingerprint(shingles: np.ndarray) -> bytes:
    """Return a 128-bit hash of the entire shingle set."""
    return xxhash.xxh3_128_digest(shingles.tobytes())


def signatures(
    shingles: np.ndarray, similarity: SimilaritySettings
) -> tuple[np.ndarray, int]:
    """Return a set's signatures and the minimum number it shares with any similar set.

    Shingles are hash-partitioned, and each signature is the hash of one partition. A shingle that
    differs between two sets changes at most one partition. So with at most d differences, if each
    set keeps its first d + q partitions under a common ordering, at least q signatures match. The
    largest partitions come first because they are the least likely to match by chance.

    The partition count depends on the *scale*, the bit length of the larger set's size. Signatures
    are generated for every scale at which the set could match one of equal or greater size.
    """
    size = len(shingles)
    if not size:
        return shingles, 1
    scales = range(size.bit_length(), similarity.largest_partner(size).bit_length() + 1)
    max_differences = similarity.most_differences(size)
    scale_signatures = [
        _largest_partition_signatures(shingles, scale, max_differences, similarity)
        for scale in scales
    ]
    return np.concatenate(scale_signatures), _min_shared_signatures(
        scales.start, similarity
    )


def _min_shared_signatures(scale: int, similarity: SimilaritySettings) -> int:
    return 1 + similarity.most_differences(1 << scale) // 6


def _largest_partition_signatures(
    shingles: np.ndarray,
    scale: int,
    max_differences: int,
    similarity: SimilaritySettings,
) -> np.ndarray:
    min_shared = _min_shared_signatures(scale, similarity)
    n_partitions = (similarity.most_differences(1 << scale) + min_shared) * 9 // 8
    partition_ids = ((shingles >> 32) * n_partitions >> 32).view(np.int64)
    partition_sizes = np.bincount(partition_ids, minlength=n_partitions)
    partition_hashes = (
        np.arange(n_partitions, dtype=np.uint64) + (scale << 40)
    ) * GOLDEN_RATIO_64
    np.add.at(partition_hashes, partition_ids, shingles)
    return partition_hashes[
        np.argsort(-partition_sizes, kind="stable")[: max_differences + min_shared]
    ]
