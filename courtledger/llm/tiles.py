"""Compare shingle sets within a tile: prune with bitmap bounds, then compute exact intersections.

The bound is the bitmap filter of Sandes, Teodoro and Melo (Information Systems 88, 2020).
"""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

from courtledger.llm.batches import lengths_to_offsets, sum_segments, segment_indices
from courtledger.llm.shingle_sets import SimilaritySettings

TILE_RESULT_SCHEMA = "doc_id bigint, root bigint, links bigint"


class Tile:
    """Sorted shingle sets of roughly equal size, stored in one contiguous array."""

    def __init__(self, sets: pa.ListArray):
        self.sizes = sets.value_lengths().to_numpy().astype(np.int64)
        self._shingles = sets.flatten().to_numpy()

    @cached_property
    def _bitmaps(self) -> np.ndarray:
        """Per-set XOR bitmaps with 1-2 bits per shingle; each shingle flips the bit it hashes to."""
        n_words = 1 << (int(self.sizes.max()) >> 6).bit_length()
        bitmaps = np.zeros(len(self.sizes) * n_words, np.uint64)
        bitmap_offsets = np.repeat(np.arange(0, len(bitmaps), n_words), self.sizes)
        bit_masks = np.uint64(1) << (self._shingles & 63).view(np.uint64)
        np.bitwise_xor.at(
            bitmaps, bitmap_offsets + (self._shingles >> 6 & n_words - 1), bit_masks
        )
        return bitmaps.reshape(-1, n_words)

    @cached_property
    def _departures(self) -> tuple[np.ndarray, np.ndarray]:
        """Each set's sorted symmetric difference from the majority shingles, as (values, offsets).

        Two sets differ exactly where these deltas do, and the deltas are small for near-duplicates.
        """
        unique_shingles, counts = np.unique(self._shingles, return_counts=True)
        majority = unique_shingles[2 * counts > len(self.sizes)]
        sets = np.split(self._shingles, lengths_to_offsets(self.sizes)[1:-1])
        deltas = [
            np.setxor1d(shingles, majority, assume_unique=True) for shingles in sets
        ]
        return np.concatenate(deltas), lengths_to_offsets(
            [len(delta) for delta in deltas]
        )

    def overlap_bounds(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return an upper bound on the intersection size of set ``row`` with each candidate.

        Each differing bitmap bit implies at least one differing shingle.
        """
        differing_bits = np.bitwise_count(
            self._bitmaps[candidates] ^ self._bitmaps[row]
        )
        return (
            self.sizes[row]
            + self.sizes[candidates]
            - differing_bits.sum(axis=1, dtype=np.int64)
        ) // 2

    def overlaps(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the exact intersection size of set ``row`` with each candidate."""
        values, offsets = self._departures
        row_delta = values[offsets[row] : offsets[row + 1]]
        lengths = offsets[candidates + 1] - offsets[candidates]
        differences = len(row_delta) + lengths
        if len(row_delta):
            segment_ids, positions = segment_indices(lengths)
            candidate_deltas = values[offsets[candidates][segment_ids] + positions]
            is_shared = (
                row_delta.take(
                    np.searchsorted(row_delta, candidate_deltas), mode="clip"
                )
                == candidate_deltas
            )
            differences -= 2 * sum_segments(
                is_shared, lengths_to_offsets(lengths)
            ).astype(np.int64)
        return (self.sizes[row] + self.sizes[candidates] - differences) // 2

    def similar(
        self, n_left: int, is_self_join: bool, similarity: SimilaritySettings
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (row, matching rows) for each of the first ``n_left`` sets that has a match.

        Candidates are the sets from index ``n_left`` onward, or all later sets in a self-join.
        """
        sizes = self.sizes
        for row in range(n_left):
            candidates = np.arange(row + 1 if is_self_join else n_left, len(sizes))
            for overlap_fn in (self.overlap_bounds, self.overlaps):
                if len(candidates):
                    overlap = overlap_fn(row, candidates)
                    candidates = candidates[
                        similarity.holds(overlap, sizes[row], sizes[candidates])
                    ]
            if len(candidates):
                yield row, candidates


def compare(
    members: pa.Table, is_self_join: bool, similarity: SimilaritySettings
) -> pa.Table:
    """Find connected components of similar sets across two cells, or within one in a self-join.

    ``members`` has columns doc_id, copies, is_right and shingles. Pairs are never emitted. Instead,
    each matched set produces one ``TILE_RESULT_SCHEMA`` row with the smallest ID in its component
    within this tile and the number of documents its matches represent.
    """
    members = members.sort_by("is_right")
    ids = members["doc_id"].to_numpy()
    copies = members["copies"].to_numpy()
    n_left = len(ids) - np.count_nonzero(members["is_right"].to_numpy())
    roots = ids.copy()
    links = np.zeros(len(ids), np.int64)
    tile = Tile(members["shingles"].combine_chunks())
    for row, matches in tile.similar(n_left, is_self_join, similarity):
        links[row] += copies[matches].sum()
        links[matches] += copies[row]
        roots_to_merge = np.append(roots[matches], roots[row])
        if (root := roots_to_merge.min()) < roots_to_merge.max():
            roots[np.isin(roots, roots_to_merge[roots_to_merge != root])] = root
    return pa.table({"doc_id": ids, "root": roots, "links": links}).filter(links > 0)
