"""A k-d tree that partitions space into cells with roughly equal numbers of points."""

import itertools
from collections.abc import Iterator

import numpy as np


class KDTree:
    """Splits at the median of the highest-variance axis, down to ``cell_size`` points per cell."""

    def __init__(self, points: np.ndarray, cell_size: int):
        cell_ids = itertools.count()

        def build_subtree(points: np.ndarray) -> int | tuple:
            if len(points) <= cell_size or not np.ptp(points, axis=0).any():
                return next(cell_ids)
            axis = points.std(axis=0).argmax()
            mid = len(points) // 2
            sorted_points = points[points[:, axis].argsort()]
            return (
                axis,
                sorted_points[mid, axis],
                build_subtree(sorted_points[:mid]),
                build_subtree(sorted_points[mid:]),
            )

        self._root = build_subtree(points)

    def cells_near(
        self, points: np.ndarray, reach: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each cell ID with the indices of points within squared distance ``reach`` of it."""
        stack = [(self._root, np.arange(len(points)), np.zeros_like(points))]
        while stack:
            node, indices, axis_distances = stack.pop()
            if isinstance(node, int):
                yield node, indices
                continue
            axis, threshold, left, right = node
            offset = points[indices, axis] - threshold
            for child, signed_distance in ((left, offset), (right, -offset)):
                child_distances = axis_distances.copy()
                child_distances[:, axis] = np.maximum(
                    axis_distances[:, axis], signed_distance
                )
                in_range = np.square(child_distances).sum(axis=1) <= reach[indices]
                if in_range.any():
                    stack.append((child, indices[in_range], child_distances[in_range]))

    def cell_of(self, points: np.ndarray) -> np.ndarray:
        """Return exactly one cell ID per point, including points on a cell boundary."""
        cell_ids = np.zeros(len(points), dtype=np.int32)
        for cell_id, indices in self.cells_near(points, np.zeros(len(points))):
            cell_ids[indices] = cell_id
        return cell_ids
