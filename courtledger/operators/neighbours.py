"""Exact k-nearest-neighbour search for low-dimensional data, without a cross join.

A k-d tree partitions the space into cells with similar candidate counts. The first pass searches
each query's own cell to get an upper bound on the neighbour distance. The second pass searches the
few other cells within that radius. Each task searches its cell the same way, using a finer tree.
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtledger.operators import split_tree
from courtledger.operators.rows import top_n_per_group
from courtledger.operators.salting import SALT, salt_for_join
from courtledger.operators.split_tree import KDTree
from courtledger.session import checkpoint

# Pickle these modules by value so the package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(split_tree)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROWS_PER_TASK = 100_000

_CELLS_PER_CORE = 8
_MAX_CELLS = 32_768
_SAMPLE_PER_CELL = 32
_POINTS_PER_LEAF = 128
_MATCH_SCHEMA = "owner bigint, neighbour bigint, label string, squared double"


def find_nearest_neighbours(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    count: int,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Find each query's ``count`` nearest candidates, excluding those with the same owner.

    Queries have a unique ``owner`` and ``features``. Candidates have both columns plus a ``label``
    that is unique per owner. Returns ``owner``, ``place`` (the rank), ``neighbour``, ``label`` and
    the Euclidean ``distance``. Ties are broken by ascending neighbour, then label.
    """
    # For identical feature vectors, only the lowest count + 1 owners can appear in the result.
    owner_rank = F.dense_rank().over(Window.partitionBy("features").orderBy("owner"))
    pruned_df = candidates_df.withColumn("at_spot", owner_rank).where(
        F.col("at_spot") <= count + 1
    )
    candidates_df = checkpoint(
        pruned_df.select("owner", "label", "features").toDF(
            "neighbour", "label", "position"
        )
    )
    tree = _build_cell_tree(candidates_df, rows_per_task)

    @F.pandas_udf("int")
    def assign_cell(features: pd.Series) -> pd.Series:
        return pd.Series(tree.cell_of(np.stack(features)))

    @F.pandas_udf("array<int>")
    def find_nearby_cells(features: pd.Series, sq_radius: pd.Series) -> pd.Series:
        cells_by_row = [[] for _ in features]
        for cell, rows in tree.cells_near(np.stack(features), sq_radius.to_numpy()):
            for row in rows:
                cells_by_row[row].append(cell)
        return pd.Series(cells_by_row)

    def search_cells(routed_df: DataFrame) -> DataFrame:
        left_df, right_df = salt_for_join(
            routed_df, candidates_df, ["cell"], "owner", rows_per_task
        )
        cogrouped = left_df.groupBy("cell", SALT).cogroup(
            right_df.groupBy("cell", SALT)
        )
        return cogrouped.applyInPandas(
            lambda left, right: _search_cell(left, right, count), _MATCH_SCHEMA
        )

    candidates_df = checkpoint(
        candidates_df.withColumn("cell", assign_cell("position"))
    )
    assigned_df = checkpoint(
        queries_df.withColumns(
            {"cell": assign_cell("features"), "reach": F.lit(np.inf)}
        )
    )
    first_pass_df = checkpoint(search_cells(assigned_df))

    kth_sq_dist = F.when(F.count("*") == count, F.max("squared"))
    bounds_df = first_pass_df.groupBy("owner").agg(kth_sq_dist.alias("bound"))
    bounded_df = assigned_df.join(bounds_df, "owner", "left").withColumn(
        "reach", F.least("reach", "bound")
    )
    other_cells = F.array_remove(find_nearby_cells("features", "reach"), F.col("cell"))
    second_pass_df = search_cells(
        checkpoint(bounded_df.withColumn("cell", F.explode(other_cells)).drop("bound"))
    )

    matches_df = first_pass_df.unionByName(second_pass_df).withColumn(
        "distance", F.sqrt("squared")
    )
    nearest_df = top_n_per_group(
        matches_df, ["owner"], ["distance", "neighbour", "label"], count
    )
    return nearest_df.select("owner", "place", "neighbour", "label", "distance")


def _build_cell_tree(candidates_df: DataFrame, rows_per_task: int) -> KDTree:
    """Build a k-d tree from a bounded sample. Sampling affects load balance, never the result."""
    n_candidates = candidates_df.count()
    n_cores = candidates_df.sparkSession.sparkContext.defaultParallelism
    n_cells = min(
        max(n_candidates // rows_per_task, _CELLS_PER_CORE * n_cores), _MAX_CELLS
    )
    fraction = min(1.0, n_cells * _SAMPLE_PER_CELL / max(n_candidates, 1))
    sample = candidates_df.select("position").sample(fraction, seed=0).collect()
    return KDTree(np.array([row.position for row in sample]), _SAMPLE_PER_CELL)


def _search_cell(
    queries_pdf: pd.DataFrame, candidates_pdf: pd.DataFrame, count: int
) -> pd.DataFrame:
    """Find each query's nearest candidates in one cell, within its squared radius ``reach``."""
    if queries_pdf.empty or candidates_pdf.empty:
        return pd.DataFrame(columns=["owner", "neighbour", "label", "squared"])
    query_points = np.stack(queries_pdf["features"])
    candidate_points = np.stack(candidates_pdf["position"])
    query_owners = queries_pdf["owner"].to_numpy()
    candidate_owners = candidates_pdf["neighbour"].to_numpy()
    tree = KDTree(candidate_points, _POINTS_PER_LEAF)
    indices_by_leaf = candidates_pdf.groupby(tree.cell_of(candidate_points)).indices

    def iter_distance_blocks(sq_radius: np.ndarray):
        for leaf, rows in tree.cells_near(query_points, sq_radius):
            if leaf in indices_by_leaf:
                columns = indices_by_leaf[leaf]
                axes = zip(query_points[rows].T, candidate_points[columns].T)
                sq_dists = sum(np.square(np.subtract.outer(*axis)) for axis in axes)
                sq_dists[query_owners[rows, None] == candidate_owners[columns]] = np.nan
                yield rows, columns, sq_dists

    sq_radius = queries_pdf["reach"].to_numpy(copy=True)
    for rows, columns, sq_dists in iter_distance_blocks(np.zeros(len(query_points))):
        if len(columns) >= count:
            sq_radius[rows] = np.fmin(
                sq_radius[rows], np.partition(sq_dists, count - 1)[:, count - 1]
            )

    match_chunks = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    for rows, columns, sq_dists in iter_distance_blocks(sq_radius):
        row, column = np.nonzero(sq_dists <= sq_radius[rows, None])
        match_chunks.append((rows[row], columns[column], sq_dists[row, column]))
    rows, columns, sq_dists = map(np.concatenate, zip(*match_chunks))
    matches_pdf = pd.DataFrame(
        {
            "owner": query_owners[rows],
            "neighbour": candidate_owners[columns],
            "label": candidates_pdf["label"].to_numpy()[columns],
            "squared": sq_dists,
        }
    )
    return (
        matches_pdf.sort_values(["squared", "neighbour", "label"])
        .groupby("owner")
        .head(count)
    )
