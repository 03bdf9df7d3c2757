"""Distributed sparse ridge regression with one unknown per player or club.

MLlib stores all coefficients in a single vector on one machine. This module stores them as
DataFrame rows and solves the normal equations ``A x = b`` with the Chronopoulos and Gear (1989)
conjugate gradient variant, which needs one aggregation per iteration. A block Jacobi
preconditioner solves small blocks of strongly coupled unknowns exactly, each within a task, so
iterations only have to resolve coupling between blocks. Independent blocks need one iteration.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtledger.functions.arithmetic import total
from courtledger.operators.rows import join_summary
from courtledger.operators.salting import SALT, add_salt
from courtledger.session import checkpoint

# A block is solved as a dense matrix, which takes 18 MB at this size.
BLOCK_SIZE = 1_500
MAX_STEPS = 1_000

_MERGE_HOPS = 5
_PARTS_PER_BLOCK = 8
_UNKNOWN_KEY = ["problem", "unknown"]
_OTHER_KEY = ["problem", "other"]
_CLUSTER_KEY = ["problem", "cluster"]
_NEIGHBOUR_KEY = ["problem", "neighbour"]
_BLOCK_KEY = ["problem", "block"]


def fit_sparse_ridge(
    observations_df: DataFrame,
    penalty: float,
    tolerance: float,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Minimise the weighted squared error plus ``penalty`` times the solution's squared L2 norm.

    Each observation is a linear equation with ``terms`` (a small map from unknown to coefficient),
    a ``target`` and a ``weight``. Each ``problem`` has its own unknowns. The numeric ``cluster``
    column hints at which observations share unknowns and affects only performance.

    Returns ``problem``, ``unknown`` and ``value``. Every value is within ``tolerance`` of the
    exact solution: no eigenvalue of A is below ``penalty``, so the residual bounds the error.
    """
    terms_df = observations_df.select(
        "*", F.explode("terms").alias("unknown", "coefficient")
    )
    terms_df = terms_df.withColumn("pull", F.col("weight") * F.col("coefficient"))
    unknowns_df = checkpoint(_assign_blocks(terms_df, block_size))
    matrix_df = checkpoint(_build_normal_matrix(terms_df, unknowns_df, penalty))

    # Standard CG notation: solution x, residual r, preconditioned residual u with w = A u, and
    # search direction p with s = A p.
    x, r, u, w, p, s = map(F.col, "xruwps")
    state_df = unknowns_df.withColumns({name: F.lit(0.0) for name in "xps"})
    alpha, prev_gamma = 1.0, math.inf
    for _ in range(MAX_STEPS):
        state_df = _with_matrix_product(
            checkpoint(_with_block_solutions(state_df, matrix_df)), matrix_df
        )
        sq_residual, gamma, delta = state_df.agg(
            total((r - w) ** 2), total(r * u), total(w * u)
        ).first()
        if math.sqrt(sq_residual) <= tolerance * penalty:
            return state_df.select(*_UNKNOWN_KEY, (x + u).alias("value"))
        if not math.isfinite(sq_residual):
            break
        beta = gamma / prev_gamma
        alpha = gamma / (delta - beta * gamma / alpha)
        prev_gamma = gamma
        state_df = state_df.withColumns({"p": u + beta * p, "s": w + beta * s})
        state_df = state_df.withColumns({"x": x + alpha * p, "r": r - alpha * s}).drop(
            "u", "w"
        )
    raise ArithmeticError(
        f"The regression did not converge; the residual is {sq_residual**0.5}."
    )


def _merge_clusters(memberships_df: DataFrame, unknowns_df: DataFrame) -> DataFrame:
    """Merge clusters connected by shared unknowns, using label propagation.

    ``merged`` is the lowest cluster ID reachable within ``_MERGE_HOPS`` hops.
    """

    def make_edge(src_col: str, dst_col: str) -> Column:
        return F.struct(
            F.col(src_col).alias("cluster"), F.col(dst_col).alias("neighbour")
        )

    primary_clusters_df = unknowns_df.select(
        *_UNKNOWN_KEY, F.col("cluster").alias("home")
    )
    edges_df = checkpoint(
        join_summary(memberships_df, primary_clusters_df, _UNKNOWN_KEY)
        .select(
            "problem",
            F.inline(
                F.array(make_edge("cluster", "home"), make_edge("home", "cluster"))
            ),
        )
        .distinct()
    )
    labels_df = edges_df.groupBy(*_CLUSTER_KEY).agg(F.min("neighbour").alias("merged"))
    for _ in range(_MERGE_HOPS - 1):
        propagated_df = join_summary(
            edges_df, labels_df.toDF(*_NEIGHBOUR_KEY, "merged"), _NEIGHBOUR_KEY
        )
        labels_df = propagated_df.groupBy(*_CLUSTER_KEY).agg(
            F.min("merged").alias("merged")
        )
    return labels_df


def _assign_blocks(terms_df: DataFrame, block_size: int) -> DataFrame:
    """Assign each unknown a ``block`` and an initial residual ``r``, which is its entry of b.

    Connected clusters share one block if they fit. Otherwise, large clusters are salted and the
    parts are hash-partitioned across enough blocks to keep even the largest near ``block_size``.
    """
    memberships_df = checkpoint(
        terms_df.groupBy(*_UNKNOWN_KEY, "cluster").agg(
            F.sum(F.col("pull") * F.col("target")).alias("r")
        )
    )
    unknowns_df = memberships_df.groupBy(*_UNKNOWN_KEY).agg(
        F.min("cluster").alias("cluster"), F.sum("r").alias("r")
    )
    unknowns_df = checkpoint(
        unknowns_df.join(_merge_clusters(memberships_df, unknowns_df), _CLUSTER_KEY)
    )
    sizes_df = unknowns_df.groupBy("problem", "merged").count()
    part_size = math.ceil(block_size / _PARTS_PER_BLOCK)
    bucket = F.pmod(F.xxhash64("cluster", SALT), F.ceil(F.col("count") / part_size))
    block_id = F.xxhash64("merged", F.when(F.col("count") > block_size, bucket))
    return (
        add_salt(unknowns_df, _CLUSTER_KEY, "unknown", part_size)
        .transform(join_summary, sizes_df, ["problem", "merged"])
        .select(*_UNKNOWN_KEY, "r", block_id.alias("block"))
    )


def _build_normal_matrix(
    terms_df: DataFrame, unknowns_df: DataFrame, penalty: float
) -> DataFrame:
    """Build A in sparse coordinate format; ``block`` is null for cross-block entries."""
    diagonal_penalty = F.when(F.col("unknown") == F.col("other"), penalty).otherwise(
        0.0
    )
    blocks_df = unknowns_df.select(*_UNKNOWN_KEY, "block")
    return (
        terms_df.select("*", F.explode("terms").alias("other", "other_coefficient"))
        .groupBy(*_UNKNOWN_KEY, "other")
        .agg(
            (
                F.sum(F.col("pull") * F.col("other_coefficient")) + diagonal_penalty
            ).alias("entry")
        )
        .join(blocks_df, _UNKNOWN_KEY)
        .join(blocks_df.toDF(*_OTHER_KEY, "other_block"), _OTHER_KEY)
        .withColumn(
            "block", F.when(F.col("block") == F.col("other_block"), F.col("block"))
        )
        .drop("other_block")
    )


def _with_block_solutions(state_df: DataFrame, matrix_df: DataFrame) -> DataFrame:
    """Add the preconditioned residual ``u`` by solving each diagonal block against ``r``."""

    def solve_block(block: pa.Table, entries: pa.Table) -> pa.Table:
        block = block.sort_by("unknown")
        ids = block["unknown"].to_numpy()
        dense = np.zeros((len(ids), len(ids)))
        indices = ids.searchsorted(entries["unknown"]), ids.searchsorted(
            entries["other"]
        )
        dense[indices] = entries["entry"]
        return block.append_column(
            "u", pa.array(np.linalg.solve(dense, block["r"].to_numpy()))
        )

    block_diagonal_df = matrix_df.filter(F.col("block").isNotNull())
    cogrouped = state_df.groupBy(*_BLOCK_KEY).cogroup(
        block_diagonal_df.groupBy(*_BLOCK_KEY)
    )
    return cogrouped.applyInArrow(
        solve_block, state_df.schema.toNullable().add("u", "double")
    )


def _with_matrix_product(state_df: DataFrame, matrix_df: DataFrame) -> DataFrame:
    """Add the matrix-vector product ``w = A u``.

    The block-diagonal contribution equals ``r``, so only cross-block entries are multiplied.
    """
    cross_block_df = (
        matrix_df.filter(F.col("block").isNull())
        .join(state_df.select(*_UNKNOWN_KEY, "u").toDF(*_OTHER_KEY, "u"), _OTHER_KEY)
        .groupBy(*_UNKNOWN_KEY)
        .agg(F.sum(F.col("entry") * F.col("u")).alias("w"))
    )
    return state_df.join(cross_block_df, _UNKNOWN_KEY, "left").withColumn(
        "w", F.col("r") + F.zeroifnull("w")
    )
