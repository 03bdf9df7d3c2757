"""Row selection, join and union helpers."""

import uuid
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtledger.session import get_shuffle_partitions

# Size of each bitmap produced by Spark's ``bitmap_construct_agg``.
_BITMAP_BYTES = 4096

# This many bitmap bytes per key gives a false positive rate of about 3%.
_BYTES_PER_KEY = 4
_MAX_KEY_BYTES = 4 << 20


def top_n_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    n: int,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``place``.

    Spark applies the group limit before the shuffle, so a skewed group does not overload one task.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return rows.withColumn("place", row_number).filter(F.col("place") <= n)


def first_row(
    rows: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(rows, group_cols, order_cols, 1).drop("place")


def join_summary(
    rows: DataFrame, summary: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate grouped by ``on``, allowing Spark's skew join optimization.

    Spark splits a skewed join only if both sides come directly from a shuffle. The aggregate would
    not need one, so ``coalesce`` hides its existing partitioning from the planner.
    """
    return rows.join(
        summary.coalesce(get_shuffle_partitions(rows.sparkSession)), list(on), how
    )


def disable_broadcast(rows: DataFrame) -> DataFrame:
    """Hint the next join to use sort-merge, so that neither side is collected on the driver.

    Spark estimates a table's size from its size on disk, but the broadcast hash table built from
    narrow rows is many times larger.
    """
    return rows.hint("merge")


def split_by_keys(
    rows: DataFrame, keys_df: DataFrame, max_bytes: int = _MAX_KEY_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible key matches and definite non-matches without shuffling them.

    Works like a Bloom filter: only bitmaps of the key hashes are broadcast, capped at ``max_bytes``
    regardless of the key count. False positives increase as the bitmaps fill. Nulls never match.
    """
    num_bitmaps = min(
        keys_df.count() * _BYTES_PER_KEY // _BITMAP_BYTES + 1,
        max_bytes // _BITMAP_BYTES,
    )
    if not num_bitmaps:
        return rows, rows.limit(0)
    common_schema = rows.select(*keys_df.columns).union(keys_df).schema
    key_cols = [F.col(field.name).cast(field.dataType) for field in common_schema]
    key_hash = F.when(reduce(and_, map(F.isnotnull, key_cols)), F.xxhash64(*key_cols))
    bitmap_index = F.shiftrightunsigned(key_hash, 32) % num_bitmaps
    bit_index = F.pmod(key_hash, 8 * _BITMAP_BYTES)

    temp_cols = [f"{name}_{uuid.uuid4().hex}" for name in ("number", "bitmap")]
    bitmaps_df = (
        keys_df.select(bitmap_index.alias("number"), bit_index.alias("bit"))
        .repartition("number")
        .groupBy("number")
        .agg(F.bitmap_construct_agg("bit"))
        .toDF(*temp_cols)
    )
    joined_df = rows.join(
        F.broadcast(bitmaps_df), bitmap_index == F.col(temp_cols[0]), "left"
    )
    byte = F.conv(
        F.hex(F.substring(temp_cols[1], (bit_index / 8).cast("int") + 1, 1)), 16, 10
    ).cast("int")
    is_set = F.getbit(byte, (bit_index % 8).cast("int")).eqNullSafe(1)
    return joined_df.filter(is_set).drop(*temp_cols), joined_df.filter(~is_set).drop(
        *temp_cols
    )


def prefilter_by_keys(
    rows: DataFrame, keys_df: DataFrame, max_bytes: int = _MAX_KEY_BYTES
) -> DataFrame:
    """Drop most non-matching rows before a shuffle, using :func:`split_by_keys`.

    False positives remain, so this is only an optimization for a subsequent join on those keys.
    """
    return split_by_keys(rows, keys_df, max_bytes)[0]


def flag_matches(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` that is true if ``lookup_df`` has a match on join keys ``on``."""
    keys_df = lookup_df.select(*on).distinct().withColumn(flag_col, F.lit(True))
    return rows.join(keys_df, list(on), "left").withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_non_inlined_column(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but evaluate ``expr`` only once per row.

    The optimizer inlines a regular column's expression into every filter that references it, but
    never inlines the output of a generator.
    """
    return rows.withColumn(name, F.explode(F.array(expr)))
