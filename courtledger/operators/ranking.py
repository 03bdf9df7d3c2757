"""Rank rows within groups that may be too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtledger.operators.hot_groups import HotGroups
from courtledger.operators.running import (
    PRECEDING_FRAME,
    running_total,
    with_running_aggregates,
)


def with_ranks(
    df: DataFrame,
    group_cols: Sequence[str],
    key_cols: Sequence[str],
    measure_cols: Sequence[str],
) -> DataFrame:
    """Add ``<measure>_rank`` per measure: 1 plus the number of group rows with a greater value.

    Null values get a null rank and do not affect other ranks. ``key_cols`` uniquely identifies a
    row within its group. To avoid sorting the input rows, ranks are computed from a running total
    of the counts per distinct value, in descending order of value.
    """
    unpivoted_df = df.select(
        *group_cols,
        *key_cols,
        F.posexplode(
            F.array(*(-F.col(name).cast("double") for name in measure_cols))
        ).alias("measure", "negated"),
    ).filter(F.col("negated").isNotNull())
    value_keys = [*group_cols, "measure", "negated"]
    value_ranks_df = with_running_aggregates(
        unpivoted_df.groupBy(*value_keys).agg(F.count("*").alias("tied")),
        [*group_cols, "measure"],
        ["negated"],
        {"above": running_total(F.col("tied"), PRECEDING_FRAME)},
        hot=HotGroups.among(df, group_cols),
    ).select(*value_keys, (F.col("above") + 1).alias("rank"))
    row_ranks_df = (
        unpivoted_df.join(value_ranks_df, value_keys)
        .groupBy(*group_cols, *key_cols)
        .agg(
            *(
                F.max(F.when(F.col("measure") == index, F.col("rank"))).alias(
                    f"{name}_rank"
                )
                for index, name in enumerate(measure_cols)
            )
        )
    )
    return df.join(row_ranks_df, [*group_cols, *key_cols], "left")
