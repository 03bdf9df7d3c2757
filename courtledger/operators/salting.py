"""Key salting to split large groups into buckets of a target size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtledger.operators.rows import join_summary

SALT = "_salt"
_NUM_BUCKETS = "_parts"


def _count_salt_buckets(
    df: DataFrame, group_cols: Sequence[str], bucket_size: int
) -> DataFrame:
    return df.groupBy(*group_cols).agg(
        F.ceil(F.count("*") / bucket_size).alias(_NUM_BUCKETS)
    )


def add_salt(
    df: DataFrame, group_cols: Sequence[str], id_col: str, bucket_size: int
) -> DataFrame:
    """Add a salt that splits each group into buckets of up to roughly ``bucket_size`` rows.

    Groups that fit in one bucket are not split. The salt is a hash of ``id_col``, so it is
    deterministic across task retries.
    """
    with_counts_df = join_summary(
        df, _count_salt_buckets(df, group_cols, bucket_size), group_cols
    )
    return with_counts_df.withColumn(
        SALT, F.pmod(F.xxhash64(id_col), _NUM_BUCKETS)
    ).drop(_NUM_BUCKETS)


def salt_for_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    id_col: str,
    bucket_size: int,
) -> tuple[DataFrame, DataFrame]:
    """Salt ``left_df`` and replicate each row of ``right_df`` once per salt bucket of its key.

    Joining on ``join_keys`` and the salt still produces each matching pair exactly once.
    """
    exploded_salt = F.explode(
        F.sequence(F.lit(0).cast("bigint"), F.col(_NUM_BUCKETS) - 1)
    )
    with_counts_df = join_summary(
        right_df, _count_salt_buckets(left_df, join_keys, bucket_size), join_keys
    )
    return add_salt(left_df, join_keys, id_col, bucket_size), with_counts_df.withColumn(
        SALT, exploded_salt
    ).drop(_NUM_BUCKETS)
