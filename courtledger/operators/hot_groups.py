"""Detect skewed groups (hot keys) that are too large for a single task."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtledger.session import get_shuffle_partitions

MIN_ROWS_SETTING = "spark.courtledger.hotGroupMinRows"
DEFAULT_MIN_ROWS = 50_000

# Expected number of sampled rows for a group at the minimum hot group size.
_EXPECTED_IN_SAMPLE = 50


@dataclass(frozen=True)
class HotGroups:
    """Keys of the ``by`` columns that have more rows than the average shuffle partition.

    Hot keys are estimated from a sample and stored only as ``hashes``. The approximation is safe
    because it affects only the execution strategy, never the result.
    """

    by: Sequence[str]
    hashes: Sequence[int]
    min_rows: int

    @classmethod
    def among(cls, df: DataFrame, group_cols: Sequence[str]) -> Self:
        """Detect hot groups with one small sampling job that reads only ``group_cols``.

        There cannot be more hot groups than shuffle partitions, which bounds the number of rows
        collected to the driver.
        """
        min_rows = int(
            df.sparkSession.conf.get(MIN_ROWS_SETTING, str(DEFAULT_MIN_ROWS))
        )
        n_partitions = get_shuffle_partitions(df.sparkSession)
        fraction = min(1.0, _EXPECTED_IN_SAMPLE / min_rows)
        counts = dict(
            df.select(*group_cols)
            .sample(fraction, seed=0)
            .rollup(F.xxhash64(*group_cols))
            .count()
            .filter(F.col("count") >= min_rows * fraction)
            .orderBy(F.desc("count"))
            .take(n_partitions + 1)
        )
        sample_size = counts.pop(None, 0)
        return cls(
            group_cols,
            [key for key, n in counts.items() if n * n_partitions > sample_size],
            min_rows,
        )

    def hold_row(self) -> Column:
        """Return whether a row belongs to a hot group; never null."""
        return F.xxhash64(*self.by).isin(*self.hashes)
