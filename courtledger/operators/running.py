"""Skew-tolerant running aggregates and previous-value lookups."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtledger.operators.hot_groups import HotGroups
from courtledger.session import checkpoint

# Window frames for running aggregates, relative to the current row.
PRECEDING_FRAME = (Window.unboundedPreceding, -1)
CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)

_POSITION = "_position"
_PIECE = "_piece"
_CARRIED = "_carried"


class _Aggregator(NamedTuple):
    """Functions to aggregate sorted rows, aggregate unsorted rows and merge two partial results."""

    in_order: Callable[[Column], Column]
    in_any_order: Callable[[Column], Column]
    later_and_earlier: Callable[[Column, Column], Column]


_SUM = _Aggregator(
    F.sum, F.sum, lambda later, earlier: F.zeroifnull(later) + F.zeroifnull(earlier)
)
_MAX = _Aggregator(F.max, F.max, F.greatest)
_LAST = _Aggregator(
    lambda value: F.last(value, ignorenulls=True),
    lambda value: F.max_by(value, F.when(value.isNotNull(), F.col(_POSITION))),
    F.coalesce,
)


class RunningAggregate(NamedTuple):
    """Specification of a window aggregate computed by :func:`with_running_aggregates`."""

    fold: _Aggregator
    value: Column
    span: tuple[int, int]
    default: object = None


def running_total(
    value: Column, span: tuple[int, int] = CUMULATIVE_FRAME
) -> RunningAggregate:
    """Define a running sum that is 0 if the frame has no non-null values."""
    return RunningAggregate(_SUM, value, span, default=0)


def running_count(
    condition: Column | bool = True, span: tuple[int, int] = CUMULATIVE_FRAME
) -> RunningAggregate:
    """Define a running count of rows matching ``condition``; by default, the 1-based row number."""
    return running_total(F.lit(condition).cast("int"), span)


def running_max(
    value: Column, span: tuple[int, int] = CUMULATIVE_FRAME
) -> RunningAggregate:
    """Define a running maximum."""
    return RunningAggregate(_MAX, value, span)


def previous_non_null(value: Column, default: object = None) -> RunningAggregate:
    """Define a lookup of the last non-null value before the current row."""
    return RunningAggregate(_LAST, value, PRECEDING_FRAME, default)


def with_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    *steps: Mapping[str, RunningAggregate],
    hot: HotGroups | None = None,
) -> DataFrame:
    """Deduplicate each group and add a column per running aggregate, ordered by ``order_cols``.

    Rows with equal ``group_cols`` and ``order_cols`` must be exact duplicates, and the first order
    column must not be null. Each of the ``steps`` may reference columns added by earlier steps.

    Non-skewed groups cost one shuffle and one sort, and stay partitioned by ``group_cols`` for
    downstream operations. Skewed groups are split into chunks that are processed in parallel.
    They are detected in ``df`` unless the caller passes ``hot``, computed from a cheaper table
    on all or some of ``group_cols``.
    """
    hot = hot or HotGroups.among(df, group_cols)
    if not hot.hashes:
        return _aggregate_over_window(df, group_cols, order_cols, steps)
    non_skewed_df = _aggregate_over_window(
        df.filter(~hot.hold_row()), group_cols, order_cols, steps
    )
    chunked_df = _split_into_chunks(
        df.filter(hot.hold_row()), group_cols, order_cols, hot.min_rows
    )
    for step in steps:
        chunked_df = _aggregate_over_chunks(chunked_df, step)
    return non_skewed_df.unionByName(chunked_df.drop(_POSITION, _PIECE))


def _apply_default(result: Column, agg: RunningAggregate) -> Column:
    return result if agg.default is None else F.coalesce(result, F.lit(agg.default))


def _aggregate_over_window(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    steps: Sequence[Mapping[str, RunningAggregate]],
) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy(*order_cols)
    is_duplicate = F.lit(True)
    for name in order_cols:
        is_duplicate &= F.lag(name).over(window).eqNullSafe(F.col(name))
    df = df.withColumn("_is_copy", is_duplicate).filter("NOT _is_copy").drop("_is_copy")

    def build_agg_column(agg: RunningAggregate) -> Column:
        frame = window.rowsBetween(*agg.span)
        return _apply_default(agg.fold.in_order(agg.value).over(frame), agg)

    for step in steps:
        df = df.withColumns({name: build_agg_column(agg) for name, agg in step.items()})
    return df


def _split_into_chunks(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], chunk_size: int
) -> DataFrame:
    """Deduplicate, add an increasing position and assign chunks of up to ``chunk_size`` adjacent rows.

    Duplicates are dropped before the sort because range partitioning cannot split equal keys. The
    checkpoint keeps positions stable, since they depend on the sampled range boundaries.
    """
    sorted_df = df.dropDuplicates([*group_cols, *order_cols]).orderBy(
        *group_cols, *order_cols
    )
    indexed_df = checkpoint(
        sorted_df.withColumn(_POSITION, F.monotonically_increasing_id())
    )
    chunk_number = F.expr(f"{_POSITION} DIV {chunk_size}").alias("number")
    return indexed_df.withColumn(
        _PIECE, F.struct(F.struct(*group_cols).alias("group"), chunk_number)
    )


def _aggregate_over_chunks(
    chunked_df: DataFrame, step: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Accumulate partial aggregates across chunks and merge the carry-over into each chunk's rows."""
    group_window = Window.partitionBy(f"{_PIECE}.group").orderBy(f"{_PIECE}.number")
    chunk_window = Window.partitionBy(_PIECE).orderBy(_POSITION)

    def build_carryover_column(name: str, agg: RunningAggregate) -> Column:
        frame = group_window.rowsBetween(
            *(UNBOUNDED_FRAME if agg.span == UNBOUNDED_FRAME else PRECEDING_FRAME)
        )
        return agg.fold.in_order(F.col(name)).over(frame).alias(name)

    def build_agg_column(name: str, agg: RunningAggregate) -> Column:
        value = F.col(_CARRIED)[name]
        if agg.span != UNBOUNDED_FRAME:
            chunk_value = agg.fold.in_order(agg.value).over(
                chunk_window.rowsBetween(*agg.span)
            )
            value = agg.fold.later_and_earlier(chunk_value, value)
        return _apply_default(value, agg)

    carryover_df = (
        chunked_df.groupBy(_PIECE)
        .agg(
            *(
                agg.fold.in_any_order(agg.value).alias(name)
                for name, agg in step.items()
            )
        )
        .select(
            _PIECE,
            F.struct(*(build_carryover_column(*entry) for entry in step.items())).alias(
                _CARRIED
            ),
        )
    )
    agg_cols = {name: build_agg_column(name, agg) for name, agg in step.items()}
    return chunked_df.join(carryover_df, _PIECE).withColumns(agg_cols).drop(_CARRIED)
