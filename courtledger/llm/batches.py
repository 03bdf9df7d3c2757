"""Helpers for processing Arrow text batches with NumPy in size-bounded chunks."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.llm.columns import sanitize_text

# Small enough for a chunk's intermediate arrays to fit in the CPU cache.
CHUNK_BYTES = 1 << 18
CHUNK_ROWS = 1 << 12

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def get_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and its value offsets."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    is_large = values.type in (pa.large_string(), pa.large_binary())
    _, offsets, data = values.buffers()
    count = values.offset + len(values) + 1
    offsets = np.frombuffer(offsets, np.int64 if is_large else np.int32, count)[
        values.offset :
    ]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, (offsets - offsets[0]).astype(np.int64)


def chunks(
    batches: Iterable[pa.Array], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield the texts in order, in chunks of at most ``max_bytes``.

    A text that exceeds the limit is yielded as its own chunk and is never split.
    """
    for texts in batches:
        offsets = get_byte_buffers(texts)[1]
        start = 0
        while start < len(texts):
            max_rows = (
                np.searchsorted(offsets, offsets[start] + max_bytes, "right")
                - 1
                - start
            )
            count = min(max(int(max_rows), 1), CHUNK_ROWS)
            yield texts.slice(start, count)
            start += count


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the batch size if unset, as the JVM and Python worker each buffer several off-heap."""
    if not spark.conf.get(_BATCH_BYTES_SETTING, None):
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def _release_memory_after(results: Iterable) -> Iterator:
    """Yield the results, then release unused Arrow memory.

    Workers are reused across tasks, and Arrow would otherwise retain each task's peak allocation.
    """
    yield from results
    pa.default_memory_pool().release_unused()


def map_batches(rows: DataFrame, compute: Callable, returns: str) -> DataFrame:
    """Run ``mapInArrow`` over batches of a few megabytes."""
    _limit_arrow_batch_size(rows.sparkSession)
    return rows.mapInArrow(
        lambda batches: _release_memory_after(compute(batches)), returns
    )


def map_texts(
    name: str,
    compute: Callable[[pa.Array], pa.Array],
    returns: str,
    max_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``compute`` to chunks of column ``name`` in an Arrow UDF, treating null as empty."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _release_memory_after(map(compute, chunks(batches, max_bytes)))

    _limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(process_batches, returns)(sanitize_text(name))


def records(**fields) -> pa.StructArray:
    """Build a struct array from the given field arrays."""
    return pa.record_batch(fields).to_struct_array()


def to_list_array(offsets: np.ndarray, values) -> pa.ListArray:
    """Build a list array by splitting the values at the given offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment id and position in that segment, given segment lengths."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - lengths_to_offsets(lengths)[segment_ids],
    )


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of values as float64; empty segments sum to 0."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros((len(non_empty), *values.shape[1:]))
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.float64)
    return sums
