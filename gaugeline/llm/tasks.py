"""Helpers for running NumPy and Arrow code inside Spark tasks with bounded memory."""

import pickle
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

SLICE_SIZE = 1 << 19
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 1 << 22

Columns = Mapping[str, pa.Array | np.ndarray]
Made = TypeVar("Made")


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `mapInArrow` with a batch size suited to wide rows.

    Spark's default 64 MB batches cost an executor hundreds of megabytes of off-heap memory. Because evaluation is
    lazy, the smaller size is set for the whole session, unless the session already configures one.
    """
    if df.sparkSession.conf.get(BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(BATCH_SETTING, BATCH_BYTES)
    return df.mapInArrow(func, schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    by: str = "text",
    size: int = SLICE_SIZE,
) -> DataFrame:
    """Apply `func` to each slice from `slice_batches`. `func` must return the columns of `schema`, in order."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_slice in slice_batches(batches, by, size):
            yield pa.record_batch(dict(func(batch_slice)))

    return map_batches(df, process_batches, schema)


def slice_batches(
    batches: Iterator[pa.RecordBatch], by: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Yield ordered slices of whole rows, each with at most `size` bytes or items in column `by`, plus one row."""
    for batch in batches:
        length_func = (
            pc.list_value_length
            if pa.types.is_list(batch[by].type)
            else pc.binary_length
        )
        row_offsets = offsets(length_func(batch[by]).fill_null(0).to_numpy())[:-1]
        slice_starts = np.unique(row_offsets // size, return_index=True)[1]
        for start, end in pairwise([*slice_starts, len(batch)]):
            yield batch.slice(start, end - start)
    # Python workers are reused across tasks, and Arrow's allocator would otherwise retain its peak memory.
    pa.default_memory_pool().release_unused()


class WorkerSingleton(Generic[Made]):
    """An object built lazily once per Python worker and reused across tasks, such as a model and its caches."""

    def __init__(self, spark: SparkSession, factory: Callable[[], Made]):
        self._slot = spark.sparkContext.broadcast(
            {"recipe": cloudpickle.dumps(factory)}
        )

    def get(self) -> Made:
        state = self._slot.value
        if "made" not in state:
            state["made"] = pickle.loads(state["recipe"])()
        return state["made"]


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each item when concatenated, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    range_offsets = offsets(lengths)
    return np.repeat(starts - range_offsets[:-1], lengths) + np.arange(
        range_offsets[-1]
    )


def to_list_array(list_offsets: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(list_offsets, pa.int32()), values)


def to_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the value offsets of a string or binary array, which must have no nulls."""
    values = values.cast(pa.large_binary())
    _, value_offsets, data = values.buffers()
    value_offsets = np.frombuffer(value_offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[value_offsets[0] : value_offsets[-1]],
        value_offsets - value_offsets[0],
    )


def from_byte_buffers(
    data: np.ndarray, value_offsets: np.ndarray, dtype: pa.DataType
) -> pa.Array:
    """Build a large string or large binary array from its buffers. This is the inverse of `to_byte_buffers`."""
    return pa.Array.from_buffers(
        dtype,
        len(value_offsets) - 1,
        [None, pa.py_buffer(value_offsets), pa.py_buffer(data)],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
