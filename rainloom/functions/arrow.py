"""Conversions between Arrow list columns and NumPy matrices inside Spark tasks."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def build_output_schema(
    df: DataFrame, keep_cols: Sequence[str], added_ddl: str
) -> StructType:
    """Build a batch function's output schema from `keep_cols` of `df` and the fields in `added_ddl`."""
    return StructType(
        [*(df.schema[name] for name in keep_cols), *StructType.fromDDL(added_ddl)]
    )


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists of doubles to the rows of a matrix. Nulls become NaN."""
    values = flatten(list_array)
    return values.reshape(len(list_array), len(values) // max(len(list_array), 1))


def flatten(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a 1-D NumPy array."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    return list_array.flatten().to_numpy(zero_copy_only=False)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row. NaN becomes null."""
    return split_lists(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def split_lists(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Split `values` into one list per pair of consecutive `offsets`. NaN becomes null."""
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.array(values, from_pandas=True)
    )


def split_bytes(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Split `values` like `split_lists`, but into raw bytes to avoid per-element overhead in Spark."""
    values = np.ascontiguousarray(values)
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )


def join_bytes(
    binary_array: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Decode the output of `split_bytes` into a single 1-D NumPy array."""
    if isinstance(binary_array, pa.ChunkedArray):
        return np.concatenate(
            [
                np.empty(0, dtype),
                *(join_bytes(chunk, dtype) for chunk in binary_array.chunks if chunk),
            ]
        )
    binary_array = binary_array.cast(pa.large_binary())
    _, offsets, data = binary_array.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [binary_array.offset, binary_array.offset + len(binary_array)]
    ]
    return np.frombuffer(data[start:end], dtype)


def get_group_indices(batch: pa.RecordBatch, keys: list[str]) -> list[np.ndarray]:
    """Return the row indices of each group in a batch. Without keys, all rows form one group."""
    if not keys:
        return [np.arange(len(batch))]
    return list(batch.select(keys).to_pandas().groupby(keys).indices.values())
