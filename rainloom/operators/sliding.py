"""Vectorised aggregates over many sliding window frames.

Spark recomputes a sliding frame for every row, one value at a time. That is fine for a few frames,
but the feature sets need thousands of such updates per row. This module computes them on whole Arrow batches
instead, after Spark has partitioned and sorted the rows.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType


class SlidingAggregate(NamedTuple):
    """An aggregate of `column` over the preceding `size` rows. `function` names a `_Frames` statistic.

    The result is null if the frame has fewer than `fewest` non-null values.
    """

    function: str
    column: str
    size: int
    fewest: int = 0


class _Frames:
    """Statistics over a matrix with one frame per column and NaN for null. Names and definitions follow Spark."""

    def __init__(self, values: np.ndarray):
        self._values = values
        self._missing = np.isnan(values)
        self.count = float(len(values)) - self._missing.sum(axis=0, dtype=np.int32)
        self.min = np.fmin.reduce(values)

    def figure(self, spec: SlidingAggregate) -> np.ndarray:
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(
                self.count >= spec.fewest, getattr(self, spec.function), np.nan
            )

    @cached_property
    def max(self) -> np.ndarray:
        return np.fmax.reduce(self._values)

    @cached_property
    def _centred(self) -> tuple[np.ndarray, np.ndarray]:
        # Subtract the minimum first so that identical values have deviations of exactly 0.
        deviations = self._values - self.min
        np.copyto(deviations, 0.0, where=self._missing)
        mean_offset = deviations.sum(axis=0) / self.count
        deviations -= mean_offset
        np.copyto(deviations, 0.0, where=self._missing)
        return self.min + mean_offset, deviations

    @property
    def avg(self) -> np.ndarray:
        return self._centred[0]

    def _mean_product(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.einsum("ij,ij->j", a, b) / self.count

    @cached_property
    def var_pop(self) -> np.ndarray:
        return self._mean_product(self._centred[1], self._centred[1])

    @property
    def stddev_samp(self) -> np.ndarray:
        return np.sqrt(self.var_pop * self.count / (self.count - 1))

    @cached_property
    def _squares(self) -> np.ndarray:
        return np.square(self._centred[1])

    @property
    def skewness(self) -> np.ndarray:
        return self._mean_product(self._squares, self._centred[1]) / self.var_pop**1.5

    @property
    def kurtosis(self) -> np.ndarray:
        return self._mean_product(self._squares, self._squares) / self.var_pop**2 - 3

    @property
    def iqr(self) -> np.ndarray:
        """The interquartile range, using linear interpolation."""
        sorted_values = np.sort(self._values, axis=0)
        frame_indices = np.arange(len(self.count))
        position = np.maximum(self.count - 1, 0) * [[0.25], [0.75]]
        lower, upper = (
            sorted_values[round_fn(position).astype(int), frame_indices]
            for round_fn in (np.floor, np.ceil)
        )
        q1, q3 = lower + (upper - lower) * (position % 1)
        return q3 - q1


def add_sliding_aggregates(
    df: DataFrame, aggregates: dict[str, SlidingAggregate], reset_column: str
) -> DataFrame:
    """Add the named aggregates to rows already in window order. Frames restart where `reset_column` is true."""
    lookback = max(spec.size for spec in aggregates.values())
    columns = {spec.column for spec in aggregates.values()}
    specs_by_size = defaultdict(lambda: defaultdict(dict))
    for name, spec in aggregates.items():
        specs_by_size[spec.size][spec.column][name] = spec

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers = {column: np.full(lookback, np.nan) for column in columns}
        for batch in batches:
            # Each buffer starts with the tail of the previous one and has NaN padding before every reset row.
            row_indices = np.arange(len(batch)) + lookback * (
                1 + np.cumsum(batch[reset_column])
            )
            for column, previous in buffers.items():
                buffers[column] = np.concatenate(
                    [
                        previous[-lookback:],
                        np.full(row_indices[-1] + 1 - lookback, np.nan),
                    ]
                )
                buffers[column][row_indices] = batch[column].to_numpy(
                    zero_copy_only=False
                )
            results = {}
            for size, specs_by_column in specs_by_size.items():
                window_indices = row_indices - np.arange(1, size + 1)[:, None]
                for column, specs in specs_by_column.items():
                    frames = _Frames(buffers[column].take(window_indices))
                    results |= {
                        name: frames.figure(spec) for name, spec in specs.items()
                    }
            arrays = [
                *batch.columns,
                *(pa.array(results[name], from_pandas=True) for name in aggregates),
            ]
            yield pa.RecordBatch.from_arrays(arrays, [*batch.schema.names, *aggregates])

    return df.mapInArrow(
        process_batches,
        StructType(
            [*df.schema, *(StructField(name, DoubleType()) for name in aggregates)]
        ),
    )
