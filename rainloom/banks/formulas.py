"""SQL expression builders shared by the feature families."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainloom.banks.windows import value_columns
from rainloom.functions.arrow import to_lists, to_matrix
from rainloom.functions.sql import (
    array,
    count_true,
    double,
    greatest,
    least,
    alias_expressions,
    total,
)
from rainloom.functions.values import bin_index, is_zero

SMALLEST_WINDOW, LARGEST_WINDOW = 12, 48

# NumPy helpers process this many windows per batch so that their temporary arrays fit in the CPU cache.
_WINDOW_BATCH_SIZE = 2048


@dataclass(frozen=True)
class Listed:
    """An array-valued feature. The whole array is null unless the SQL condition `defined` is true."""

    entries: Sequence[str]
    defined: str = "true"


FeatureExpressions = dict[str, str | Listed]


class Window:
    """SQL expressions for one window: its values `x`, oldest first, and statistics shared across feature families.

    `let` registers a common subexpression as a helper column so that it is computed only once.
    `with_helpers` adds those columns; Spark prunes the ones that no selected feature needs.
    """

    def __init__(self, size: int):
        if not SMALLEST_WINDOW <= size <= LARGEST_WINDOW:
            raise ValueError(
                f"A bank's window holds {SMALLEST_WINDOW} to {LARGEST_WINDOW} rows, not {size}"
            )
        self.size = size
        self.x = value_columns(size)
        self._names: dict[str, str] = {}
        self._vectorized: dict[str, Callable[[np.ndarray], np.ndarray]] = {}

    def let(self, sql: str) -> str:
        return self._names.setdefault(sql, f"_h{len(self._names)}")

    def let_all(self, exprs: Iterable[str]) -> list[str]:
        return [self.let(sql) for sql in exprs]

    def vectorized(
        self, function: Callable[[np.ndarray], np.ndarray], n_outputs: int
    ) -> list[str]:
        """Register a NumPy helper as a vectorized UDF and return a SQL expression for each of its outputs.

        Intended for the few features that need a loop or a solver. `function` receives one column per window
        and returns one row per output, with NaN for null.
        """
        name = f"_of{function.__name__}"
        self._vectorized[name] = function
        return [f"{name}[{i}]" for i in range(n_outputs)]

    def with_helpers(self, windows_df: DataFrame) -> DataFrame:
        result_df = windows_df.select(
            "*", *(self._call(f).alias(name) for name, f in self._vectorized.items())
        )
        for helper_exprs in self._layers():
            result_df = result_df.selectExpr("*", *alias_expressions(helper_exprs))
        return result_df

    def _layers(self) -> list[dict[str, str]]:
        """Group the helper columns into projections in dependency order.

        Each helper is computed as late as possible to keep the intermediate projections narrow.
        """
        levels, layers = Counter(), defaultdict(dict)
        for sql, name in reversed(self._names.items()):
            layers[levels[name]][name] = sql
            for dependency in re.findall(r"\b_h\d+", sql):
                levels[dependency] = max(levels[dependency], levels[name] + 1)
        return [layers[level] for level in sorted(layers, reverse=True)]

    def _call(self, function: Callable[[np.ndarray], np.ndarray]) -> Column:
        def apply(windows: pa.Array) -> pa.Array:
            batches = np.array_split(
                to_matrix(windows), math.ceil(len(windows) / _WINDOW_BATCH_SIZE)
            )
            return to_lists(
                np.vstack(
                    [function(np.ascontiguousarray(batch.T)).T for batch in batches]
                )
            )

        return F.arrow_udf(apply, "array<double>")(F.array(*self.x))

    def average(self, terms: Sequence[str]) -> str:
        return self.let(f"coalesce({total(terms)} / {len(terms)}, 0D)")

    def ascending(self, values: Sequence[str]) -> list[str]:
        sorted_array = self.let(f"sort_array({array(values)})")
        return self.let_all(
            f"coalesce(get({sorted_array}, {i}), 0D)" for i in range(len(values))
        )

    def quantile(self, sorted_values: Sequence[str], q: float) -> str:
        """Return the linearly interpolated quantile of values sorted in ascending order."""
        fraction, index = math.modf(round((len(sorted_values) - 1) * q, 12))
        lower = sorted_values[int(index)]
        return (
            self.let(
                f"{lower} + ({sorted_values[int(index) + 1]} - {lower}) * {double(fraction)}"
            )
            if fraction
            else lower
        )

    def bins(self, values: Sequence[str], n_bins: int) -> list[str]:
        """Return each value's bin index, using `n_bins` equal-width bins between the minimum and maximum."""
        low = self.let(least(values))
        high = self.let(greatest(values))
        return self.let_all(
            f"coalesce({bin_index(value, low, high, n_bins)}, 0)" for value in values
        )

    def class_sizes(self, values: Sequence[str]) -> list[str]:
        """Return the number of occurrences of each element of `values`."""
        return self.let_all(
            f"1D + {count_true(is_zero(f'{value} - {other}') for j, other in enumerate(values) if j != i)}"
            for i, value in enumerate(values)
        )

    def entropy(self, values: Sequence[str]) -> str:
        """Return the Shannon entropy, -sum(p ln p), where p is the relative frequency of each distinct value."""
        return f"ln({double(len(values) ** len(values))} / ({' * '.join(self.class_sizes(values))})) / {len(values)}"

    @cached_property
    def minimum(self) -> str:
        return self.let(least(self.x))

    @cached_property
    def maximum(self) -> str:
        return self.let(greatest(self.x))

    @cached_property
    def range(self) -> str:
        return self.let(f"{self.maximum} - {self.minimum}")

    @cached_property
    def is_constant(self) -> str:
        return self.let(is_zero(self.range))

    @cached_property
    def is_all_zero(self) -> str:
        return self.let(f"{is_zero(self.minimum)} AND {is_zero(self.maximum)}")

    @cached_property
    def mean(self) -> str:
        return self.let(f"IF({self.range} = 0, {self.minimum}, {self.average(self.x)})")

    @cached_property
    def deviations(self) -> list[str]:
        """Deviations from the mean.

        Subtracting the minimum first keeps small deviations precise and gives exactly 0 for a constant window.
        """
        shifted_values = [f"({x} - {self.minimum})" for x in self.x]
        return self.let_all(
            f"{value} - {self.average(shifted_values)}" for value in shifted_values
        )

    def central_moment(self, order: int) -> str:
        return self.average([" * ".join([d] * order) for d in self.deviations])

    @cached_property
    def variance(self) -> str:
        return self.central_moment(2)

    @cached_property
    def std(self) -> str:
        return self.let(f"coalesce(sqrt({self.variance}), 0D)")

    @cached_property
    def skewness(self) -> str:
        """Population skewness; null for a constant window."""
        return f"IF({self.is_constant}, NULL, {self.central_moment(3)} / ({self.variance} * {self.std}))"

    @cached_property
    def kurtosis(self) -> str:
        """Population excess kurtosis; null for a constant window."""
        return f"IF({self.is_constant}, NULL, {self.central_moment(4)} / ({self.variance} * {self.variance}) - 3)"

    @cached_property
    def energy(self) -> str:
        return self.let(total(f"{x} * {x}" for x in self.x))

    @cached_property
    def ordered(self) -> list[str]:
        return self.ascending(self.x)

    @cached_property
    def median(self) -> str:
        return self.quantile(self.ordered, 0.5)

    @cached_property
    def changes(self) -> list[str]:
        return self.let_all(
            f"{current} - {previous}" for previous, current in pairwise(self.x)
        )

    def lagged_products(self, lag: int) -> str:
        """Return the sum of the products of deviations that are `lag` rows apart."""
        return self.let(
            total(f"{a} * {b}" for a, b in zip(self.deviations, self.deviations[lag:]))
        )


def weighted_sum(values: Sequence[str], weights: Iterable[float]) -> str:
    """Build a weighted sum with constant weights, skipping those that are zero within floating-point error."""
    return total(
        f"{value} * {double(weight)}"
        for value, weight in zip(values, weights)
        if abs(weight) > 1e-14
    )
