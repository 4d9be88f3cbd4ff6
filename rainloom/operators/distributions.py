"""Aggregations for distribution charts: summary statistics, histograms, box plots and densities.

Each operator groups by `keys`, or aggregates over all rows when there are no keys.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainloom.columns import RAIN_NEXT
from rainloom.functions.arrow import get_group_indices, build_output_schema, to_lists
from rainloom.functions.sql import add_columns, aggregate, array, double, select, stack
from rainloom.functions.values import bin_index, exceeds, finite_or_null, reaches
from rainloom.operators.groups import attach
from rainloom.operators.ranks import quantile, running_totals, value_counts
from rainloom.workspace import materialize

MEASURE = "measure_name"
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Whiskers extend up to this many interquartile ranges beyond the box.
WHISKER_IQR_FACTOR = 1.5

DENSITY_POINTS = 200

_VALUES_PER_TASK = 500_000

# Cap on the squared distance in bandwidths. The kernel is about 1e-300 here; smaller values underflow, which is slow.
_KERNEL_UNDERFLOW_CUTOFF = 1380


def _numeric_value_counts(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], name: str = MEASURE
) -> DataFrame:
    return value_counts(
        df, keys, {column: f"double({column})" for column in columns}, name
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles of each column's finite values."""
    counts = add_columns(
        _numeric_value_counts(df, [], columns, "column_name"), {"mass": "value * n"}
    )
    ranked = running_totals(counts, ["column_name"], "value", ["n", "mass"])
    sum_of_squares = (
        "IF(count(*) = 1, 0D, sum(n * pow(value - mass_total / n_total, 2)))"
    )
    agg_exprs = {
        "n_values": "sum(n)",
        "mean": "sum(mass) / sum(n)",
        "std": f"sqrt(try_divide({sum_of_squares}, sum(n) - 1))",
        "minimum": "min(value)",
        **{name: quantile(q) for name, q in QUARTILES.items()},
        "maximum": "max(value)",
    }
    column_names = df.sparkSession.sql(
        f"SELECT explode({array(map(repr, columns))}) AS column_name"
    )
    summary = column_names.join(
        aggregate(ranked, ["column_name"], agg_exprs), "column_name", "left"
    )
    return summary.fillna({"n_values": 0})


def describe_approx(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], accuracy: int = 500
) -> DataFrame:
    """Compute summary statistics in one pass. Each quartile has a relative rank error of at most 1 / `accuracy`."""

    def build_summary_expr(x: str) -> str:
        quartiles = f"approx_percentile({x}, {array(map(double, QUARTILES.values()))}, {accuracy})"
        return f"struct(count({x}) AS n, avg({x}) AS mean, min({x}) AS low, {quartiles} AS q, max({x}) AS high)"

    def unpack_stats(s: str) -> dict[str, str]:
        quartiles = {name: f"{s}.q[{i}]" for i, name in enumerate(QUARTILES)}
        return {
            "n_values": f"{s}.n",
            "mean": f"{s}.mean",
            "minimum": f"{s}.low",
            **quartiles,
            "maximum": f"{s}.high",
        }

    summaries = aggregate(
        df,
        keys,
        {column: build_summary_expr(finite_or_null(column)) for column in columns},
    )
    return stack(
        summaries, keys, MEASURE, {column: unpack_stats(column) for column in columns}
    ).filter("n_values > 0")


def histogram(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Count values in equal-width bins, including empty bins.

    The number of bins is the larger of the Sturges and Freedman-Diaconis estimates, the latter capped at 2 sqrt(n).
    """
    group_cols = [*keys, MEASURE]
    ranked = running_totals(
        _numeric_value_counts(df, keys, columns), group_cols, "value", ["n"]
    )
    stats = aggregate(
        ranked,
        group_cols,
        {
            "size": "sum(n)",
            "low": "min(value)",
            "high": "max(value)",
            "iqr": f"{quantile(0.75)} - {quantile(0.25)}",
        },
    )
    freedman_diaconis = (
        "least(2 * sqrt(size), try_divide((high - low) * cbrt(size), 2 * iqr))"
    )
    sturges = "length(bin(size - 1)) + 1"
    bin_spec_exprs = {
        "bins": f"IF(low = high, 1, int(greatest({sturges}, ceil({freedman_diaconis}))))",
        "first_edge": "IF(low = high, low - 0.5, low)",
        "last_edge": "IF(low = high, high + 0.5, high)",
    }
    bin_specs = materialize(select(stats, group_cols, bin_spec_exprs))
    binned = attach(ranked.select(*group_cols, "value", "n"), bin_specs, group_cols)
    binned = add_columns(
        binned, {"bin_no": bin_index("value", "first_edge", "last_edge", "bins")}
    )
    bin_counts = aggregate(binned, [*group_cols, "bin_no"], {"n_values": "sum(n)"})
    bins = add_columns(bin_specs, {"bin_no": "explode(sequence(0, bins - 1))"})

    def get_edge(index: str) -> str:
        return f"IF({index} = bins, last_edge, first_edge + (last_edge - first_edge) * ({index}) / bins)"

    exprs = {
        "lower_edge": get_edge("bin_no"),
        "upper_edge": get_edge("bin_no + 1"),
        "n_values": "coalesce(n_values, 0)",
    }
    return select(
        bins.join(bin_counts, [*group_cols, "bin_no"], "left"),
        [*group_cols, "bin_no"],
        exprs,
    )


def box_stats(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], label: str = RAIN_NEXT
) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts for each column and class."""
    group_cols = [*keys, MEASURE, label]
    ranked = running_totals(
        _numeric_value_counts(df, [*keys, label], columns), group_cols, "value", ["n"]
    )
    quartiles = aggregate(
        ranked, group_cols, {name: quantile(q) for name, q in QUARTILES.items()}
    )
    fence_offset = f"{double(WHISKER_IQR_FACTOR)} * (q3 - q1)"
    low_fence = f"(q1 - {fence_offset})"
    high_fence = f"(q3 + {fence_offset})"
    agg_exprs = {
        "n_values": "sum(n)",
        **{name: f"min({name})" for name in QUARTILES},
        "lower_whisker": f"min(least(q1, IF({reaches('value', low_fence)}, value, NULL)))",
        "upper_whisker": f"max(greatest(q3, IF({reaches(high_fence, 'value')}, value, NULL)))",
        "low_outliers": f"sum(IF({exceeds(low_fence, 'value')}, n, 0))",
        "high_outliers": f"sum(IF({exceeds('value', high_fence)}, n, 0))",
    }
    return aggregate(
        attach(ranked.select(*group_cols, "value", "n"), quartiles, group_cols),
        group_cols,
        agg_exprs,
    )


def class_density(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    label: str = RAIN_NEXT,
    n_points: int = DENSITY_POINTS,
) -> DataFrame:
    """Estimate Gaussian kernel densities for the 'all', 'dry' and 'rain' populations, using Scott's bandwidth.

    Each class's grid extends three bandwidths beyond its range. Populations with zero variance produce no rows.
    """
    group_cols = [*keys, MEASURE, "population"]
    populations = {
        "population": f"explode(array('all', IF({label} = 1, 'rain', 'dry')))"
    }
    grids = _density_grids(add_columns(df, populations), keys, columns, n_points)
    counts = attach(
        add_columns(_numeric_value_counts(df, [*keys, label], columns), populations),
        grids,
        group_cols,
    )
    # Salt by value to spread each population over a number of tasks proportional to its size.
    salt = F.expr(f"pmod(hash(value), 1 + size div {_VALUES_PER_TASK})")
    counts = counts.repartition(*group_cols, salt).sortWithinPartitions(*group_cols)
    grid = [*group_cols, "size", "bandwidth", "start", "step"]

    def sum_kernels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value, n, bandwidth, start, step = (
                batch[c].to_numpy() for c in ("value", "n", *grid[-3:])
            )
            group_indices = get_group_indices(batch, group_cols)
            curves = np.empty((len(group_indices), n_points))
            for curve, rows in zip(curves, group_indices):
                z = (
                    start[rows[0]]
                    + step[rows[0]] * np.arange(n_points)
                    - value[rows, None]
                ) / bandwidth[rows[0]]
                curve[:] = n[rows] @ np.exp(
                    -0.5 * np.minimum(z * z, _KERNEL_UNDERFLOW_CUTOFF)
                )
            yield batch.select(grid).take(
                [rows[0] for rows in group_indices]
            ).append_column("curve", to_lists(curves))

    curves = counts.mapInArrow(
        sum_kernels, build_output_schema(counts, grid, "curve array<double>")
    )
    curves = aggregate(
        curves, grid, {"curve": array(f"sum(get(curve, {i}))" for i in range(n_points))}
    )
    exprs = {
        "grid_value": "start + step * point_no",
        "density": f"kernels / (size * bandwidth * {double(math.sqrt(2 * math.pi))})",
    }
    return select(
        curves.selectExpr(*grid, "posexplode(curve) AS (point_no, kernels)"),
        [*group_cols, "point_no"],
        exprs,
    )


def _density_grids(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], n_points: int
) -> DataFrame:
    def build_summary_expr(x: str) -> str:
        return f"struct(count({x}) AS size, stddev_samp({x}) AS std, min({x}) AS low, max({x}) AS high)"

    def build_grid(s: str) -> dict[str, str]:
        bandwidth = f"IF({s}.high > {s}.low, {s}.std * pow({s}.size, -0.2D), NULL)"
        margin = f"IF(population = 'all', 0, 3) * {bandwidth}"
        return {
            "size": f"{s}.size",
            "bandwidth": bandwidth,
            "start": f"{s}.low - {margin}",
            "step": f"({s}.high - {s}.low + 2 * {margin}) / {n_points - 1}",
        }

    group_cols = [*keys, "population"]
    stats = aggregate(
        df,
        group_cols,
        {column: build_summary_expr(finite_or_null(column)) for column in columns},
    )
    return stack(
        stats, group_cols, MEASURE, {column: build_grid(column) for column in columns}
    ).filter("bandwidth > 0")
