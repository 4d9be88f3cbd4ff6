"""Z-score standardisation within each series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rainloom.columns import SPLIT, TRAIN
from rainloom.functions.sql import add_columns, aggregate
from rainloom.operators.groups import attach


def exact_mean(column: str) -> str:
    """Build a SQL aggregate for the mean that avoids floating-point summation error for constant columns."""
    return f"IF(min({column}) = max({column}), min({column}), avg({column}))"


def scale(column: str) -> str:
    """Build a SQL aggregate for the population standard deviation, or 1 for a constant column."""
    return f"IF(min({column}) = max({column}), 1D, stddev_pop({column}))"


def standardize_per_series(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Standardise `columns` using the mean and population standard deviation of each series' training rows.

    Columns that are constant in the training rows are only centred. Series without training rows are dropped.
    """
    return apply_scaling(
        df, fit_scaling(df.filter(f"{SPLIT} = '{TRAIN}'"), keys, columns), keys, columns
    )


def fit_scaling(
    train_df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per series with the mean and scale of each column."""
    mean_exprs = {f"_{name}_mean": exact_mean(name) for name in columns}
    return aggregate(
        train_df, keys, mean_exprs | {f"_{name}_scale": scale(name) for name in columns}
    )


def apply_scaling(
    df: DataFrame, stats_df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    joined_df = attach(df, stats_df, keys)
    scaled_exprs = {
        name: f"({name} - _{name}_mean) / _{name}_scale" for name in columns
    }
    return add_columns(joined_df, scaled_exprs).select(*df.columns)
