"""A separate logistic regression for every series, each minimising |w|^2 / 2 plus its summed logistic loss.

Short series are fitted by Newton's method within a single task. Long series use the same iterations, but their
rows stay distributed: every task computes partial sums of the derivatives, and Spark aggregates them.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainloom.functions.arrow import (
    get_group_indices,
    build_output_schema,
    to_lists,
    to_matrix,
)
from rainloom.functions.sql import add_columns, aggregate, array, double, select, total
from rainloom.operators.groups import attach
from rainloom.workspace import materialize

ROWS_PER_TASK = 500_000

_MAX_STEPS = 100
_STEP_TOLERANCE = 1e-7


def fit_per_series(
    train: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    label: str,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Fit each series and return its `weights` (intercept first), or `only_class` if it has a single label."""
    keys = list(keys)
    examples_df = materialize(
        select(train, keys, {"x": array(["1D", *columns]), "y": f"double({label})"})
    )
    stats_df = aggregate(
        examples_df,
        keys,
        {"n": "count(*)", "only_class": "IF(min(y) = max(y), min(y), NULL)"},
    )
    examples_df = attach(
        examples_df, stats_df.filter("only_class IS NULL").drop("only_class"), keys
    )
    models_df = _fit_in_tasks(examples_df.filter(f"n <= {rows_per_task}"), keys)
    long_series_keys_df = stats_df.filter(
        f"only_class IS NULL AND n > {rows_per_task}"
    ).select(*keys)
    if not long_series_keys_df.isEmpty():
        long_series_df = materialize(examples_df.filter(f"n > {rows_per_task}"))
        models_df = models_df.unionByName(
            _fit_across_tasks(long_series_df, long_series_keys_df, len(columns) + 1)
        )
    return stats_df.drop("n").join(models_df, keys, "left")


def score_per_series(
    df: DataFrame, models_df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add `predicted` and `score`, the probability of class 1, which is null for a series without a model."""
    margin = total(
        f"weights[{i}] * {column}" for i, column in enumerate(["1D", *columns])
    )
    score = f"coalesce(only_class, 1 / (1 + exp(-{margin})))"
    prediction_exprs = {
        "predicted": f"int(coalesce({score} > 0.5D, false))",
        "score": score,
    }
    return select(attach(df, models_df, keys, "left"), df.columns, prediction_exprs)


def _compute_loss_and_derivatives(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the logistic loss, gradient and Hessian of the given rows as one flat array."""
    margin = x @ weights
    softplus = np.logaddexp(0, margin)
    probability = np.exp(margin - softplus)
    hessian = x.T * (probability * (1 - probability)) @ x
    return np.concatenate(
        [[(softplus - y * margin).sum()], (probability - y) @ x, hessian.ravel()]
    )


def _initial_state(size: int) -> np.ndarray:
    """Return the initial solver state, laid out as [best objective, next weights to evaluate, last step]."""
    return np.concatenate([[np.finfo(float).max], np.zeros(2 * size)])


def _next_state(state: np.ndarray, derivatives: np.ndarray) -> np.ndarray:
    """Take a Newton step from the current weights, or backtrack by half a step if the objective increased."""
    weights, step = state[1:].reshape(2, -1)
    size = len(weights)
    penalized = np.arange(size) > 0
    objective = derivatives[0] + weights[1:] @ weights[1:] / 2
    if objective * (1 - 1e-12) > state[0]:
        return np.concatenate([state[:1], weights - step / 2, step / 2])
    hessian = derivatives[size + 1 :].reshape(size, size) + np.diag(penalized)
    step = -np.linalg.solve(hessian, derivatives[1 : size + 1] + weights * penalized)
    return np.concatenate([[objective], weights + step, step])


def _fit_in_tasks(df: DataFrame, keys: list[str]) -> DataFrame:
    def fit_series(series: pa.Table) -> pa.Table:
        x = to_matrix(series["x"])
        y = series["y"].to_numpy()
        state = _initial_state(x.shape[1])
        for _ in range(_MAX_STEPS):
            state = _next_state(
                state, _compute_loss_and_derivatives(x, y, state[1 : x.shape[1] + 1])
            )
            weights, step = state[1:].reshape(2, -1)
            if np.abs(step).max() <= _STEP_TOLERANCE:
                return (
                    series.select(keys)
                    .slice(0, 1)
                    .append_column("weights", to_lists(weights[None]))
                )
        raise RuntimeError(
            f"The model of {series.select(keys).slice(0, 1).to_pylist()} did not converge"
        )

    return df.groupBy(*keys).applyInArrow(
        fit_series, build_output_schema(df, keys, "weights array<double>")
    )


def _fit_across_tasks(df: DataFrame, series_keys_df: DataFrame, size: int) -> DataFrame:
    keys = series_keys_df.columns

    def compute_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = to_matrix(batch["x"])
            y = batch["y"].to_numpy()
            weights = to_matrix(batch["weights"])
            for indices in get_group_indices(batch, keys):
                partial = _compute_loss_and_derivatives(
                    x[indices], y[indices], weights[indices[0]]
                )
                yield batch.select(keys).slice(indices[0], 1).append_column(
                    "share", to_lists(partial[None])
                )

    @F.arrow_udf("array<double>")
    def update_states(states: pa.Array, sums: pa.Array) -> pa.Array:
        return to_lists(
            np.array(list(map(_next_state, to_matrix(states), to_matrix(sums))))
        )

    weight_exprs = {"weights": f"slice(state, 2, {size})"}
    has_converged = f"forall(slice(state, {size + 2}, {size}), step -> abs(step) <= {double(_STEP_TOLERANCE)})"
    sum_exprs = {
        "sums": array(f"sum(share[{i}])" for i in range(1 + size + size * size))
    }
    states_df = add_columns(
        series_keys_df, {"state": array(map(double, _initial_state(size)))}
    )
    converged_dfs = []
    for _ in range(_MAX_STEPS):
        partials_df = attach(df, select(states_df, keys, weight_exprs), keys)
        partials_df = partials_df.mapInArrow(
            compute_partials, build_output_schema(df, keys, "share array<double>")
        )
        states_df = states_df.join(aggregate(partials_df, keys, sum_exprs), keys)
        states_df = materialize(
            states_df.select(*keys, update_states("state", "sums").alias("state"))
        )
        converged_dfs.append(
            select(states_df.filter(has_converged), keys, weight_exprs)
        )
        states_df = states_df.filter(f"NOT {has_converged}")
        if states_df.isEmpty():
            return reduce(DataFrame.unionByName, converged_dfs)
    raise RuntimeError(
        f"The model of {states_df.select(*keys).first().asDict()} did not converge"
    )
