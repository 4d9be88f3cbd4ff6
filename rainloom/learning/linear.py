"""Linear classifiers that minimise |w|^2 / 2 plus a summed loss, with an unpenalised intercept.

Window features are nearly collinear and of very different scales, so quasi-Newton solvers need thousands of passes.
Newton's method is insensitive to both and needs about a dozen. In each pass every task sums the derivatives of its
rows, and Spark aggregates the partial sums. A fit either meets its optimality criterion or raises `ConvergenceError`.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rainloom.functions.arrow import join_bytes, split_bytes, to_matrix
from rainloom.functions.sql import array, double
from rainloom.matrix import FEATURES, LABEL

MAX_STEPS = 200

# Convergence threshold for logistic regression on the Newton decrement, which is about twice the optimality gap.
LOGISTIC_TOLERANCE = 1e-9

# Convergence threshold for the SVM on the duality gap, relative to the objective.
MARGIN_TOLERANCE = 1e-4

_STEP_LENGTHS = 2.0 ** np.arange(1, -30, -0.5)
_ROW_BATCH_SIZE = 2048
_COLLECTED_BYTES = 256 << 20


class ConvergenceError(RuntimeError):
    """Raised when a solver reaches its iteration limit before converging."""


@dataclass(frozen=True)
class LinearModel:
    intercept: float
    weights: list[float]

    def margin(self, features: str = FEATURES) -> str:
        """Return a SQL expression for the decision value of a feature array."""
        terms = (
            f"zip_with({features}, {array(map(double, self.weights))}, (x, w) -> x * w)"
        )
        return (
            f"aggregate({terms}, {double(self.intercept)}, (sum, term) -> sum + term)"
        )

    def probability(self, features: str = FEATURES) -> str:
        return f"1 / (1 + exp(-{self.margin(features)}))"


def fit_logistic(
    train: DataFrame, width: int, max_steps: int = MAX_STEPS
) -> LinearModel:
    """Fit a logistic regression on rows with a 0/1 label and `width` finite features."""
    solver = _NewtonSolver(train, width, max_steps)
    solver.minimise(_SoftplusLoss(corner=0.0, softness=1.0), LOGISTIC_TOLERANCE)
    return solver.model()


def fit_support_vectors(
    train: DataFrame, width: int, max_steps: int = MAX_STEPS
) -> LinearModel:
    """Fit a linear SVM by minimising a smoothed hinge loss with progressively less smoothing."""
    solver = _NewtonSolver(train, width, max_steps)
    smoothing = 0.5
    while True:
        objective, gap = solver.minimise(
            _SoftplusLoss(corner=1.0, softness=smoothing), share=MARGIN_TOLERANCE / 10
        )
        if gap <= MARGIN_TOLERANCE * objective:
            return solver.model()
        smoothing /= 5


@dataclass(frozen=True)
class _SoftplusLoss:
    """The loss softness * ln(1 + exp((corner - margin) / softness)), where the margin is signed by the row's label."""

    corner: float
    softness: float

    def value(self, margins: np.ndarray) -> np.ndarray:
        return self.softness * np.logaddexp(0, (self.corner - margins) / self.softness)

    def derivatives(self, rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the loss, hinge duality gap contribution, gradient and Hessian of `rows` as one flat array."""
        margins = rows @ weights
        slack = self.corner - margins
        duals = np.exp(-np.logaddexp(0, -slack / self.softness))
        curvature = duals * (1 - duals) / self.softness
        weighted_rows = rows[curvature > 1e-14] * np.sqrt(
            curvature[curvature > 1e-14, None]
        )
        loss_and_gap = (
            self.value(margins).sum(),
            (np.maximum(slack, 0) - duals * slack).sum(),
        )
        return np.concatenate(
            [loss_and_gap, -duals @ rows, (weighted_rows.T @ weighted_rows).ravel()]
        )


class _NewtonSolver:
    """Damped Newton solver on centred features. The first element of `weights` is the intercept."""

    def __init__(self, train: DataFrame, width: int, max_steps: int):
        self.train = train.select(LABEL, FEATURES)
        self.steps_left = max_steps
        self.partitions = self.train.rdd.getNumPartitions()
        self.centre = np.zeros(width)
        self.weights = np.zeros(width + 1)
        self.penalised = np.arange(width + 1) > 0
        count, *sums = self.total(lambda rows: rows[:, 0] @ rows, width + 1)
        self.centre = np.array(sums) / count

    def model(self) -> LinearModel:
        return LinearModel(
            float(self.weights[0] - self.centre @ self.weights[1:]),
            self.weights[1:].tolist(),
        )

    def minimise(
        self, loss: _SoftplusLoss, tolerance: float = 0.0, share: float = 0.0
    ) -> tuple[float, float]:
        """Iterate until decrement <= `tolerance` + `share` * objective, then return the objective and duality gap."""
        objective, gap, step, decrement = self.examine(loss, self.weights)
        while not decrement <= tolerance + share * objective:
            trial = self.examine(loss, self.weights + step)
            if not trial[0] <= objective * (1 + 1e-13):
                step = step * self.best_length(loss, step)
                trial = self.examine(loss, self.weights + step)
            self.weights = self.weights + step
            objective, gap, step, decrement = trial
        return objective, gap

    def examine(
        self, loss: _SoftplusLoss, weights: np.ndarray
    ) -> tuple[float, float, np.ndarray, float]:
        """Compute the objective, duality gap, Newton step and Newton decrement at `weights`."""
        if self.steps_left == 0:
            raise ConvergenceError(
                "The linear model did not reach its optimum in the steps allowed"
            )
        self.steps_left, size = self.steps_left - 1, len(weights)
        sums = self.total(
            lambda rows: loss.derivatives(rows, weights), 2 + size + size**2
        )
        gradient = sums[2 : 2 + size] + weights * self.penalised
        hessian = sums[2 + size :].reshape(size, size) + np.diag(self.penalised + 1e-12)
        scale = 1 / np.sqrt(np.diag(hessian))
        step = -scale * np.linalg.solve(
            hessian * scale * scale[:, None] + 1e-13 * np.eye(size), scale * gradient
        )
        return (
            sums[0] + weights[1:] @ weights[1:] / 2,
            sums[1],
            step,
            abs(gradient @ step),
        )

    def best_length(self, loss: _SoftplusLoss, step: np.ndarray) -> float:
        """Run a line search that evaluates all candidate step lengths in a single pass."""
        candidates = self.weights[:, None] + step[:, None] * _STEP_LENGTHS
        losses = self.total(
            lambda rows: loss.value(rows @ candidates).sum(axis=0), len(_STEP_LENGTHS)
        )
        return _STEP_LENGTHS[np.argmin(losses + (candidates[1:] ** 2).sum(axis=0) / 2)]

    def total(
        self, block_fn: Callable[[np.ndarray], np.ndarray], size: int
    ) -> np.ndarray:
        """Sum `block_fn` over all blocks of training rows. Each row is [1, centred features], negated for class 0."""
        centre = self.centre

        def compute_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
            for batch in batches:
                for block in (
                    batch.slice(start, _ROW_BATCH_SIZE)
                    for start in range(0, len(batch), _ROW_BATCH_SIZE)
                ):
                    rows = np.ones((len(block), len(centre) + 1))
                    np.subtract(to_matrix(block[FEATURES]), centre, out=rows[:, 1:])
                    rows *= 2 * block[LABEL].to_numpy()[:, None] - 1
                    yield block_fn(rows)

        def merge_partials(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _sum_partials(
                join_bytes(batch["sums"]).reshape(len(batch), -1).sum(axis=0)
                for batch in batches
            )

        partials_df = self.train.mapInArrow(
            lambda batches: _sum_partials(compute_partials(batches)), "sums binary"
        )
        n_partitions = self.partitions
        fan_in = max(2, _COLLECTED_BYTES // (8 * size))
        while n_partitions > fan_in:
            n_partitions = math.ceil(n_partitions / fan_in)
            partials_df = partials_df.repartition(n_partitions).mapInArrow(
                merge_partials, "sums binary"
            )
        return sum(np.frombuffer(row.sums) for row in partials_df.collect())


def _sum_partials(partials: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    if isinstance(sums := sum(partials), np.ndarray):
        yield pa.record_batch({"sums": split_bytes(sums, np.array([0, len(sums)]))})
