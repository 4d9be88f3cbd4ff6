"""Classifiers that fit on a feature matrix's training rows and return a score and prediction for each test row."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml import Estimator
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import StandardScaler
from pyspark.sql import DataFrame

from rainloom.functions.sql import aggregate, double, select
from rainloom.functions.values import uniform
from rainloom.learning.examples import TrainTestData, score_rows, with_prediction
from rainloom.learning.linear import fit_logistic, fit_support_vectors
from rainloom.learning.selection import compute_class_moments
from rainloom.learning.trees import boosted_trees, forest
from rainloom.matrix import FEATURES, LABEL, ROW_ID, SEED, FeatureMatrix
from rainloom.neighbours.approximate import get_neighbour_join
from rainloom.workspace import materialize

# Added to every naive Bayes variance to avoid division by zero when a feature is constant within a class.
VARIANCE_FLOOR = 1e-9

HIDDEN_UNITS = 100
NETWORK_MAX_EPOCHS = 500

# Early stopping: evaluate the MLP on held-out training rows at this interval and stop when the loss fails to improve.
_EPOCHS_PER_VALIDATION = 10
_VALIDATION_FRACTION = 0.1
_MIN_IMPROVEMENT = 1e-3


@dataclass(frozen=True)
class Learner:
    """A classifier whose `score` returns each test row's ID, label and score. Scores above `threshold` predict rain."""

    method: str
    score: Callable[[TrainTestData], DataFrame]
    threshold: float = 0.5

    @classmethod
    def of(
        cls,
        method: str,
        estimator_factory: Callable[[TrainTestData], Estimator],
        threshold: float = 0.5,
    ) -> "Learner":
        """Wrap any MLlib classifier that reads the columns `features` and `rain_next`."""
        return cls(
            method,
            lambda data: score_rows(estimator_factory(data).fit(data.train), data.test),
            threshold,
        )

    def predict(self, data: TrainTestData) -> DataFrame:
        return with_prediction(self.score(data), self.threshold)


def _score_logistic_regression(data: TrainTestData) -> DataFrame:
    model = fit_logistic(data.arrays, data.width)
    return select(data.matrix.test, [ROW_ID, LABEL], {"score": model.probability()})


def _score_linear_svm(data: TrainTestData) -> DataFrame:
    model = fit_support_vectors(data.arrays, data.width)
    return select(data.matrix.test, [ROW_ID, LABEL], {"score": model.margin()})


def _score_mlp(data: TrainTestData) -> DataFrame:
    """Fit a single-hidden-layer MLP with early stopping and score the test rows.

    Features are standardised first because sigmoid units saturate on large inputs.
    """
    scaler = StandardScaler(withMean=True, inputCol=FEATURES, outputCol="scaled").fit(
        data.train
    )
    scaled_df = scaler.transform(data.train).drop(FEATURES)
    is_validation = f"{uniform(ROW_ID, SEED)} < {double(_VALIDATION_FRACTION)}"
    train_df = materialize(scaled_df.filter(f"NOT {is_validation}"))
    validation_df = materialize(scaled_df.filter(is_validation))
    mlp = MultilayerPerceptronClassifier(
        featuresCol="scaled",
        labelCol=LABEL,
        layers=[len(data.matrix.names), HIDDEN_UNITS, 2],
        maxIter=_EPOCHS_PER_VALIDATION,
        seed=SEED,
    )
    log_loss_expr = (
        f"coalesce(avg(-ln(greatest(IF({LABEL} = 1, score, 1 - score), 1e-15D))), 0D)"
    )
    best_model, best_loss = None, math.inf
    for _ in range(NETWORK_MAX_EPOCHS // _EPOCHS_PER_VALIDATION):
        model = mlp.fit(train_df)
        loss = score_rows(model, validation_df).selectExpr(log_loss_expr).first()[0]
        if loss > best_loss - _MIN_IMPROVEMENT:
            break
        best_model, best_loss = model, loss
        mlp.setInitialWeights(model.weights)
    return score_rows(best_model, scaler.transform(data.test))


def score_knn(matrix: FeatureMatrix, recall: float | None = None) -> DataFrame:
    """Score each test row by the mean label of its five nearest training rows. Set `recall` for approximate search."""
    train_df, test_df = matrix.train, matrix.test
    labels_df = select(train_df, (), {"neighbour_id": ROW_ID, "vote": LABEL})
    votes_df = get_neighbour_join(recall)(test_df, train_df).join(
        labels_df, "neighbour_id"
    )
    return test_df.select(ROW_ID, LABEL).join(
        aggregate(votes_df, [ROW_ID], {"score": "avg(vote)"}), ROW_ID
    )


def _score_naive_bayes(data: TrainTestData) -> DataFrame:
    moments = (
        compute_class_moments(data.matrix)
        .toArrow()
        .sort_by([(LABEL, "ascending"), ("position", "ascending")])
    )
    means, variances = (
        moments[name].to_numpy().reshape(2, -1) for name in ("mean", "variance")
    )
    stddevs = np.sqrt(variances + VARIANCE_FLOOR)
    intercept = (
        math.log(data.class_sizes[1] / data.class_sizes[0])
        + np.log(stddevs[0] / stddevs[1]).sum()
    )
    # Clip the absolute z-scores so their squares do not overflow for rows far from both class means.
    dry_zscore, wet_zscore = (
        f"least(abs(x - {{mean_{c}}}) / {{std_{c}}}, 1e150D)" for c in (0, 1)
    )
    class_params = {
        "mean_0": means[0],
        "mean_1": means[1],
        "std_0": stddevs[0],
        "std_1": stddevs[1],
    }
    log_odds_terms = data.matrix.map_values(
        f"(pow({dry_zscore}, 2) - pow({wet_zscore}, 2)) / 2", **class_params
    )
    log_odds = f"aggregate({FEATURES}, {double(intercept)}, (sum, x) -> sum + x)"
    return select(
        log_odds_terms.test, [ROW_ID, LABEL], {"score": f"1 / (1 + exp(-{log_odds}))"}
    )


def make_knn_learner(recall: float | None = None) -> Learner:
    method = (
        "Exact five nearest neighbours"
        if recall is None
        else f"Five near neighbours at recall {recall}"
    )
    return Learner(method, lambda data: score_knn(data.matrix, recall))


LEARNERS = {
    "random_forest": Learner("Random forest", partial(forest, trees=100)),
    "balanced_forest": Learner(
        "Forest, unbagged and class-weighted", partial(forest, trees=300, balanced=True)
    ),
    "mlp": Learner("MLlib sigmoid network with L-BFGS", _score_mlp),
    "knn": make_knn_learner(),
    "logistic": Learner(
        "Logistic regression by Newton steps", _score_logistic_regression
    ),
    "gbt_deep": Learner(
        "Boosted trees, depth 6", partial(boosted_trees, depth=6, rate=0.3)
    ),
    "gbt_light": Learner(
        "Boosted trees, depth 5",
        partial(boosted_trees, depth=5, rate=0.1, smallest_leaf=20),
    ),
    "svm": Learner(
        "Linear support-vector classifier by Newton steps",
        _score_linear_svm,
        threshold=0.0,
    ),
    "gaussian_nb": Learner("Gaussian naive Bayes", _score_naive_bayes),
}
