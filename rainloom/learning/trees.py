"""Random forests and gradient-boosted trees, fitted on the full training set."""

import math

from pyspark.ml.classification import GBTClassifier
from pyspark.sql import DataFrame

from rainloom.learning.boosting import boosted_scores
from rainloom.learning.examples import TrainTestData, score_rows
from rainloom.learning.forests import forest_scores
from rainloom.matrix import LABEL, ROW_ID, SEED

FOREST_DEPTH = 30
BOOSTED_TREES = 100

# MLlib has less overhead per pass but costs far more per value, so it boosts slower from this many training values up.
_MANY_VALUES = 4_000_000

# Each partition shuffles statistics for every node, feature and bin. Below this size, they outweigh the row data.
_MIN_ROWS_PER_PARTITION = 6000


def _repartition_train_rows(data: TrainTestData) -> DataFrame:
    max_partitions = math.ceil(data.n_train / _MIN_ROWS_PER_PARTITION)
    if data.partitions <= max_partitions:
        return data.train
    return data.train.repartition(max_partitions, ROW_ID).sortWithinPartitions(ROW_ID)


def forest(
    data: TrainTestData, trees: int, balanced: bool = False, depth: int = FOREST_DEPTH
) -> DataFrame:
    """Score the test rows with a random forest. If `balanced`, use balanced class weights and disable bagging."""
    class_weights = [
        data.n_train / (2 * size) if balanced else 1 for size in data.class_sizes
    ]
    return forest_scores(data, trees, depth, class_weights, bagged=not balanced)


def boosted_trees(
    data: TrainTestData, depth: int, rate: float, smallest_leaf: int = 1
) -> DataFrame:
    """Score the test rows with gradient-boosted trees, considering every feature at each split."""
    if data.n_train * data.width >= _MANY_VALUES:
        return boosted_scores(data, BOOSTED_TREES, depth, rate, smallest_leaf)
    classifier = GBTClassifier(
        labelCol=LABEL,
        maxIter=BOOSTED_TREES,
        maxDepth=depth,
        stepSize=rate,
        minInstancesPerNode=smallest_leaf,
        seed=SEED,
    )
    return score_rows(classifier.fit(_repartition_train_rows(data)), data.test)
