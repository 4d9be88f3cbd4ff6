"""Preprocessing, feature selection, resampling and model queries on an externally extracted feature matrix."""

from pyspark.sql import DataFrame, SparkSession

from rainloom.columns import CORE_MEASURES, SPLIT, STATION, TEST, TIME, TRAIN
from rainloom.functions.names import name_collisions
from rainloom.functions.sql import add_columns, select
from rainloom.learning import per_series, selection, transforms
from rainloom.learning.examples import TrainTestData, with_prediction
from rainloom.learning.learners import LEARNERS, score_knn
from rainloom.learning.mutual_information import mutual_information
from rainloom.learning.significance import significance_tests
from rainloom.learning.smote import synthetic_rows
from rainloom.matrix import FEATURES, LABEL, ROW_ID, FeatureMatrix
from rainloom.neighbours.approximate import approximate_neighbours
from rainloom.neighbours.join import nearest_neighbours
from rainloom.operators import correlation
from rainloom.operators.labels import with_next_label
from rainloom.plans.experiments import compare_learners
from rainloom.plans.feature_sets import N_CUSTOM_FEATURES, N_MEMORY_FEATURES
from rainloom.session import tuned
from rainloom.sources.splits import read_prepared
from rainloom.sources.tables import read_table
from rainloom.workspace import materialize, new_scratch_path


def _read_feature_matrix(spark: SparkSession, folder: str) -> FeatureMatrix:
    return FeatureMatrix.from_columns(read_table(spark, folder, "feature_rows"))


def _read_imputed_matrix(spark: SparkSession, folder: str) -> FeatureMatrix:
    return transforms.impute_median(
        _read_feature_matrix(spark, folder), unfitted="zero"
    )


def _read_standardized_matrix(spark: SparkSession, folder: str) -> FeatureMatrix:
    return transforms.standardize(
        _read_imputed_matrix(spark, folder), keep_constant=False
    )


@tuned
def sanitize_names(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the extractor's feature names to safe column names and flag collisions."""
    return name_collisions(read_table(spark, folder, "feature_catalog"), "raw_name")


@tuned
def collinear_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find feature pairs so highly correlated in the training set that one of the two is redundant."""
    matrix = _read_feature_matrix(spark, folder)
    pairs = correlation.pairwise_correlations(matrix.train, [], FEATURES)
    return correlation.collinear_pairs(
        correlation.name_pairs(pairs, [], matrix.names), []
    )


@tuned
def standardize(spark: SparkSession, folder: str) -> DataFrame:
    """Scale each feature to zero mean and unit variance using training set statistics."""
    return transforms.standardize(_read_feature_matrix(spark, folder)).rows


@tuned
def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing values with the exact training set median."""
    return transforms.impute_median(_read_feature_matrix(spark, folder)).rows


@tuned
def impute_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Replace infinities with the training minimum or maximum, and missing values with the training median."""
    return transforms.impute_extremes(_read_feature_matrix(spark, folder)).rows


@tuned
def drop_constant(spark: SparkSession, folder: str) -> DataFrame:
    """Write the matrix without features that are constant in the training set, and return a per-feature report."""
    features_df = read_table(spark, folder, "feature_rows")
    statistics = transforms.compute_feature_statistics(
        FeatureMatrix.from_columns(features_df)
    )
    report = materialize(
        select(
            statistics,
            ["feature", "n_values", "minimum", "maximum"],
            {"kept": "varies"},
        )
    )
    constant_features = [row.feature for row in report.filter("NOT kept").collect()]
    features_df.drop(*constant_features).write.parquet(
        new_scratch_path(spark, "varying-features")
    )
    return report


@tuned
def select_mrmr(
    spark: SparkSession, folder: str, count: int = N_CUSTOM_FEATURES
) -> DataFrame:
    """Select features greedily by minimum redundancy and maximum relevance (mRMR) to the rain label."""
    return selection.select_mrmr(_read_imputed_matrix(spark, folder), count)


@tuned
def select_mutual_info(
    spark: SparkSession, folder: str, count: int = N_MEMORY_FEATURES
) -> DataFrame:
    """Score non-constant features by mutual information with the rain label and mark the top `count` as selected."""
    return selection.mark_top_k(
        mutual_information(_read_imputed_matrix(spark, folder)), "mutual_info", count
    )


@tuned
def select_significant(spark: SparkSession, folder: str) -> DataFrame:
    """Test non-constant features for association with the rain label, selecting at a 5% false discovery rate."""
    return significance_tests(_read_imputed_matrix(spark, folder))


@tuned
def smote(spark: SparkSession, folder: str) -> DataFrame:
    """Balance the training set with SMOTE, returning the original rows plus synthetic rows and their provenance."""
    matrix = _read_imputed_matrix(spark, folder)
    synthetic_df = synthetic_rows(matrix)
    original_df = select(
        matrix.train, [LABEL, FEATURES], {"synthetic": "false", "sample_id": ROW_ID}
    )
    balanced_df = add_columns(synthetic_df, {"synthetic": "true"}).unionByName(
        original_df, allowMissingColumns=True
    )
    return balanced_df.select("synthetic", *synthetic_df.columns)


@tuned
def knn_join(spark: SparkSession, folder: str) -> DataFrame:
    """Find the exact five nearest neighbours in the training set for each test row."""
    matrix = _read_standardized_matrix(spark, folder).materialized()
    return nearest_neighbours(matrix.test, matrix.train)


@tuned
def knn_join_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Find five approximate nearest neighbours in the training set for each test row, with about 90% recall."""
    matrix = _read_standardized_matrix(spark, folder).materialized()
    return approximate_neighbours(matrix.test, matrix.train)


def _predict(spark: SparkSession, folder: str, model_name: str) -> DataFrame:
    return LEARNERS[model_name].predict(
        TrainTestData(_read_standardized_matrix(spark, folder))
    )


@tuned
def model_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Score the test set with a random forest of 100 bagged trees."""
    return _predict(spark, folder, "random_forest")


@tuned
def model_balanced_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Score the test set with a forest of 300 trees, without bagging and with the minority rain class upweighted."""
    return _predict(spark, folder, "balanced_forest")


@tuned
def model_mlp(spark: SparkSession, folder: str) -> DataFrame:
    """Score the test set with a multilayer perceptron that has one hidden layer."""
    return _predict(spark, folder, "mlp")


@tuned
def model_knn(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each test row by majority vote of its five nearest neighbours in the training set."""
    return with_prediction(
        score_knn(_read_standardized_matrix(spark, folder).materialized())
    )


@tuned
def model_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """Score the test set with a regularised logistic regression fitted to convergence."""
    return _predict(spark, folder, "logistic")


@tuned
def model_gbt_deep(spark: SparkSession, folder: str) -> DataFrame:
    """Score the test set with deep gradient-boosted trees trained at a high learning rate."""
    return _predict(spark, folder, "gbt_deep")


@tuned
def model_gbt_light(spark: SparkSession, folder: str) -> DataFrame:
    """Score the test set with small gradient-boosted trees trained at a low learning rate."""
    return _predict(spark, folder, "gbt_light")


@tuned
def model_svm(spark: SparkSession, folder: str) -> DataFrame:
    """Score the test set with the decision function of a support vector classifier."""
    return _predict(spark, folder, "svm")


@tuned
def model_gaussian_nb(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability of rain for each test row with Gaussian naive Bayes."""
    return _predict(spark, folder, "gaussian_nb")


@tuned
def model_per_station(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a logistic regression on each station's training rows and score that station's test rows."""
    labelled_df = with_next_label(*read_prepared(spark, folder))
    train_df, test_df = (
        labelled_df.filter(f"{SPLIT} = '{split}'") for split in (TRAIN, TEST)
    )
    models = per_series.fit_per_series(train_df, [STATION], CORE_MEASURES, LABEL)
    scored_df = per_series.score_per_series(test_df, models, [STATION], CORE_MEASURES)
    return scored_df.select(STATION, TIME, LABEL, "predicted", "score")


@tuned
def evaluate_models(spark: SparkSession, folder: str) -> DataFrame:
    """Compare seven classifiers by evaluation metrics and by fit and scoring time, each timed in isolation."""
    return compare_learners(
        _read_standardized_matrix(spark, folder).materialized(),
        new_scratch_path(spark, "learners"),
    )
