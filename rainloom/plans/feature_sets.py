"""Build the four feature sets from prepared hours and labels, each as a finite-valued matrix of selected features.

All steps are fitted on the training rows only and applied to both splits.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from rainloom.banks.extract import (
    COMPACT_BANK,
    FULL_BANK,
    get_bank_feature_names,
    extract_feature_vectors,
    extract_measure_vectors,
)
from rainloom.banks.windows import MEASURE, WINDOW_SIZE
from rainloom.columns import CORE_MEASURES, RAIN, SPLIT, STATION, TIME, TRAIN
from rainloom.features import sets
from rainloom.functions.sql import add_columns, array
from rainloom.functions.times import hour_number
from rainloom.learning import transforms
from rainloom.learning.mutual_information import NEIGHBOURS, mutual_information
from rainloom.learning.selection import keep_selected, mark_top_k, select_mrmr
from rainloom.learning.significance import (
    FALSE_DISCOVERY_RATE,
    control_false_discoveries,
    fill_and_test,
)
from rainloom.learning.slices import slice_columns_with_missing
from rainloom.matrix import FEATURES, LABEL, ROW_ID, FeatureMatrix
from rainloom.operators.groups import attach
from rainloom.operators.labels import with_label
from rainloom.operators.ranks import assign_dense_ids
from rainloom.operators.series import PREPARED, Series, combine_features
from rainloom.operators.validation import require_columns, require_time
from rainloom.sources.files import Location
from rainloom.workspace import new_scratch_path

N_CUSTOM_FEATURES = 20
N_MEMORY_FEATURES = 60

# Exceeds the number of hours in the calendar range, so a station ID and an hour number form a unique row ID.
_HOURS_PER_STATION = 100_000_000

_HAS_LABEL = f"{LABEL} IS NOT NULL"


def _with_row_ids(matrix: FeatureMatrix, hours: DataFrame) -> FeatureMatrix:
    """Add deterministic row IDs."""
    df = attach(matrix.rows, assign_dense_ids(hours, STATION, "_station"), [STATION])
    df = add_columns(
        df, {ROW_ID: f"_station * {_HOURS_PER_STATION} + {hour_number(TIME)}"}
    ).drop("_station")
    return FeatureMatrix(df, matrix.names)


def _materialize_matrix(matrix: FeatureMatrix, hours: DataFrame) -> FeatureMatrix:
    """Add row IDs and materialize the matrix so later passes do not recompute it."""
    return _with_row_ids(matrix, hours).materialized()


def custom_matrix(
    hours: DataFrame,
    labels: DataFrame,
    n_features: int = N_CUSTOM_FEATURES,
    measures: Sequence[str] = CORE_MEASURES,
    lags: Mapping[str, Sequence[int]] | None = None,
) -> FeatureMatrix:
    """Return the custom features selected by minimum redundancy, maximum relevance (mRMR), in selection order.

    The full matrix is many times larger than the input, so it is stored compressed and deleted after selection.
    """
    lags = sets.fit_lags(hours, labels, measures) if lags is None else lags
    spark = hours.sparkSession
    scratch_path = new_scratch_path(hours.sparkSession, "custom-features")
    candidate_matrix = sets.build_custom_features(hours, labels, lags, measures)
    candidate_matrix.rows.write.parquet(scratch_path, compression="zstd")
    matrix = FeatureMatrix(
        spark.read.schema(candidate_matrix.rows.schema).parquet(scratch_path),
        candidate_matrix.names,
    )
    selected_matrix = _materialize_matrix(
        matrix.keep(
            [row.feature for row in sorted(select_mrmr(matrix, n_features).collect())]
        ),
        hours,
    )
    Location(spark, scratch_path).delete()
    return selected_matrix


def memory_matrix(
    hours: DataFrame,
    labels: DataFrame,
    n_features: int = N_MEMORY_FEATURES,
    measures: Sequence[str] = CORE_MEASURES,
) -> FeatureMatrix:
    """Select the top weather-memory features by mutual information and standardise them.

    No features are selected if a class has too few training rows.
    """
    matrix = _materialize_matrix(sets.memory_features(hours, labels, measures), hours)
    if min(matrix.class_sizes()[TRAIN]) <= NEIGHBOURS:
        return matrix.keep([])
    selection_df = mark_top_k(mutual_information(matrix), "mutual_info", n_features)
    return transforms.standardize(keep_selected(matrix, selection_df).materialized())


def full_bank_matrix(
    hours: DataFrame,
    labels: DataFrame,
    window_size: int = WINDOW_SIZE,
    measures: Sequence[str] = CORE_MEASURES,
) -> FeatureMatrix:
    """Return the full-bank features significantly associated with next-hour rain, with missing values imputed.

    Features are selected in one pass over the training windows. Only those selected are computed for all windows.
    """
    labelled_df, series = _labelled_hours(hours, labels, measures)
    train_df = labelled_df.filter(f"{SPLIT} = '{TRAIN}'")
    fill_values = _significant_feature_fills(
        *extract_measure_vectors(train_df, series, measures, FULL_BANK, window_size),
        train_df.count(),
    )
    vectors_df, names = extract_feature_vectors(
        labelled_df, series, measures, FULL_BANK, window_size, wanted=fill_values
    )
    return _with_row_ids(
        transforms.impute_extremes(
            FeatureMatrix(vectors_df.filter(_HAS_LABEL), names), fill_values
        ),
        hours,
    )


def compact_bank_matrix(
    hours: DataFrame,
    labels: DataFrame,
    window_size: int = WINDOW_SIZE,
    measures: Sequence[str] = CORE_MEASURES,
) -> FeatureMatrix:
    """Return all compact-bank features that have at least one training value, with missing values imputed."""
    vectors_df, names = extract_feature_vectors(
        *_labelled_hours(hours, labels, measures), measures, COMPACT_BANK, window_size
    )
    return transforms.impute_median(
        _materialize_matrix(FeatureMatrix(vectors_df.filter(_HAS_LABEL), names), hours),
        "dropped",
    )


def candidate_feature_names(
    feature_set: str, hours: DataFrame, labels: DataFrame, measures: Sequence[str]
) -> list[str]:
    """Return all feature names in a feature set, before filtering or selection."""
    if feature_set == "custom":
        return combine_features(
            sets.build_custom_groups(
                sets.fit_lags(hours, labels, measures), measures
            ).values()
        ).names
    if feature_set == "memory":
        return combine_features(sets.build_memory_groups(measures).values()).names
    return get_bank_feature_names(
        measures, {"full_bank": FULL_BANK, "compact_bank": COMPACT_BANK}[feature_set]
    )


def _labelled_hours(
    hours: DataFrame, labels: DataFrame, measures: Sequence[str]
) -> tuple[DataFrame, Series]:
    require_time(hours)
    require_columns(hours, measures)
    series = PREPARED.as_spaced_in(hours)
    # Each window is keyed by the hour that follows it, so that hour's rain is the window's next-hour label.
    labelled_df = with_label(
        hours.select(*series.row_key, *measures), labels, series, "left"
    )
    return labelled_df.withColumnRenamed(RAIN, LABEL), series


def _significant_feature_fills(
    vectors_df: DataFrame, names_by_measure: Mapping[str, Sequence[str]], n_hours: int
) -> dict[str, transforms.ImputationValues]:
    """Return imputation values for the significant features in the output of `extract_measure_vectors`.

    The false discovery rate is controlled jointly across all measures.
    """
    feature_names = [name for names in names_by_measure.values() for name in names]
    measure_index = (
        f"array_position({array(map(repr, names_by_measure))}, {MEASURE}) - 1"
    )
    shape = len(names_by_measure), n_hours, len(feature_names) // len(names_by_measure)
    columns = slice_columns_with_missing(
        vectors_df.filter(_HAS_LABEL), measure_index, shape, f"{STATION}, {TIME}"
    )
    selected_df = control_false_discoveries(
        fill_and_test(columns, n_hours), FALSE_DISCOVERY_RATE
    ).filter("selected")
    return {
        feature_names[row.position]: transforms.ImputationValues(
            row.low, row.high, row.median
        )
        for row in selected_df.collect()
    }
