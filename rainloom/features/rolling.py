"""Rolling window statistics for each measure."""

from collections.abc import Sequence

from rainloom.features.lags import lag_helper_name, with_lag_helpers
from rainloom.functions.sql import double
from rainloom.functions.values import safe_ratio
from rainloom.operators.series import Features, combine_features, trailing_frame
from rainloom.operators.sliding import SlidingAggregate

MOMENT_SIZES = (3, 6, 12)
SUMMARY_HOURS = (3, 6, 12, 24, 48)

# Minimum number of non-null values required for each moment.
_MIN_OBSERVATIONS = {"mean": 1, "std": 2, "skew": 3, "kurt": 4}

# At or below this variance, skewness and kurtosis would only describe floating-point noise.
_NOISE_VARIANCE = 1e-14


class _RollingFrame:
    """Builds aggregates of a column over the `size` previous rows and tracks which ones are referenced."""

    def __init__(self, column: str, size: int, fewest: int = 0):
        self.column = column
        self._size = size
        self._fewest = fewest
        self._used: dict[str, SlidingAggregate] = {}

    def __call__(self, function: str) -> str:
        name = f"_{self.column}_{function}_of_{self._fewest}_to_{self._size}"
        self._used[name] = SlidingAggregate(
            function, self.column, self._size, self._fewest
        )
        return name

    def features(self, columns: dict[str, str]) -> Features:
        return Features(columns=columns, sliding=dict(self._used), lookback=self._size)


def rolling_moments(
    measures: Sequence[str], sizes: Sequence[int] = MOMENT_SIZES
) -> Features:
    """Build the mean, sample standard deviation, and bias-corrected skewness and kurtosis of the previous rows.

    Nulls are ignored. A moment is omitted for window sizes below its minimum number of observations.
    """
    return combine_features(
        _moment(column, size, moment)
        for size in sorted(sizes)
        for moment, min_observations in _MIN_OBSERVATIONS.items()
        if size >= min_observations
        for column in measures
    )


def _moment(column: str, size: int, moment: str) -> Features:
    frame = _RollingFrame(column, size)
    if moment == "mean":
        expr = frame("avg")
    elif moment == "std":
        expr = frame("stddev_samp")
    else:
        count, std = frame("count"), frame("stddev_samp")
        if moment == "skew":
            zero_variance_value = "0D"
            corrected_expr = (
                f"{frame('skewness')} * sqrt({count} * ({count} - 1)) / ({count} - 2)"
            )
        else:
            zero_variance_value = "-3D"
            corrected_expr = f"(({count} + 1) * {frame('kurtosis')} + 6) * ({count} - 1) / (({count} - 2) * ({count} - 3))"
        expr = (
            f"CASE WHEN {count} < {_MIN_OBSERVATIONS[moment]} THEN NULL WHEN {std} = 0 THEN {zero_variance_value} "
            f"WHEN {std} * {std} * ({count} - 1) / {count} > {double(_NOISE_VARIANCE)} THEN {corrected_expr} END"
        )
    return frame.features({f"{column}_roll_{size}_{moment}": expr})


def rolling_summary(
    measures: Sequence[str], hours: Sequence[int] = SUMMARY_HOURS
) -> Features:
    """Build the mean, standard deviation, min, max and range of the previous hours.

    Also includes the current value minus that mean. All features are null until the window is at least half
    full and has at least two observations.
    """
    features = []
    for n in hours:
        frames = [
            _RollingFrame(column, n, fewest=max(2, n // 2)) for column in measures
        ]
        summaries = [_summary(frame, n) for frame in frames]
        for statistic in summaries[0] if summaries else ():
            for frame, summary in zip(frames, summaries):
                features.append(
                    frame.features({f"{frame.column}_{statistic}": summary[statistic]})
                )
    return combine_features(features)


def _summary(frame: _RollingFrame, n: int) -> dict[str, str]:
    return {
        f"roll_{n}h_mean": frame("avg"),
        f"roll_{n}h_std": frame("stddev_samp"),
        f"roll_{n}h_min": frame("min"),
        f"roll_{n}h_max": frame("max"),
        f"roll_{n}h_range": f"{frame('max')} - {frame('min')}",
        f"vs_roll_{n}h_mean": f"{frame.column} - {frame('avg')}",
    }


def spread_and_trend(
    measures: Sequence[str], hours: int = 24, zscore_hours: int = 24
) -> Features:
    """Build the range, interquartile range, z-score of the previous value and endpoint slope over full windows."""
    return combine_features(
        _spread(column, hours) + _zscore(column, zscore_hours) + _slope(column, hours)
        for column in measures
    )


def _spread(column: str, n: int) -> Features:
    frame = _RollingFrame(column, n, fewest=n)
    return frame.features(
        {
            f"{column}_range_{n}h": f"{frame('max')} - {frame('min')}",
            f"{column}_iqr_{n}h": frame("iqr"),
        }
    )


def _zscore(column: str, n: int) -> Features:
    frame = _RollingFrame(column, n, fewest=n)
    zscore = safe_ratio(
        f"{lag_helper_name(column, 1)} - {frame('avg')}", frame("stddev_samp")
    )
    return frame.features({}) + with_lag_helpers(
        {f"{column}_zscore_{n}h": zscore}, [(column, 1)]
    )


def _slope(column: str, n: int) -> Features:
    slope = f"({lag_helper_name(column, 1)} - {lag_helper_name(column, n + 1)}) / {n}"
    return with_lag_helpers(
        {f"{column}_slope_{n}h": slope}, [(column, 1), (column, n + 1)]
    )


def rolling_profile(measures: Sequence[str], size: int = 12) -> Features:
    """Build the mean and sample standard deviation of the `size` rows ending at the current row.

    Both are null unless the window has `size` non-null values.
    """
    return combine_features(
        Features(
            columns={
                f"{c}_{name}_{size}": f"IF(_{c}_count_{size} = {size}, _{c}_{function}_{size}, NULL)"
            },
            frames={
                f"_{c}_{agg}_{size}": (f"{agg}({c})", trailing_frame(size))
                for agg in ("count", function)
            },
            lookback=size - 1,
        )
        for c in measures
        for name, function in (("mean", "avg"), ("std", "stddev_samp"))
    )
