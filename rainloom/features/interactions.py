"""Interaction features and cyclical time encodings."""

from collections.abc import Collection, Iterable

from rainloom.features.lags import delta_expr, lag_helper_name, with_lag_helpers
from rainloom.functions.times import CYCLE_LENGTHS, cycle_angle
from rainloom.functions.values import safe_ratio
from rainloom.operators.series import Features, combine_features


def pairwise_products(
    pairs: Iterable[tuple[str, str]], available_cols: Collection[str]
) -> Features:
    """Build the product of each pair of columns, skipping pairs with an unavailable column."""
    return Features(
        {
            f"{a}_x_{b}": f"{a} * {b}"
            for a, b in pairs
            if a in available_cols and b in available_cols
        }
    )


def weather_interactions(available_cols: Collection[str]) -> Features:
    """Build dew-point spread, humidity interaction, pressure tendency and wind features.

    Features that need a column missing from `available_cols` are skipped.
    """

    def spread_expr(lag: int) -> str:
        return f"({lag_helper_name('temperature', lag)} - {lag_helper_name('dew_point', lag)})"

    spread_cols = ("temperature", "dew_point")
    wind_cols = ("wind_gust", "wind_speed")
    tendency_ratio = safe_ratio(delta_expr("pressure", 6), delta_expr("pressure", 24))
    # (feature name, SQL expression, required measures, required lags)
    definitions = [
        ("temp_dewpoint_spread", spread_expr(0), spread_cols, ()),
        ("temp_dewpoint_spread_lag_1h", spread_expr(1), spread_cols, (1,)),
        (
            "temp_dewpoint_spread_delta_3h",
            f"{spread_expr(0)} - {spread_expr(3)}",
            spread_cols,
            (3,),
        ),
        (
            "humidity_temp_interaction",
            "humidity * temperature",
            ("humidity", "temperature"),
            (),
        ),
        (
            "humidity_dewpoint_interaction",
            "humidity * dew_point",
            ("humidity", "dew_point"),
            (),
        ),
        (
            "humidity_pressure_interaction",
            "humidity * pressure",
            ("humidity", "pressure"),
            (),
        ),
        ("pressure_tendency_3h", delta_expr("pressure", 3), ("pressure",), (3,)),
        ("pressure_tendency_6h", delta_expr("pressure", 6), ("pressure",), (6,)),
        ("pressure_tendency_ratio_6_24h", tendency_ratio, ("pressure",), (6, 24)),
        ("gust_speed_gap", "wind_gust - wind_speed", wind_cols, ()),
        ("gust_speed_ratio", safe_ratio("wind_gust", "wind_speed"), wind_cols, ()),
        ("wind_speed_power2", "wind_speed * wind_speed", ("wind_speed",), ()),
        (
            "wind_speed_power3",
            "wind_speed * wind_speed * wind_speed",
            ("wind_speed",),
            (),
        ),
    ]
    return combine_features(
        with_lag_helpers(
            {name: expr}, [(measure, lag) for measure in measures for lag in lags]
        )
        for name, expr, measures, lags in definitions
        if all(measure in available_cols for measure in measures)
    )


def cyclical_time(time_col: str) -> Features:
    """Encode hour of day, month and day of year as sine and cosine pairs."""
    return Features(
        {
            f"{field}_{trig_function}_v2": f"{trig_function}({cycle_angle(time_col, field)})"
            for field in CYCLE_LENGTHS
            for trig_function in ("sin", "cos")
        }
    )


def daily_and_yearly_cycles(time_col: str) -> Features:
    """Encode hour of day and day of year as sine and cosine pairs, using the custom feature set's column names."""
    hour_angle = cycle_angle(time_col, "hour")
    day_angle = cycle_angle(time_col, "dayofyear")
    return Features(
        {
            "sine_hour": f"sin({hour_angle})",
            "cosine_hour": f"cos({hour_angle})",
            "sine_day": f"sin({day_angle})",
            "cosine_day": f"cos({day_angle})",
        }
    )
