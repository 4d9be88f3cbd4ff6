"""DuckDB reference SQL for the feature queries, each using a single window over the full series."""

from itertools import combinations

from rainloom.columns import BRACKETED_MEASURES, CORE_MEASURES
from rainloom.queries.common_sql import BY_SERIES, BY_STATION, LABELLED, READINGS, each

_MEASURE_PAIRS = list(combinations(CORE_MEASURES, 2))
_WINDOW_HOURS = (3, 6, 12, 24, 48)


def _over_preceding(agg_expr: str, window_size: int) -> str:
    return f"{agg_expr} OVER (w ROWS BETWEEN {window_size} PRECEDING AND 1 PRECEDING)"


def _alias_columns(columns: dict[str, str]) -> str:
    return ", ".join(f"{sql} AS {name}" for name, sql in columns.items())


def _measure_list_sql(templates) -> str:
    """Build a single SQL list containing each template expanded for every core measure."""
    return f"[{', '.join(map(each, templates))}]"


def _as_lists(templates: dict[str, str]) -> str:
    return _alias_columns(
        {name: _measure_list_sql([template]) for name, template in templates.items()}
    )


def _rolling_moments(n: int) -> dict[str, str]:
    count = _over_preceding("count({c})", n)
    is_constant = f"{_over_preceding('min({c})', n)} = {_over_preceding('max({c})', n)}"
    values = _over_preceding("list({c})", n)
    variance = _over_preceding("var_pop({c})", n)

    def standardized_moment(order: int) -> str:
        return f"list_avg([pow(x - {_over_preceding('avg({c})', n)}, {order}) FOR x IN {values}]) / pow({variance}, {order / 2})"

    def guard_moment(min_count: int, if_constant: int, expr: str) -> str:
        return f"if({count} < {min_count}, NULL, if({is_constant}, {if_constant}, if({variance} > 1e-14, {expr}, NULL)))"

    moments = {
        f"roll_{n}_mean": _over_preceding("avg({c})", n),
        f"roll_{n}_std": _over_preceding("stddev_samp({c})", n),
        f"roll_{n}_skew": guard_moment(
            3,
            0,
            f"{standardized_moment(3)} * sqrt({count} * ({count} - 1)) / ({count} - 2)",
        ),
    }
    kurtosis = f"(({count} + 1) * ({standardized_moment(4)} - 3) + 6) * ({count} - 1) / (({count} - 2) * ({count} - 3))"
    return moments | (
        {f"roll_{n}_kurt": guard_moment(4, -3, kurtosis)} if n > 3 else {}
    )


def _rolling_summary(n: int) -> dict[str, str]:
    mean, minimum, maximum = (
        _over_preceding(f"{function}({{c}})", n) for function in ("avg", "min", "max")
    )
    stats = {
        f"roll_{n}h_mean": mean,
        f"roll_{n}h_std": _over_preceding("stddev_samp({c})", n),
        f"roll_{n}h_min": minimum,
        f"roll_{n}h_max": maximum,
        f"roll_{n}h_range": f"{maximum} - {minimum}",
        f"vs_roll_{n}h_mean": f"{{c}} - {mean}",
    }
    return {
        name: f"if(row_no > {max(2, n // 2)}, {sql}, NULL)"
        for name, sql in stats.items()
    }


def _rolling_rain_features(n: int) -> dict[str, str]:
    return {
        f"precip_sum_{n}h": _over_preceding("sum(precipitation)", n),
        f"precip_max_{n}h": _over_preceding("max(precipitation)", n),
        f"wet_ratio_{n}h_v2": f"avg(wet) OVER (w ROWS {n - 1} PRECEDING)",
    }


def _diff(column: str, offset: int = 1) -> str:
    return f"({column} - lag({column}, {offset}) OVER w)"


_DIFFS = {f"{c}_diff": _diff(c) for c in CORE_MEASURES}
_DIFFS |= {
    f"{a}_diff_x_{b}_diff": f"{_diff(a)} * {_diff(b)}" for a, b in _MEASURE_PAIRS
}
_MOMENTS = _rolling_moments(3) | _rolling_moments(6) | _rolling_moments(12)
_SUMMARIES = {
    name: sql for n in _WINDOW_HOURS for name, sql in _rolling_summary(n).items()
}
_LAGS = {f"lag_{k}h": f"lag({{c}}, {k}) OVER w" for k in (1, 2, *_WINDOW_HOURS)}
_LAGS |= {f"delta_{k}h": _diff("{c}", k) for k in (1, 3, 6)}

_RANGE = f"{_over_preceding('max({c})', 24)} - {_over_preceding('min({c})', 24)}"
_IQR = f"{_over_preceding('quantile_cont({c}, 0.75)', 24)} - {_over_preceding('quantile_cont({c}, 0.25)', 24)}"
_ZSCORE = f"(lag({{c}}) OVER w - {_over_preceding('avg({c})', 24)}) / ({_over_preceding('stddev_samp({c})', 24)} + 1e-6)"
_SPREAD = {
    "{c}_range_24h": f"if(row_no > 24, {_RANGE}, NULL)",
    "{c}_iqr_24h": f"if(row_no > 24, {_IQR}, NULL)",
    "{c}_zscore_24h": f"if(row_no > 24, if({_RANGE} = 0, 0, {_ZSCORE}), NULL)",
    "{c}_slope_24h": "(lag({c}) OVER w - lag({c}, 25) OVER w) / 24",
}

_STREAKS = {
    "wet_streak_hours": "wet * streak",
    "dry_streak_hours": "(1 - wet) * streak",
    "wet_streak_log": "ln(1 + wet * streak)",
    "dry_streak_log": "ln(1 + (1 - wet) * streak)",
    "wet_ratio_6h": "if(row_no >= 6, avg(wet) OVER (w ROWS 5 PRECEDING), NULL)",
    "wet_ratio_24h": "if(row_no >= 24, avg(wet) OVER (w ROWS 23 PRECEDING), NULL)",
}

_RAIN_MEMORY = {
    "rain_now": "(precipitation > 0)::INT",
    "rain_prev_1h": "wet",
    **{
        name: sql
        for n in _WINDOW_HOURS
        for name, sql in _rolling_rain_features(n).items()
    },
    "rain_memory_balance_6_24h": "precip_sum_6h - precip_sum_24h / 4",
}

_INTERACTIONS = {
    "temp_dewpoint_spread": "temperature - dew_point",
    "temp_dewpoint_spread_lag_1h": "lag(temperature - dew_point) OVER w",
    "temp_dewpoint_spread_delta_3h": _diff("(temperature - dew_point)", 3),
    "humidity_temp_interaction": "humidity * temperature",
    "humidity_dewpoint_interaction": "humidity * dew_point",
    "humidity_pressure_interaction": "humidity * pressure",
    "pressure_tendency_3h": _diff("pressure", 3),
    "pressure_tendency_6h": _diff("pressure", 6),
    "pressure_tendency_ratio_6_24h": f"{_diff('pressure', 6)} / (abs({_diff('pressure', 24)}) + 1e-6)",
    "gust_speed_gap": "wind_gust - wind_speed",
    "gust_speed_ratio": "wind_gust / (abs(wind_speed) + 1e-6)",
    "wind_speed_power2": "pow(wind_speed, 2)",
    "wind_speed_power3": "pow(wind_speed, 3)",
}

_CYCLES = {
    f"{field}_{trig_func}_v2": f"{trig_func}(2 * pi() * {field}(ts) / {period})"
    for field, period in (("hour", 24), ("month", 12), ("dayofyear", 365.25))
    for trig_func in ("sin", "cos")
}

# CTE `hours`: the prepared hours with a row number, a wet flag and the current wet or dry streak length.
_NUMBERED_HOURS = f"""
flagged AS (
    SELECT *, row_number() OVER w AS row_no, coalesce(lag(precipitation) OVER w > 0, false)::INT AS wet
    FROM prepared_hours WINDOW w AS {BY_SERIES}
),
runs AS (
    SELECT *, row_no - row_number() OVER (PARTITION BY station_code, split, wet ORDER BY ts) AS run FROM flagged
),
hours AS (
    SELECT *, row_number() OVER (PARTITION BY station_code, split, wet, run ORDER BY ts) AS streak FROM runs
)"""


def _weighted_means_cte(source: str, keys: str) -> str:
    """Build the `means` CTE. Values over 500 rows before the latest non-null are omitted (relative weight < 1e-18)."""
    return f"""
cells AS (
    SELECT *, max(row_no) FILTER (x IS NOT NULL) OVER (
        PARTITION BY {keys}, name ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM (SELECT {keys}, ts, {each("{c}")}, row_number() OVER (PARTITION BY {keys} ORDER BY ts) AS row_no
        FROM {source}) UNPIVOT INCLUDE NULLS (x FOR name IN ({each("{c}")}))
),
histories AS (
    SELECT *, list((x, row_no)) OVER (PARTITION BY {keys}, name ORDER BY row_no RANGE 500 PRECEDING) AS history
    FROM cells WHERE x IS NOT NULL
),
smoothed AS (
    SELECT {keys}, name, row_no AS newest,
        list_sum([h[1] * pow(0.92, row_no - h[2]) FOR h IN history])
            / list_sum([pow(0.92, row_no - h[2]) FOR h IN history]) AS mean
    FROM histories
),
means AS (
    SELECT station_code, ts, {each("max(mean) FILTER (name = '{c}') AS {c}_ewma")}
    FROM cells LEFT JOIN smoothed USING ({keys}, name, newest) GROUP BY station_code, ts
)"""


# CTE `offsets`: the ranked cross-correlations.
_OFFSETS = f"""
{LABELLED},
centred AS (
    SELECT station_code, measure_name, row_number() OVER (s ORDER BY ts) AS row_no,
        if(min(x) OVER s = max(x) OVER s, 0, x - avg(x) OVER s) AS x, rain_next - avg(rain_next) OVER s AS y
    FROM labelled UNPIVOT (x FOR measure_name IN ({each("{c}")})) WHERE split = 'train'
    WINDOW s AS (PARTITION BY station_code, measure_name)
),
pooled AS (
    SELECT a.measure_name, k::INT AS lag_rows,
        coalesce(sum(b.x * a.y) / nullif(sqrt(sum(a.x * a.x) * sum(a.y * a.y)), 0), 0) AS ccf
    FROM (SELECT *, unnest(range(25)) AS k FROM centred) a LEFT JOIN centred b
        ON b.station_code = a.station_code AND b.measure_name = a.measure_name AND b.row_no = a.row_no + k
    GROUP BY a.measure_name, k
),
offsets AS (
    SELECT *, (row_number() OVER (PARTITION BY measure_name ORDER BY abs(ccf) DESC, lag_rows DESC))::INT AS rank_no
    FROM pooled
)"""


def _select_from_readings(columns: str) -> str:
    return f"WITH {READINGS} SELECT station_code, ts, {columns} FROM readings WINDOW w AS {BY_STATION}"


def _select_from_hours(columns: str) -> str:
    return f"WITH {_NUMBERED_HOURS} SELECT station_code, ts, split, {columns} FROM hours WINDOW w AS {BY_SERIES}"


_ROLLING_PROFILE_TEMPLATE = """{c}, {c}_min, {c}_max,
    if(count({c}) OVER (w ROWS 11 PRECEDING) = 12, avg({c}) OVER (w ROWS 11 PRECEDING), NULL) AS {c}_mean_12,
    if({c}_mean_12 IS NULL, NULL, stddev_samp({c}) OVER (w ROWS 11 PRECEDING)) AS {c}_std_12"""

CHANGE_FEATURES = _select_from_readings(_alias_columns(_DIFFS))
ROLLING_MOMENTS = _select_from_readings(_as_lists(_MOMENTS))
ROLLING_PROFILE = _select_from_readings(
    each(_ROLLING_PROFILE_TEMPLATE, BRACKETED_MEASURES)
)
PAIRWISE_PRODUCTS = _select_from_readings(
    _alias_columns({f"{a}_x_{b}": f"{a} * {b}" for a, b in _MEASURE_PAIRS})
)
CYCLICAL_TIME = _select_from_hours(_alias_columns(_CYCLES))
LAGS_AND_DELTAS = _select_from_hours(_as_lists(_LAGS))
ROLLING_SPREAD_TREND = _select_from_hours(each(_alias_columns(_SPREAD)))
ROLLING_SUMMARY = _select_from_hours(_as_lists(_SUMMARIES))
WET_DRY_STREAKS = _select_from_hours(_alias_columns(_STREAKS))
PRECIP_MEMORY = _select_from_hours(_alias_columns(_RAIN_MEMORY))
WEATHER_INTERACTIONS = _select_from_hours(_alias_columns(_INTERACTIONS))
EWMA = f"WITH {READINGS}, {_weighted_means_cte('readings', 'station_code')} SELECT * FROM means"
CROSS_CORRELATION_LAGS = (
    f"WITH {_OFFSETS} SELECT *, rank_no <= 3 AS chosen FROM offsets"
)

CONFIGURED_LAGS = rf"""
WITH {READINGS},
wanted AS (
    SELECT DISTINCT measure_name, try_cast(trim(lag_text) AS INT) AS lag_rows FROM lag_settings
    WHERE regexp_full_match(lag_text, ' *\d{{1,9}} *')
),
cells AS (
    SELECT station_code, ts, row_no, measure_name, x
    FROM (SELECT *, row_number() OVER {BY_STATION} AS row_no FROM readings)
        UNPIVOT INCLUDE NULLS (x FOR measure_name IN ({each("{c}")}))
)
SELECT a.station_code, a.ts, a.measure_name, lag_rows, b.x AS lag_value
FROM (SELECT *, row_no - lag_rows AS source FROM cells JOIN wanted USING (measure_name) WHERE lag_rows > 0) a
    LEFT JOIN cells b ON b.station_code = a.station_code AND b.measure_name = a.measure_name AND b.row_no = source
"""

_TOP_LAG_TEMPLATE = "lag({c}, (SELECT lag_rows FROM offsets WHERE measure_name = '{c}' AND rank_no = RANK)) OVER w"
_HAS_LAG_TEMPLATE = (
    "(SELECT lag_rows > 0 FROM offsets WHERE measure_name = '{c}' AND rank_no = RANK)"
)

FEATURES_CUSTOM = f"""
WITH {_NUMBERED_HOURS}, {_OFFSETS}, {_weighted_means_cte("prepared_hours", "station_code, split")},
derived AS (
    SELECT station_code, ts, split, rain_next, {each("{c}")},
        [{", ".join(_DIFFS.values())}] AS change_features,
        {_CYCLES["hour_sin_v2"]} AS sine_hour, {_CYCLES["hour_cos_v2"]} AS cosine_hour,
        {_CYCLES["dayofyear_sin_v2"]} AS sine_day, {_CYCLES["dayofyear_cos_v2"]} AS cosine_day,
        {_as_lists({f"top_lag_{r}": f"if({_HAS_LAG_TEMPLATE}, {_TOP_LAG_TEMPLATE}, NULL)".replace("RANK", r) for r in "123"})},
        {_measure_list_sql(["{c}_ewma"])} AS ewma,
        {_measure_list_sql(_MOMENTS.values())} AS rolling_moments,
        {_measure_list_sql([", ".join(_SPREAD.values())])} AS rolling_spread_trend,
        {_alias_columns(_STREAKS)}
    FROM hours JOIN means USING (station_code, ts)
        LEFT JOIN (SELECT station_code, ts, rain_next FROM labelled) USING (station_code, ts)
    WINDOW w AS {BY_SERIES}
)
SELECT * FROM derived
WHERE rain_next IS NOT NULL AND list_count(rolling_moments) = 99 AND list_count(rolling_spread_trend) = 36
"""

FEATURES_MEMORY = f"""
WITH {_NUMBERED_HOURS}, {LABELLED}
SELECT station_code, ts, split, rain_next, {each("{c}")},
    {_measure_list_sql(_LAGS.values())} AS lags_and_deltas, {_measure_list_sql(_SUMMARIES.values())} AS rolling_summary,
    {_alias_columns(_RAIN_MEMORY)}, wet * streak AS wet_streak_v2, (1 - wet) * streak AS dry_streak_v2,
    [{", ".join(_INTERACTIONS.values())}] AS weather_interactions, {_alias_columns(_CYCLES)}
FROM hours LEFT JOIN (SELECT station_code, ts, rain_next FROM labelled) USING (station_code, ts)
WINDOW w AS {BY_SERIES} QUALIFY rain_next IS NOT NULL AND row_number() OVER w > 48
"""

REFRESH_MEMORY_FEATURES = f"""
SELECT * FROM ({FEATURES_MEMORY}) WHERE ts > (SELECT max(ts) - INTERVAL 25 HOUR FROM prepared_hours)
"""
