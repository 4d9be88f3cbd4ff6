"""SQL fragments shared by the DuckDB reference queries."""

from collections.abc import Iterable

from rainloom.columns import CORE_MEASURES, NUMERIC_COLUMNS


def each(
    template: str, columns: Iterable = CORE_MEASURES, separator: str = ", "
) -> str:
    """Substitute each column name for `{c}` in `template` and join the results with `separator`."""
    return separator.join(template.replace("{c}", str(column)) for column in columns)


BY_STATION = "(PARTITION BY station_code ORDER BY ts)"
BY_SERIES = "(PARTITION BY station_code, split ORDER BY ts)"

# CTEs `messages` (all rows, with parsed timestamps), `newest` (deduplicated by station and timestamp) and `readings`.
READINGS = rf"""
messages AS (
    SELECT *,
        CASE WHEN regexp_full_match(obs_date, '\d{{4}}-\d\d-\d\d')
              AND regexp_full_match(obs_time, '([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?')
             THEN try_cast(obs_date AS DATE) + try_cast(obs_time AS TIME) END AS ts
    FROM observations
),
newest AS (
    SELECT * FROM messages WHERE station_code IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_code, ts ORDER BY obs_id DESC) = 1
),
readings AS (
    SELECT * REPLACE ({each("if(isfinite({c}) AND {c} != -9999, {c}, NULL) AS {c}", NUMERIC_COLUMNS)})
    FROM newest
)"""

# CTE `recent`: the latest 20% of each station's `readings`.
RECENT = """
recent AS (
    SELECT * FROM readings
    QUALIFY row_number() OVER (PARTITION BY station_code ORDER BY ts DESC)
        <= count(*) OVER (PARTITION BY station_code) // 5
)"""

# CTE `labelled`: the prepared hours that have a `rain_next` label.
LABELLED = """
labelled AS (
    SELECT h.*, l.rain AS rain_next
    FROM prepared_hours h JOIN rain_labels l
        ON l.station_code = h.station_code AND l.split = h.split AND l.ts = h.ts + INTERVAL 1 HOUR
)"""


def hourly_grid_cte(source: str) -> str:
    """Build the `grid` CTE, which resamples `source` to each station's hourly grid."""
    return f"""
grid AS (
    SELECT * FROM (
        SELECT station_code, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts
        FROM {source} GROUP BY station_code
    ) LEFT JOIN {source} USING (station_code, ts)
)"""


def interpolation_cte(source: str, columns: Iterable[str]) -> str:
    """Build the `filled` CTE, which linearly interpolates `columns` of `source` over time."""
    x0, t0 = (
        f"last({x} IGNORE NULLS) OVER past" for x in ("{c}", "epoch(ts) + 0 * {c}")
    )
    x1, t1 = (
        f"first({x} IGNORE NULLS) OVER future" for x in ("{c}", "epoch(ts) + 0 * {c}")
    )
    template = f"coalesce({{c}}, {x0} + ({x1} - {x0}) * (epoch(ts) - {t0}) / ({t1} - {t0}), {x0}) AS {{c}}"
    return f"""
filled AS (
    SELECT * REPLACE ({each(template, columns)}) FROM {source}
    WINDOW past AS (PARTITION BY station_code ORDER BY ts ROWS UNBOUNDED PRECEDING),
        future AS (PARTITION BY station_code ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)"""
