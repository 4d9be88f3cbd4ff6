"""DuckDB reference SQL for the cleaning queries."""

from rainloom.columns import CORE_MEASURES, MEASURES, NUMERIC_COLUMNS, REPORTED_COLUMNS
from rainloom.queries.common_sql import (
    BY_STATION,
    LABELLED,
    READINGS,
    RECENT,
    each,
    hourly_grid_cte,
    interpolation_cte,
)

LOAD_STATION_HISTORY = f"""
WITH {READINGS}, {RECENT}
SELECT station_code, ts, {each("{c}", REPORTED_COLUMNS)} FROM recent WHERE station_code = 'Z00001'
"""

_SCALING_STATS = (
    "avg({c}) AS {c}_mean, if(min({c}) = max({c}), 1, stddev_pop({c})) AS {c}_scale"
)

PREPROCESS_STATIONS = f"""
WITH {READINGS}, {RECENT}, {hourly_grid_cte("recent")}, {interpolation_cte("grid", NUMERIC_COLUMNS)},
hours AS (
    SELECT * FROM filled WHERE {each("{c} IS NOT NULL", NUMERIC_COLUMNS, " AND ")}
    QUALIFY lead(ts) OVER {BY_STATION} IS NOT NULL
),
parted AS (
    SELECT *, if(5 * row_number() OVER {BY_STATION} <= 4 * count(*) OVER (PARTITION BY station_code),
        'train', 'test') AS split
    FROM hours
),
fitted AS (SELECT station_code, {each(_SCALING_STATS)} FROM parted WHERE split = 'train' GROUP BY station_code)
SELECT station_code, ts, split, precipitation,
    {each("({c} - {c}_mean) / {c}_scale AS {c}", CORE_MEASURES[1:])}, (precipitation > 0)::INT AS rain
FROM parted JOIN fitted USING (station_code)
"""

LOAD_PREPARED_SPLITS = f"""
SELECT station_code, ts, split, {each("{c}")}, rain
FROM prepared_hours LEFT JOIN rain_labels USING (station_code, ts, split)
"""

VALIDATE_OBSERVATIONS = f"""
WITH {READINGS},
marked AS (
    SELECT *,
        row_number() OVER (PARTITION BY obs_id) = 1 AS is_first,
        obs_id = max(obs_id) OVER (PARTITION BY station_code, ts) AS is_newest,
        epoch(ts - min(ts) OVER (PARTITION BY station_code)) % 3600 = 0 AS on_grid,
        {each("coalesce(isfinite({c}) AND {c} != -9999, false) AS has_{c}", NUMERIC_COLUMNS)}
    FROM messages
)
SELECT station_code,
    count(*) AS n_rows,
    count(*) FILTER (NOT is_first) AS repeated_rows,
    count(*) FILTER (is_first AND ts IS NULL) AS invalid_times,
    count(ts) FILTER (is_first AND NOT is_newest) AS superseded,
    count(ts) FILTER (is_first AND is_newest) AS n_readings,
    min(ts) AS first_ts,
    max(ts) AS last_ts,
    count(DISTINCT ts) FILTER (NOT on_grid) AS off_grid,
    coalesce(epoch(last_ts - first_ts)::BIGINT // 3600 + 1, 0) - (n_readings - off_grid) AS absent_hours,
    count(ts) FILTER (is_first AND is_newest AND NOT ({each("has_{c}", separator=" AND ")})) AS incomplete,
    {each("(count(ts) FILTER (is_newest AND has_{c}) = 0)::INT", NUMERIC_COLUMNS, " + ")} AS dead_columns,
    station_code IS NOT NULL AND 0 = greatest(
        repeated_rows, invalid_times, superseded, off_grid, absent_hours, incomplete, dead_columns) AS passed
FROM marked GROUP BY station_code
"""

MISSING_COUNTS = f"""
WITH {READINGS}
SELECT station_code, column_name, count(*) AS n_readings,
    count(*) FILTER (x IS NULL OR NOT isfinite(x)) AS empty_values,
    count(*) FILTER (x = -9999) AS coded_values,
    (empty_values + coded_values) / n_readings AS missing_share
FROM newest UNPIVOT INCLUDE NULLS (x FOR column_name IN ({each("{c}", NUMERIC_COLUMNS)}))
GROUP BY station_code, column_name HAVING missing_share > 0
"""

RESAMPLE_HOURLY = f"""
WITH {READINGS}, {hourly_grid_cte("readings")}
SELECT station_code, ts, obs_id IS NOT NULL AS observed, {each("{c}", MEASURES)} FROM grid
"""

INTERPOLATE_TIME = f"""
WITH {READINGS}, {interpolation_cte("readings", MEASURES)}
SELECT station_code, ts, {each("{c}", MEASURES)} FROM filled
"""

FORWARD_FILL = f"""
WITH {READINGS}
SELECT station_code, ts, {each("last({c} IGNORE NULLS) OVER w AS {c}", MEASURES)}
FROM readings WINDOW w AS {BY_STATION}
"""

CHRONOLOGICAL_SPLIT = f"""
WITH {READINGS},
parted AS (
    SELECT *, if(5 * row_number() OVER {BY_STATION} <= 4 * count(*) OVER (PARTITION BY station_code),
        'train', 'test') AS split
    FROM readings
)
SELECT station_code, split, count(*) AS n_readings, min(ts) AS first_ts, max(ts) AS last_ts,
    count(*) FILTER (precipitation > 0) AS wet_readings
FROM parted GROUP BY station_code, split
"""

HEAD_TAIL = f"""
WITH {READINGS}
SELECT station_code, 'head' AS side, (row_number() OVER {BY_STATION})::INT AS rank_no, ts, {each("{c}")}
FROM readings QUALIFY rank_no <= 200
UNION ALL
SELECT station_code, 'tail', (row_number() OVER (PARTITION BY station_code ORDER BY ts DESC))::INT AS rank_no,
    ts, {each("{c}")}
FROM readings QUALIFY rank_no <= 10
"""

NEXT_HOUR_LABEL = f"WITH {LABELLED} SELECT * FROM labelled"

FILLED_LABEL_AUDIT = f"""
WITH {READINGS}, {hourly_grid_cte("readings")},
marked AS (
    SELECT station_code, ts, precipitation, precipitation AS measured,
        last(precipitation IGNORE NULLS) OVER w AS carried,
        date_diff('hour', max(ts) FILTER (precipitation IS NOT NULL) OVER w, ts) AS gap
    FROM grid WINDOW w AS {BY_STATION}
),
{interpolation_cte("marked", ["precipitation"])}
SELECT station_code, count(*) AS grid_hours, count(measured) AS measured_hours,
    count(*) FILTER (measured > 0) AS measured_wet, count(*) FILTER (gap > 0) AS gap_hours,
    coalesce(max(gap), 0) AS longest_gap, count(*) FILTER (gap > 0 AND carried > 0) AS carried_wet,
    count(*) FILTER (gap > 0 AND precipitation > 0) AS interpolated_wet
FROM filled GROUP BY station_code
"""

RAIN_CHANCE_BY_SPELL = f"""
WITH {READINGS}, {hourly_grid_cte("readings")}, {interpolation_cte("grid", ["precipitation"])},
hours AS (
    SELECT station_code, ts, if(lag(precipitation) OVER w > 0, 'wet', 'dry') AS spell,
        lead(precipitation) OVER w AS next_mm, row_number() OVER w AS row_no
    FROM filled WHERE precipitation IS NOT NULL WINDOW w AS {BY_STATION}
),
runs AS (SELECT *, row_no - row_number() OVER (PARTITION BY station_code, spell ORDER BY ts) AS run FROM hours),
lengths AS (
    SELECT *, least(6, row_number() OVER (PARTITION BY station_code, spell, run ORDER BY ts))::INT AS spell_hours
    FROM runs
)
SELECT station_code, spell, spell_hours, count(*) AS n_hours, count(*) FILTER (next_mm > 0) AS rain_hours,
    rain_hours / n_hours AS rain_chance
FROM lengths WHERE next_mm IS NOT NULL GROUP BY station_code, spell, spell_hours
"""
