"""DuckDB SQL equivalents of the data profiling queries."""

from rainloom.columns import NUMERIC_COLUMNS
from rainloom.queries.common_sql import (
    BY_STATION,
    LABELLED,
    READINGS,
    RECENT,
    each,
    hourly_grid_cte,
    interpolation_cte,
)

_NUMERIC_COLUMNS_SQL = each("{c}", NUMERIC_COLUMNS)
_LABELLED_VALUES_CTES = f"{LABELLED}, cells AS (FROM labelled UNPIVOT (x FOR measure_name IN ({each('{c}')})))"
_TARGET_STATS_SQL = """count(*) AS n_hours, sum(rain_next)::BIGINT AS rain_hours, avg(x) AS mean,
    if(min(x) < max(x) AND min(rain_next) < max(rain_next), corr(x, rain_next), NULL) AS label_corr"""

EXPLORE_STATIONS = f"""
WITH {READINGS}, {RECENT}, {hourly_grid_cte("recent")}, {interpolation_cte("grid", NUMERIC_COLUMNS)},
hours AS (
    SELECT *, (lead(precipitation) OVER w > 0)::INT AS rain_next
    FROM filled WHERE {each("{c} IS NOT NULL", NUMERIC_COLUMNS, " AND ")}
    WINDOW w AS {BY_STATION} QUALIFY lead(ts, 2) OVER w IS NOT NULL
),
missing AS (
    SELECT station_code, column_name, count(*) - count(x) AS missing_readings
    FROM recent UNPIVOT INCLUDE NULLS (x FOR column_name IN ({_NUMERIC_COLUMNS_SQL})) GROUP BY ALL
)
SELECT * FROM missing JOIN (
    SELECT station_code, column_name, {_TARGET_STATS_SQL} FROM hours UNPIVOT (x FOR column_name IN ({_NUMERIC_COLUMNS_SQL}))
    GROUP BY station_code, column_name
) USING (station_code, column_name)
"""

DESCRIBE_COLUMNS = f"""
SELECT column_name, count(x) AS n_values, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS minimum,
    quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS maximum
FROM (
    SELECT column_name, if(isfinite(raw), raw, NULL) AS x
    FROM observations UNPIVOT INCLUDE NULLS (raw FOR column_name IN ({_NUMERIC_COLUMNS_SQL}))
) GROUP BY column_name
"""

CLASS_BALANCE = f"""
WITH {LABELLED}
SELECT station_code, split, rain_next, count(*) AS n_hours,
    count(*) / sum(count(*)) OVER (PARTITION BY station_code, split) AS class_share
FROM labelled GROUP BY station_code, split, rain_next
"""

HISTOGRAM = f"""
WITH cells AS (FROM prepared_hours UNPIVOT (x FOR measure_name IN ({each("{c}")}))),
layouts AS (
    SELECT measure_name, count(*) AS n, min(x) = max(x) AS flat,
        min(x) - flat::INT / 2 AS low, max(x) + flat::INT / 2 - low AS span,
        nullif(quantile_cont(x, 0.75) - quantile_cont(x, 0.25), 0) AS iqr,
        if(flat, 1, ceil(greatest(log2(n) + 1, least(2 * sqrt(n), span * cbrt(n) / (2 * iqr)))))::INT AS bins
    FROM cells GROUP BY measure_name
),
edges AS (
    SELECT *, low + span * bin_no / bins AS lower_edge, low + span * (bin_no + 1) / bins AS upper_edge
    FROM (SELECT *, unnest(range(bins))::INT AS bin_no FROM layouts)
)
SELECT e.measure_name, bin_no, lower_edge, upper_edge, count(x) AS n_values
FROM edges e LEFT JOIN cells c
    ON c.measure_name = e.measure_name AND x >= lower_edge - 1e-9 AND (x < upper_edge - 1e-9 OR bin_no = bins - 1)
GROUP BY ALL
"""

BOX_STATS = f"""
WITH {_LABELLED_VALUES_CTES},
boxes AS (
    SELECT measure_name, rain_next, quantile_cont(x, 0.25) AS q1, median(x) AS median,
        quantile_cont(x, 0.75) AS q3, q1 - 1.5 * (q3 - q1) - 1e-9 AS low, q3 + 1.5 * (q3 - q1) + 1e-9 AS high
    FROM cells GROUP BY measure_name, rain_next
)
SELECT measure_name, rain_next, count(*) AS n_values, q1, median, q3,
    least(q1, min(x) FILTER (x >= low)) AS lower_whisker, greatest(q3, max(x) FILTER (x <= high)) AS upper_whisker,
    count(*) FILTER (x < low) AS low_outliers, count(*) FILTER (x > high) AS high_outliers
FROM cells JOIN boxes USING (measure_name, rain_next) GROUP BY measure_name, rain_next, q1, median, q3
"""

CLASS_DENSITY = f"""
WITH {_LABELLED_VALUES_CTES},
members AS (SELECT measure_name, unnest(['all', if(rain_next = 1, 'rain', 'dry')]) AS population, x FROM cells),
spreads AS (
    SELECT measure_name, population, stddev_samp(x) * pow(count(*), -0.2) AS h,
        if(population = 'all', 0, 3) * h AS margin, min(x) - margin AS low, max(x) + margin AS high
    FROM members GROUP BY measure_name, population HAVING min(x) < max(x)
),
points AS (
    SELECT *, low + (high - low) * point_no / 199 AS grid_value
    FROM (SELECT *, unnest(range(200))::INT AS point_no FROM spreads)
)
SELECT measure_name, population, point_no, grid_value,
    avg(exp(-pow((grid_value - x) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density
FROM points JOIN members USING (measure_name, population) GROUP BY ALL
"""

TARGET_CORRELATION = f"""
WITH {_LABELLED_VALUES_CTES}
SELECT split, measure_name AS column_name, {_TARGET_STATS_SQL} FROM cells GROUP BY split, measure_name
"""

CORRELATION_MATRIX = f"""
WITH {READINGS},
cells AS (SELECT obs_id, name, x FROM readings UNPIVOT INCLUDE NULLS (x FOR name IN ({_NUMERIC_COLUMNS_SQL})))
SELECT a.name AS column_a, b.name AS column_b, count(a.x + b.x) AS n_pairs,
    if(min(a.x + 0 * b.x) < max(a.x + 0 * b.x) AND min(b.x + 0 * a.x) < max(b.x + 0 * a.x), corr(a.x, b.x), NULL) AS r
FROM cells a JOIN cells b ON a.obs_id = b.obs_id AND a.name < b.name GROUP BY a.name, b.name
"""
