"""DuckDB SQL batch queries that reproduce each streaming job's output once all input is processed."""

from rainloom.columns import MEASURES
from rainloom.queries.common_sql import LABELLED, READINGS, each
from rainloom.queries.scores_sql import CONFUSION_AGGREGATES, OUTCOMES_CTE

STREAM_INGEST_READINGS = f"WITH {READINGS} SELECT station_code, ts, obs_id, {each('{c}', MEASURES)} FROM readings"

STREAM_STATION_DAYS = f"""
WITH {READINGS}
SELECT station_code, ts::DATE AS obs_day, count(*) AS n_readings,
    count(*) FILTER ({each("{c} IS NULL", separator=" OR ")}) AS incomplete,
    count(*) FILTER (precipitation > 0) AS wet_readings, min(ts) AS first_ts, max(ts) AS last_ts
FROM readings GROUP BY station_code, obs_day
"""

_LATEST_FEATURES_TEMPLATE = """{c}, {c} - lag({c}) OVER w AS {c}_diff,
    avg({c}) OVER w AS {c}_roll_12_mean, stddev_samp({c}) OVER w AS {c}_roll_12_std"""

STREAM_LATEST_FEATURES = f"""
WITH {READINGS}
SELECT station_code, ts, {each(_LATEST_FEATURES_TEMPLATE)} FROM readings
WINDOW w AS (PARTITION BY station_code ORDER BY ts ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
QUALIFY lead(ts) OVER w IS NULL
"""

STREAM_RAIN_SPELLS = """
WITH wet AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY station_code ORDER BY ts) > INTERVAL 1 HOUR AS opens
    FROM prepared_hours WHERE precipitation > 0
)
SELECT station_code, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_hours,
    sum(precipitation) AS total_mm, max(precipitation) AS peak_mm
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY station_code ORDER BY ts) AS spell FROM wet)
GROUP BY station_code, spell
"""

STREAM_LABEL_JOIN = f"WITH {LABELLED} SELECT * FROM labelled"

STREAM_MODEL_MONITOR = f"""
WITH {OUTCOMES_CTE}
SELECT run_id, feature_set, model_name, ts::DATE AS score_day, {CONFUSION_AGGREGATES}
FROM outcomes GROUP BY run_id, feature_set, model_name, score_day
"""
