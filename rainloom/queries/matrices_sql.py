"""DuckDB SQL equivalents of the feature matrix queries that have a closed form."""

# Defines `cells`, the matrix unpivoted to one row per value; `x` is null unless the `raw` value is finite.
_FEATURE_STATS_CTES = r"""
cells AS (
    SELECT *, if(isfinite(raw), raw, NULL) AS x
    FROM feature_rows UNPIVOT INCLUDE NULLS (raw FOR feature IN (COLUMNS('^f\d+$')))
),
fitted AS (
    SELECT feature, count(x) AS n_values, min(x) AS minimum, max(x) AS maximum, median(x) AS median,
        avg(x) AS mean, if(minimum = maximum, 1, stddev_pop(x)) AS scale
    FROM cells WHERE split = 'train' GROUP BY feature
)"""

# Defines `scaled`: the median-imputed, standardised values, excluding constant features.
_STANDARDIZED_CTES = f"""
{_FEATURE_STATS_CTES},
filled AS (SELECT cells.* REPLACE (coalesce(x, median, 0) AS x) FROM cells JOIN fitted USING (feature)),
scaled AS (
    SELECT filled.* REPLACE ((x - mean) / scale AS x) FROM filled JOIN (
        SELECT feature, avg(x) AS mean, stddev_pop(x) AS scale FROM filled WHERE split = 'train'
        GROUP BY feature HAVING min(x) < max(x)
    ) USING (feature)
)"""


def _build_transform_query(value_expr: str) -> str:
    return f"""
WITH {_FEATURE_STATS_CTES}
SELECT row_id, split, rain_next, list({value_expr} ORDER BY feature) AS features
FROM cells JOIN fitted USING (feature) GROUP BY row_id, split, rain_next
"""


STANDARDIZE = _build_transform_query("(x - mean) / scale")
IMPUTE_MEDIAN = _build_transform_query("if(n_values > 0, coalesce(x, median), NULL)")
IMPUTE_EXTREMES = _build_transform_query(
    "coalesce(x, if(isinf(raw), if(raw > 0, maximum, minimum), median), 0)"
)

DROP_CONSTANT = f"""
WITH {_FEATURE_STATS_CTES}
SELECT feature, n_values, minimum, maximum, coalesce(maximum > minimum, false) AS kept FROM fitted
"""

SANITIZE_NAMES = """
SELECT feature, raw_name, regexp_replace(raw_name, '[^A-Za-z0-9_]+', '_', 'g') AS clean_name,
    count(*) OVER (PARTITION BY lower(clean_name)) > 1 AS collides
FROM feature_catalog
"""

COLLINEAR_PAIRS = f"""
WITH {_FEATURE_STATS_CTES},
known AS (FROM cells WHERE split = 'train' AND x IS NOT NULL)
SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS n_pairs, corr(a.x, b.x) AS r,
    (row_number() OVER (ORDER BY round(r, 9) DESC, feature_a, feature_b))::INT AS rank_no
FROM known a JOIN known b ON a.row_id = b.row_id AND a.feature > b.feature
GROUP BY a.feature, b.feature HAVING min(a.x) < max(a.x) AND min(b.x) < max(b.x) AND abs(r) > 0.9
"""

KNN_JOIN = f"""
WITH {_STANDARDIZED_CTES},
vectors AS (SELECT row_id, split, list(x ORDER BY feature) AS v FROM scaled GROUP BY row_id, split),
pairs AS (
    SELECT a.row_id, b.row_id AS neighbour_id, list_distance(a.v, b.v) AS distance
    FROM vectors a, vectors b WHERE a.split = 'test' AND b.split = 'train'
)
SELECT row_id, (row_number() OVER (PARTITION BY row_id ORDER BY round(distance, 9), neighbour_id))::INT AS rank_no,
    neighbour_id, distance
FROM pairs QUALIFY rank_no <= 5
"""

MODEL_KNN = f"""
SELECT a.row_id, a.rain_next, (avg(b.rain_next) > 0.5)::INT AS predicted, avg(b.rain_next) AS score
FROM ({KNN_JOIN}) pairs JOIN feature_rows a ON a.row_id = pairs.row_id JOIN feature_rows b ON b.row_id = neighbour_id
GROUP BY a.row_id, a.rain_next
"""

MODEL_GAUSSIAN_NB = f"""
WITH {_STANDARDIZED_CTES},
classes AS (
    SELECT feature, 2 * rain_next - 1 AS side, count(*) AS n, avg(x) AS mean, var_pop(x) + 1e-9 AS variance
    FROM scaled WHERE split = 'train' GROUP BY feature, rain_next
),
odds AS (
    SELECT row_id, rain_next,
        2 * avg(side * ln(n)) - sum(side * (ln(variance) + pow(x - mean, 2) / variance)) / 2 AS log_odds
    FROM scaled JOIN classes USING (feature) WHERE split = 'test' GROUP BY row_id, rain_next
)
SELECT row_id, rain_next, (log_odds > 0)::INT AS predicted, 1 / (1 + exp(least(-log_odds, 700))) AS score FROM odds
"""
