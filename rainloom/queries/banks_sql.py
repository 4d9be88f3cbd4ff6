"""DuckDB reference SQL for sliding windows and the feature families expressible with list functions."""

from rainloom.queries.common_sql import each

_WINDOWS = f"""
windows AS (
    SELECT station_code, ts, split, row_number() OVER w - 13 AS window_no, {each("list({c}) OVER w AS {c}")}
    FROM prepared_hours
    WINDOW w AS (PARTITION BY station_code, split ORDER BY ts ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
    QUALIFY window_no >= 0
)"""

SLIDING_WINDOWS = f"""
WITH {_WINDOWS}
SELECT windows.*, rain FROM windows JOIN rain_labels USING (station_code, ts, split)
"""

BANK_MOMENTS = f"""
WITH {_WINDOWS},
values_of AS (SELECT *, list_avg(x) AS m FROM windows UNPIVOT (x FOR measure_name IN ({each("{c}")})))
SELECT station_code, ts, split, measure_name,
    list_sum(x) AS sum_values, m AS mean, list_median(x) AS median, list_min(x) AS minimum, list_max(x) AS maximum,
    list_dot_product(x, x) AS abs_energy, sqrt(abs_energy / 12) AS root_mean_square,
    greatest(maximum, -minimum) AS absolute_maximum,
    list_avg(list_sort([abs(v) FOR v IN x])[6:]) AS mean_7_absolute_max,
    list_var_pop(x) AS variance, sqrt(variance) AS std, if(abs(m) > 1e-9, std / m, NULL) AS variation_coefficient,
    if(maximum - minimum > 1e-9, list_avg([pow(v - m, 3) FOR v IN x]) / pow(std, 3) * sqrt(132) / 10, 0) AS skewness,
    if(maximum - minimum > 1e-9, (13 * (list_avg([pow(v - m, 4) FOR v IN x]) / pow(std, 4) - 3) + 6) * 11 / 90, 0)
        AS kurtosis,
    list_aggregate(x, 'quantile_cont', [0.1, 0.2, 0.3, 0.4, 0.6, 0.7, 0.8, 0.9]) AS quantiles
FROM values_of
"""
