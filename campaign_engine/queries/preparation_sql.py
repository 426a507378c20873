"""DuckDB SQL equivalents of the preparation queries."""

from campaign_engine.queries.season_sql import FEATURE_NAMES, FEATURES

_PASSTHROUGH_COLUMNS = [
    "birthday_occasion_flag",
    "anniversary_occasion_flag",
    "total_orders_lifetime",
    "lifetime_value",
    "days_since_last_order",
]

_FEATURE_VALUES_CTE = f"""
cells AS (
    SELECT customer_id, purchased_in_campaign, name, CASE WHEN isfinite(raw) THEN raw END AS x
    FROM (
        SELECT customer_id, purchased_in_campaign, unnest({FEATURE_NAMES + _PASSTHROUGH_COLUMNS}) AS name,
            unnest([{FEATURES}, {", ".join(_PASSTHROUGH_COLUMNS)}]) AS raw
        FROM customer_signals
    )
)"""

_BOUNDS_AGGREGATES = """round(quantile_cont(x, 0.02), 9) AS lower_bound,
    round(quantile_cont(x, 0.98), 9) AS upper_bound"""

FEATURE_DESCRIBE = f"""
WITH {_FEATURE_VALUES_CTE}
SELECT name AS column_name, count(x) AS n_values, count(customer_id) - count(x) AS n_missing,
    avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
    quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
    max(x) AS max_value
FROM (SELECT unnest({FEATURE_NAMES + _PASSTHROUGH_COLUMNS}) AS name) LEFT JOIN cells USING (name)
GROUP BY name
"""

WINSOR_BOUNDS = f"""
WITH {_FEATURE_VALUES_CTE},
bounds AS (
    SELECT name, {_BOUNDS_AGGREGATES}
    FROM (SELECT unnest({FEATURE_NAMES}) AS name) LEFT JOIN cells USING (name) GROUP BY name
)
SELECT name AS feature, count(x) AS n_values, lower_bound, upper_bound,
    count(*) FILTER (x < lower_bound) AS n_below, count(*) FILTER (x > upper_bound) AS n_above,
    CASE WHEN lower_bound = 0 AND upper_bound = 1 THEN 'binary'
        WHEN lower_bound = upper_bound THEN 'constant' END AS note
FROM bounds LEFT JOIN cells USING (name)
GROUP BY name, lower_bound, upper_bound
"""

WINSORIZE_FEATURES = f"""
WITH {_FEATURE_VALUES_CTE},
bounds AS (SELECT name, {_BOUNDS_AGGREGATES} FROM cells WHERE purchased_in_campaign IN (0, 1) GROUP BY name),
clipped AS (
    SELECT *, CASE WHEN x IS NOT NULL THEN least(greatest(x, lower_bound), upper_bound) END AS y
    FROM cells LEFT JOIN bounds USING (name) WHERE name IN {tuple(FEATURE_NAMES)}
)
SELECT customer_id, {", ".join(f"max(y) FILTER (name = '{f}') AS {f}" for f in FEATURE_NAMES)},
    CAST(count(*) FILTER (x <> y) AS INTEGER) AS n_clipped
FROM clipped GROUP BY customer_id
"""

SPLIT_RATES = """
WITH classes AS (
    SELECT purchased_in_campaign AS outcome, count(*) AS n, round(count(*) / 5) AS n_test
    FROM customer_signals WHERE purchased_in_campaign IN (0, 1) GROUP BY outcome
),
parts AS (
    SELECT outcome, unnest(['all', 'test', 'train']) AS split,
        unnest([n, n_test, n - n_test]) AS size
    FROM classes
)
SELECT split, CAST(sum(size) AS BIGINT) AS n_rows,
    CAST(sum(size * outcome) AS BIGINT) AS n_converters, n_converters / n_rows AS conversion_rate
FROM parts WHERE size > 0 GROUP BY split
"""
