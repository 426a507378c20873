"""DuckDB SQL equivalents of the evaluation queries."""

from campaign_engine.queries.season_sql import (
    DECILE_EXPR,
    DECILE_EDGES_EXPR,
    RANKED_CTES,
)

# Per-model metrics over labelled customers. AUC is computed from the rank sum of the positives.
_QUALITY_CTE = f"""{RANKED_CTES},
placed AS (
    SELECT model_version, outcome,
        predicted_score > round(quantile_cont(predicted_score, 0.9) OVER per_model, 9) AS is_top,
        rank() OVER (per_model ORDER BY predicted_score)
            + (count(*) OVER (PARTITION BY model_version, predicted_score) - 1) / 2 AS mid_rank
    FROM all_scores WHERE outcome IS NOT NULL
    WINDOW per_model AS (PARTITION BY model_version)
),
quality AS (
    SELECT model_version, count(outcome) AS n, count(*) FILTER (outcome = 1) AS buyers,
        count(*) FILTER (is_top) AS n_top, count(*) FILTER (is_top AND outcome = 1) AS top_buyers,
        avg(outcome) AS rate, avg(outcome) FILTER (is_top) AS top_rate,
        (sum(mid_rank * outcome) - buyers * (buyers + 1) / 2) / nullif(buyers * (n - buyers), 0)
            AS auc
    FROM scoring_models LEFT JOIN placed USING (model_version) GROUP BY model_version
)"""

TOP_DECILE_LIFT = f"""
WITH {_QUALITY_CTE}
SELECT n AS n_customers, buyers AS n_converters, n_top AS decile_1_customers,
    top_buyers / nullif(buyers, 0) AS decile_1_converter_share,
    top_rate AS decile_1_conversion_rate, rate AS population_conversion_rate,
    CASE WHEN rate = 0 THEN 0 ELSE top_rate / rate END AS lift_multiplier
FROM quality WHERE model_version = 'v1'
"""

AUC_ROC = f"""
WITH {_QUALITY_CTE}
SELECT buyers AS n_positive, n - buyers AS n_negative, auc FROM quality WHERE model_version = 'v1'
"""

MODEL_VERSION_COMPARISON = f"""
WITH {_QUALITY_CTE}
SELECT model_version, n AS n_customers, n_top AS decile_1_customers,
    top_rate / nullif(rate, 0) AS top_decile_lift, auc,
    CAST(row_number() OVER (ORDER BY top_decile_lift DESC NULLS LAST, model_version) AS INTEGER)
        AS lift_rank
FROM quality
"""

CLASSIFICATION_REPORT = f"""
WITH {RANKED_CTES},
calls AS (
    SELECT outcome, CAST(predicted_score > 0.5 AS INTEGER) AS called
    FROM scored WHERE outcome IS NOT NULL
),
classes AS (
    SELECT label, count(*) FILTER (outcome = class) AS n,
        count(*) FILTER (outcome = class AND called = class) AS hits,
        coalesce(hits / nullif(count(*) FILTER (called = class), 0), 0) AS p,
        coalesce(hits / nullif(n, 0), 0) AS r, coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM (VALUES ('No Purchase', 0), ('Purchase', 1)) AS labels(label, class)
    LEFT JOIN calls ON class IN (outcome, called) GROUP BY label
)
SELECT label, p AS precision_value, r AS recall_value, f AS f1_value, n AS support FROM classes
UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f), CAST(sum(n) AS BIGINT) FROM classes
UNION ALL SELECT 'weighted avg', sum(p * n) / greatest(sum(n), 1), sum(r * n) / greatest(sum(n), 1),
    sum(f * n) / greatest(sum(n), 1), CAST(sum(n) AS BIGINT) FROM classes
UNION ALL SELECT 'accuracy', NULL, NULL, sum(hits) / greatest(sum(n), 1), CAST(sum(n) AS BIGINT)
    FROM classes
"""

SCORE_THRESHOLD_CURVE = f"""
WITH {RANKED_CTES},
floors AS (
    SELECT DISTINCT predicted_score AS min_score, count(*) OVER from_top AS list_size,
        count(*) FILTER (outcome = 1) OVER from_top AS n_converters,
        count(*) FILTER (outcome = 0) OVER from_top AS n_non_converters
    FROM scored WINDOW from_top AS (ORDER BY predicted_score DESC)
)
SELECT *, n_converters / nullif(n_converters + n_non_converters, 0) AS precision_value,
    n_converters / nullif(max(n_converters) OVER (), 0) AS recall_value,
    n_non_converters / nullif(max(n_non_converters) OVER (), 0) AS false_positive_rate
FROM floors
"""

DECILE_MIGRATION = f"""
WITH {RANKED_CTES},
deciles AS (
    SELECT customer_id, model_version, {DECILE_EXPR} AS decile
    FROM all_scores
    JOIN (SELECT model_version, {DECILE_EDGES_EXPR} AS edges FROM all_scores GROUP BY model_version)
        USING (model_version)
)
SELECT a.decile AS from_decile, b.decile AS to_decile, count(*) AS n_customers,
    count(*) / sum(count(*)) OVER (PARTITION BY a.decile) AS share_of_from
FROM deciles a JOIN deciles b USING (customer_id)
WHERE a.model_version = 'v1' AND b.model_version = 'v2' GROUP BY a.decile, b.decile
"""
