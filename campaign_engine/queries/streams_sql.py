"""DuckDB reference SQL for each streaming job's expected output after processing all input."""

from campaign_engine.queries.campaigns_sql import MEMBERS_CTE
from campaign_engine.queries.ingestion_sql import PARSED_CTE
from campaign_engine.queries.season_sql import (
    ALL_SCORES_CTES,
    DECILE_EXPR,
    DECILE_EDGES_EXPR,
    RANKED_CTES,
    TIER_EXPR,
)
from campaign_engine.queries.suppression_sql import SUPPRESSION_CTES

STREAM_SCORE_UPLOADS = f"""
WITH frozen AS (WITH {RANKED_CTES} SELECT coalesce({DECILE_EDGES_EXPR}, []) FROM scored),
{PARSED_CTE},
subjects AS (SELECT *, (FROM frozen) AS edges FROM valid),
{ALL_SCORES_CTES}
SELECT file_name, line_no, customer_id, predicted_score, {DECILE_EXPR} AS model_decile,
    {TIER_EXPR} AS campaign_tier
FROM all_scores WHERE model_version = 'v1'
"""

STREAM_SUPPRESSION = f"""
WITH {SUPPRESSION_CTES}
SELECT enterprise_id, min(since) AS suppressed_since FROM blocks GROUP BY enterprise_id
"""

STREAM_CUSTOMER_VALUE = """
WITH fates AS (
    SELECT *, coalesce(order_id IN (
        SELECT original_order_id FROM order_adjustments WHERE adjustment_type = 'Cancel'
    ), false) AS cancelled
    FROM order_headers WHERE enterprise_id IS NOT NULL
)
SELECT enterprise_id, count(*) FILTER (NOT cancelled) AS n_orders,
    count(*) FILTER (cancelled) AS n_cancelled,
    CAST(coalesce(sum(merchandise_amount + shipping_amount) FILTER (NOT cancelled), 0)
        AS DECIMAL(18, 2)) AS lifetime_value,
    max(order_date) FILTER (NOT cancelled) AS last_order_date,
    CASE WHEN last_order_date > '2025-05-01' THEN 'active'
        WHEN last_order_date >= '2024-06-01' THEN 'dormant'
        WHEN last_order_date IS NOT NULL THEN 'lapsed' END AS status
FROM fates GROUP BY enterprise_id
"""

STREAM_CAMPAIGN_RESPONSE = f"""
WITH {MEMBERS_CTE},
responses AS (
    SELECT *, min(day) OVER (PARTITION BY campaign_id, enterprise_id) AS first_day
    FROM members JOIN order_days USING (enterprise_id)
    WHERE day BETWEEN window_start AND window_end
)
SELECT campaign_id, segment, day AS order_day, count(*) AS n_orders,
    count(DISTINCT enterprise_id) FILTER (day = first_day) AS new_converters,
    CAST(sum(value) AS DECIMAL(18, 2)) AS revenue
FROM responses GROUP BY campaign_id, segment, day
"""
