"""DuckDB SQL equivalents of the scoring queries."""

from campaign_engine.queries.season_sql import RANKED_CTES, SCORE_AND_RANK_CTES

_SCORED_COLUMNS = """customer_id, predicted_score, model_decile, model_subdecile,
    health_pct AS base_score_contribution_pct, seasonal_pct AS recent_behavior_contribution_pct,
    activity_pct AS momentum_contribution_pct, x_base AS base_propensity_score,
    x_y1 AS purchased_same_period_1yr_ago, x_y2 AS purchased_same_period_2yr_ago,
    x_m1 AS purchased_month_minus_1, x_m2 AS purchased_month_minus_2,
    x_m3 AS purchased_month_minus_3"""

SCORE_CUSTOMERS = f"""
WITH {RANKED_CTES}
SELECT {_SCORED_COLUMNS} FROM customer_signals LEFT JOIN banded USING (customer_id)
"""

SCORED_WITH_ACTUALS = f"""
WITH {RANKED_CTES}
SELECT {_SCORED_COLUMNS}, campaign_tier, customer_signals.purchased_in_campaign
FROM customer_signals LEFT JOIN banded USING (customer_id)
"""

DELIVERABLE_EXPORT = f"""
WITH {RANKED_CTES}
SELECT customer_id, predicted_score AS conversion_likelihood, campaign_tier,
    model_decile AS decile, model_subdecile AS subdecile, health_pct AS customer_health_score_pct,
    seasonal_pct AS seasonal_return_signal_pct, activity_pct AS recent_activity_signal_pct
FROM banded
"""

TOP_SCORED_PREVIEW = f"""
WITH {RANKED_CTES}
SELECT CAST(row_number() OVER (ORDER BY predicted_score DESC, customer_id) AS INTEGER)
        AS list_position,
    customer_id, predicted_score, campaign_tier, model_decile, model_subdecile,
    health_pct, seasonal_pct, activity_pct
FROM banded QUALIFY list_position <= 100
"""

CUSTOMER_RANK_AND_DRIVERS = f"""
WITH {RANKED_CTES}
SELECT customer_id, predicted_score, rank() OVER (ORDER BY predicted_score DESC) AS score_rank,
    health AS health_contribution, seasonal AS seasonal_contribution,
    activity AS activity_contribution,
    CASE WHEN abs(health) >= greatest(abs(seasonal), abs(activity)) THEN 'Customer Health Score'
        WHEN abs(seasonal) >= abs(activity) THEN 'Seasonal Return Signal'
        ELSE 'Recent Activity Signal' END AS dominant_driver
FROM scored
"""

SCORE_FROM_ORDER_HISTORY = f"""
WITH order_days AS (SELECT enterprise_id, CAST(order_date AS DATE) AS day FROM order_headers),
subjects AS (
    SELECT customer_id, base_propensity_score,
        max(if(day BETWEEN '2025-06-08' AND '2025-06-21', 1, 0)) AS purchased_same_period_1yr_ago,
        max(if(day BETWEEN '2024-06-08' AND '2024-06-21', 1, 0)) AS purchased_same_period_2yr_ago,
        max(if(day BETWEEN '2026-05-08' AND '2026-06-07', 1, 0)) AS purchased_month_minus_1,
        max(if(day BETWEEN '2026-04-08' AND '2026-05-07', 1, 0)) AS purchased_month_minus_2,
        max(if(day BETWEEN '2026-03-08' AND '2026-04-07', 1, 0)) AS purchased_month_minus_3
    FROM customer_signals LEFT JOIN order_days ON enterprise_id = customer_id
    WHERE isfinite(base_propensity_score) GROUP BY ALL
),
{SCORE_AND_RANK_CTES}
SELECT customer_id, predicted_score, model_decile, campaign_tier FROM ranked
"""
