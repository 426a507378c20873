"""DuckDB reference SQL for the targeting queries."""

from campaign_engine.queries.season_sql import RANKED_CTES
from campaign_engine.queries.suppression_sql import (
    SUPPRESSION_CTES,
    LINKED_CUSTOMER_GROUPS,
)

SEGMENT_EXPLORER = f"""
WITH {RANKED_CTES}
SELECT customer_id, model_subdecile, campaign_tier, predicted_score, purchased_in_campaign,
    health_pct, seasonal_pct, activity_pct
FROM banded
WHERE model_decile <= 3 AND seasonal_pct >= health_pct AND seasonal_pct >= activity_pct
    AND predicted_score >= 0.6
"""

SEGMENT_DRIVER_MEANS = f"""
WITH {RANKED_CTES},
choices AS (
    SELECT tier, unnest(['health', 'seasonal', 'activity', 'Any']) AS signal
    FROM (SELECT unnest(['Priority', 'High Reach', 'Broad Reach', 'Suppress', 'All']) AS tier)
),
matches AS (
    SELECT *, unnest([
        'Any',
        if(health_pct >= seasonal_pct AND health_pct >= activity_pct, 'health', NULL),
        if(seasonal_pct >= health_pct AND seasonal_pct >= activity_pct, 'seasonal', NULL),
        if(activity_pct >= health_pct AND activity_pct >= seasonal_pct, 'activity', NULL)
    ]) AS signal
    FROM (SELECT *, unnest([campaign_tier, 'All']) AS tier FROM ranked)
)
SELECT tier AS campaign_tier, signal AS driver, count(customer_id) AS n_customers,
    avg(health_pct) AS avg_health, avg(seasonal_pct) AS avg_seasonal,
    avg(activity_pct) AS avg_activity
FROM choices LEFT JOIN matches USING (tier, signal) GROUP BY tier, signal
"""

PRIORITY_BY_DRIVER = f"""
WITH {RANKED_CTES}
SELECT CASE WHEN health_pct >= greatest(seasonal_pct, activity_pct) THEN 'Customer Health Score'
        WHEN seasonal_pct >= activity_pct THEN 'Seasonal Return Signal'
        ELSE 'Recent Activity Signal' END AS dominant_driver,
    count(*) AS n_customers, count(*) / sum(count(*)) OVER () AS share_of_decile,
    avg(predicted_score) AS avg_score, count(*) FILTER (outcome = 1) AS n_converters,
    avg(outcome) AS conversion_rate
FROM ranked WHERE model_decile = 1 GROUP BY dominant_driver
"""

SEND_LIST = f"""
WITH {RANKED_CTES}, {SUPPRESSION_CTES}
SELECT customer_id, predicted_score, model_decile, campaign_tier
FROM ranked ANTI JOIN blocks ON enterprise_id = customer_id WHERE model_decile <= 6
"""

SEND_LIST_EMAIL_STATUS = f"""
WITH listed AS (
    SELECT upper(email_address) AS address, file_date = max(file_date) OVER () AS is_current
    FROM email_safelist WHERE file_date IS NOT NULL
),
permissions AS (
    SELECT enterprise_id AS customer_id,
        bool_or(upper(email_address) IN (SELECT address FROM listed)) AS ever_listed,
        first(email_address ORDER BY order_date DESC NULLS LAST, email_address)
            FILTER (upper(email_address) IN (SELECT address FROM listed WHERE is_current)) AS usable
    FROM order_headers GROUP BY enterprise_id
)
SELECT sends.*,
    CASE WHEN usable IS NOT NULL THEN 'emailable' WHEN ever_listed THEN 'unsubscribed'
        ELSE 'never_listed' END AS email_status,
    usable AS email_address,
    usable IS NOT NULL AND row_number() OVER (
        PARTITION BY upper(usable) ORDER BY predicted_score DESC, customer_id
    ) > 1 AS is_repeat_mailbox
FROM ({SEND_LIST}) sends LEFT JOIN permissions USING (customer_id)
"""

HOUSEHOLD_SEND_LIST = f"""
SELECT DISTINCT ON (household) household AS group_id, customer_id, predicted_score, model_decile,
    campaign_tier, coalesce(group_size, 1) AS group_size,
    count(*) OVER (PARTITION BY household) AS n_listed
FROM (
    SELECT *, coalesce(group_id, customer_id) AS household
    FROM ({SEND_LIST}) LEFT JOIN ({LINKED_CUSTOMER_GROUPS}) ON enterprise_id = customer_id
)
ORDER BY predicted_score DESC, customer_id
"""

SUBDECILE_BUDGET_CUT = f"""
WITH {RANKED_CTES}
SELECT customer_id, predicted_score, model_decile, model_subdecile, subdecile_rank
FROM banded QUALIFY count(*) OVER (ORDER BY model_decile, subdecile_rank) <= count(*) OVER () // 4
"""

_RANKED_LIST_CTES = f"""{RANKED_CTES},
listed AS (
    SELECT *, row_number() OVER (ORDER BY predicted_score DESC, customer_id) AS place,
        coalesce(avg(outcome) OVER (PARTITION BY model_decile), 0) AS decile_rate
    FROM ranked
)"""

BUDGET_SCENARIOS = f"""
WITH {_RANKED_LIST_CTES},
budgets AS (
    SELECT unnest(['3000', '5000', '8000', '10%', '30%', '60%']) AS scenario,
        unnest([3000, 5000, 8000, n // 10, n * 3 // 10, n * 6 // 10]) AS budget
    FROM (SELECT count(*) AS n FROM ranked)
)
SELECT scenario, count(place) AS n_sends, min(predicted_score) AS min_score,
    max(model_decile) AS deepest_decile, coalesce(sum(decile_rate), 0) AS expected_conversions,
    expected_conversions * 80 AS expected_revenue
FROM budgets LEFT JOIN listed ON place <= budget GROUP BY scenario
"""

STRATEGY_COMPARISON = f"""
WITH {_RANKED_LIST_CTES},
recent AS (SELECT * FROM listed WHERE days_since_last_order <= 365),
members AS (
    SELECT 'everyone' AS strategy, * FROM listed
    UNION ALL SELECT 'recency', * FROM recent
    UNION ALL SELECT 'model_tiers', * FROM listed WHERE model_decile <= 6
    UNION ALL SELECT 'model_same_size', * FROM listed WHERE place <= (SELECT count(*) FROM recent)
)
SELECT strategy, count(place) AS list_size,
    (SELECT count(*) FROM recent) - count(place) AS sends_saved,
    count(*) FILTER (outcome = 1) AS n_converters, avg(outcome) AS conversion_rate,
    avg(outcome) / nullif((SELECT avg(outcome) FROM listed), 0) AS lift
FROM (SELECT unnest(['everyone', 'recency', 'model_tiers', 'model_same_size']) AS strategy)
LEFT JOIN members USING (strategy) GROUP BY strategy
"""
