"""DuckDB reference SQL for the campaign history queries."""

from campaign_engine.queries.season_sql import (
    ALL_SCORES_CTES,
    DECILE_EXPR,
    FEATURE_NAMES,
    FEATURES,
    DECILE_EDGES_EXPR,
    TIER_EXPR,
)
from campaign_engine.queries.suppression_sql import SUPPRESSION_CTES

MEMBERS_CTE = """
members AS (SELECT DISTINCT * FROM campaign_audiences JOIN campaign_calendar USING (campaign_id)),
order_days AS (
    SELECT enterprise_id, CAST(order_date AS DATE) AS day,
        coalesce(merchandise_amount + shipping_amount, 0) AS value
    FROM order_headers
)"""

_HISTORY_CTE = f"""{MEMBERS_CTE},
history AS (
    SELECT members.*,
        max(if(day BETWEEN window_start - INTERVAL 12 MONTH AND window_end - INTERVAL 12 MONTH,
            1, 0)) AS purchased_same_period_1yr_ago,
        max(if(day BETWEEN window_start - INTERVAL 24 MONTH AND window_end - INTERVAL 24 MONTH,
            1, 0)) AS purchased_same_period_2yr_ago,
        max(if(day >= window_start - INTERVAL 1 MONTH AND day < window_start,
            1, 0)) AS purchased_month_minus_1,
        max(if(day >= window_start - INTERVAL 2 MONTH AND day < window_start - INTERVAL 1 MONTH,
            1, 0)) AS purchased_month_minus_2,
        max(if(day >= window_start - INTERVAL 3 MONTH AND day < window_start - INTERVAL 2 MONTH,
            1, 0)) AS purchased_month_minus_3,
        max(if(day BETWEEN window_start AND window_end, 1, 0)) AS purchased_in_campaign,
        sum(if(day BETWEEN window_start AND window_end, value, 0)) AS revenue
    FROM members LEFT JOIN order_days USING (enterprise_id) GROUP BY ALL
)"""

# Scores and ranks rows within each campaign. Requires a preceding `subjects` CTE.
_RANKED_PER_CAMPAIGN_CTE = f"""{ALL_SCORES_CTES},
scored AS (SELECT * FROM all_scores WHERE model_version = 'v1'),
ranked AS (
    SELECT scored.*, {DECILE_EXPR} AS model_decile, {TIER_EXPR} AS campaign_tier
    FROM scored JOIN (SELECT campaign_id, {DECILE_EDGES_EXPR} AS edges FROM scored GROUP BY campaign_id)
        USING (campaign_id)
)"""

_CELL_AGGREGATES = """count(*) FILTER (segment = 'T') AS n_test, count(*) FILTER (segment = 'H') AS n_holdout,
    avg(purchased_in_campaign) FILTER (segment = 'T') AS test_rate,
    avg(purchased_in_campaign) FILTER (segment = 'H') AS holdout_rate"""

CAMPAIGN_FEATURES_FROM_ORDERS = """
WITH order_days AS (SELECT enterprise_id, CAST(order_date AS DATE) AS day FROM order_headers)
SELECT enterprise_id AS customer_id,
    max(if(day BETWEEN '2025-04-14' AND '2025-04-21', 1, 0)) AS purchased_same_period_1yr_ago,
    max(if(day BETWEEN '2024-04-14' AND '2024-04-21', 1, 0)) AS purchased_same_period_2yr_ago,
    max(if(day BETWEEN '2026-03-14' AND '2026-04-13', 1, 0)) AS purchased_month_minus_1,
    max(if(day BETWEEN '2026-02-14' AND '2026-03-13', 1, 0)) AS purchased_month_minus_2,
    max(if(day BETWEEN '2026-01-14' AND '2026-02-13', 1, 0)) AS purchased_month_minus_3,
    max(if(day BETWEEN '2026-04-14' AND '2026-04-21', 1, 0)) AS purchased_in_campaign
FROM (SELECT DISTINCT enterprise_id FROM contact_records WHERE enterprise_id IS NOT NULL)
LEFT JOIN order_days USING (enterprise_id) GROUP BY enterprise_id
"""

CAMPAIGN_FEATURE_HISTORY = f"""
WITH {_HISTORY_CTE}
SELECT campaign_id, enterprise_id, segment, {FEATURES}, purchased_in_campaign FROM history
"""

DECILE_LIFT_BY_CAMPAIGN = f"""
WITH {_HISTORY_CTE},
subjects AS (SELECT * FROM history WHERE segment = 'T' AND isfinite(base_propensity_score)),
{_RANKED_PER_CAMPAIGN_CTE}
SELECT campaign_id, model_decile, count(*) AS n_customers,
    count(*) FILTER (purchased_in_campaign = 1) AS n_converters,
    avg(purchased_in_campaign) AS conversion_rate, population_rate,
    conversion_rate / nullif(population_rate, 0) AS lift_vs_baseline
FROM (
    SELECT *, avg(purchased_in_campaign) OVER (PARTITION BY campaign_id) AS population_rate
    FROM ranked
)
GROUP BY campaign_id, model_decile, population_rate
"""

INCREMENTAL_LIFT_BY_TIER = f"""
WITH {_HISTORY_CTE},
subjects AS (SELECT * FROM history WHERE segment IN ('T', 'H') AND isfinite(base_propensity_score)),
{_RANKED_PER_CAMPAIGN_CTE}
SELECT campaign_tier, {_CELL_AGGREGATES}, test_rate - holdout_rate AS rate_difference
FROM ranked GROUP BY campaign_tier
"""

HOLDOUT_INCREMENTAL_LIFT = f"""
WITH {_HISTORY_CTE}
SELECT campaign_id, {_CELL_AGGREGATES},
    CAST(sum(if(segment = 'T', revenue, 0)) AS DECIMAL(18, 2)) AS test_revenue,
    CAST(sum(if(segment = 'H', revenue, 0)) AS DECIMAL(18, 2)) AS holdout_revenue,
    test_rate - holdout_rate AS rate_difference,
    rate_difference * n_test AS incremental_conversions,
    sqrt(test_rate * (1 - test_rate) / n_test + holdout_rate * (1 - holdout_rate) / n_holdout)
        AS std_error
FROM history WHERE segment IN ('T', 'H') GROUP BY campaign_id
"""

CONTACT_FATIGUE = f"""
WITH {_HISTORY_CTE},
sends AS (SELECT * FROM history WHERE segment = 'T'),
counted AS (
    SELECT *, (
        SELECT CAST(count(*) AS INTEGER) FROM sends earlier
        WHERE earlier.enterprise_id = sends.enterprise_id
            AND sends.window_start - earlier.window_start BETWEEN 1 AND 90
    ) AS prior_sends
    FROM sends
)
SELECT channel, prior_sends, count(*) AS n_sends,
    count(*) FILTER (purchased_in_campaign = 1) AS n_converted,
    avg(purchased_in_campaign) AS conversion_rate
FROM counted GROUP BY ALL
"""

BASE_SCORE_DRIFT = """
WITH scores AS (
    SELECT campaign_id, if(isfinite(base_propensity_score), base_propensity_score, NULL) AS score,
        if(score IS NULL, 10, greatest(least(floor(score), 9), 0)) AS bin
    FROM (
        SELECT campaign_id, base_propensity_score FROM (SELECT DISTINCT * FROM campaign_audiences)
        UNION ALL SELECT NULL, base_propensity_score FROM customer_signals
    )
),
counts AS (SELECT campaign_id, bin, count(*) AS n FROM scores GROUP BY ALL),
grid AS (
    SELECT campaign_id, count(*) AS n_members, avg(score) AS mean_base_score,
        unnest(range(11)) AS bin
    FROM scores WHERE campaign_id IS NOT NULL GROUP BY campaign_id
),
shares AS (
    SELECT grid.*, (coalesce(own.n, 0) + 0.5) / (n_members + 5.5) AS p,
        (coalesce(base.n, 0) + 0.5) / ((SELECT count(*) FROM customer_signals) + 5.5) AS q
    FROM grid
    LEFT JOIN counts own ON own.campaign_id = grid.campaign_id AND own.bin = grid.bin
    LEFT JOIN counts base ON base.campaign_id IS NULL AND base.bin = grid.bin
)
SELECT campaign_id, n_members, mean_base_score, sum((p - q) * ln(p / q)) AS stability_index
FROM shares GROUP BY ALL
"""

HOLDOUT_BALANCE_CHECK = f"""
WITH {_HISTORY_CTE},
cells AS (
    SELECT campaign_id, segment, unnest({FEATURE_NAMES}) AS feature,
        unnest([if(isfinite(x), x, NULL) FOR x IN [{FEATURES}]]) AS x
    FROM history WHERE segment IN ('T', 'H')
)
SELECT campaign_id, feature, avg(x) FILTER (segment = 'T') AS test_mean,
    avg(x) FILTER (segment = 'H') AS holdout_mean,
    stddev_samp(x) * sqrt(
        count(x) / nullif(count(x) FILTER (segment = 'T') * count(x) FILTER (segment = 'H'), 0)
    ) AS std_error,
    (test_mean - holdout_mean) / nullif(std_error, 0) AS z_score,
    abs(z_score) > 3 IS TRUE AS is_suspect
FROM cells GROUP BY campaign_id, feature
"""

SUPPRESSED_SENDS_AUDIT = f"""
WITH {MEMBERS_CTE}, {SUPPRESSION_CTES},
sends AS (
    SELECT campaign_id, channel, enterprise_id, bool_or(since < window_start) AS was_blocked
    FROM members LEFT JOIN blocks USING (enterprise_id) WHERE segment = 'T' GROUP BY ALL
)
SELECT campaign_id, channel, count(*) AS n_sent,
    count(*) FILTER (was_blocked) AS n_already_suppressed,
    count(*) FILTER (NOT was_blocked) AS n_suppressed_later,
    n_already_suppressed / n_sent AS breach_rate
FROM sends GROUP BY campaign_id, channel
"""

CAMPAIGN_BUYER_ORIGINS = f"""
WITH {MEMBERS_CTE},
purchases AS (
    SELECT *, min(day) OVER (PARTITION BY enterprise_id) AS debut
    FROM order_days WHERE enterprise_id IS NOT NULL
)
SELECT campaign_id,
    CASE WHEN segment = 'T' THEN 'contacted' WHEN segment = 'H' THEN 'held_out'
        WHEN debut >= c.window_start THEN 'new' ELSE 'not_selected' END AS origin,
    count(DISTINCT enterprise_id) AS n_buyers, CAST(sum(value) AS DECIMAL(18, 2)) AS revenue,
    n_buyers / sum(n_buyers) OVER (PARTITION BY campaign_id) AS buyer_share
FROM campaign_calendar c
JOIN purchases ON day BETWEEN c.window_start AND c.window_end
LEFT JOIN members USING (campaign_id, enterprise_id)
GROUP BY campaign_id, origin
"""

ADJUSTED_HOLDOUT_LIFT = f"""
WITH {_HISTORY_CTE},
subjects AS (SELECT * FROM history WHERE segment IN ('T', 'H')),
{ALL_SCORES_CTES},
scored AS (
    SELECT campaign_id, segment, purchased_in_campaign AS y,
        if(isfinite(base_propensity_score), predicted_score, NULL) AS x
    FROM all_scores WHERE model_version = 'v1'
),
lines AS (
    SELECT campaign_id, avg(x) AS centre, if(count(DISTINCT x) > 1, regr_slope(y, x), 0) AS slope
    FROM scored GROUP BY campaign_id
),
cells AS (
    SELECT campaign_id, slope, segment, avg(a) AS mean, var_pop(a) / count(*) AS variance
    FROM (
        SELECT *, y - slope * coalesce(x - centre, 0) AS a
        FROM scored JOIN lines USING (campaign_id)
    )
    GROUP BY ALL
),
adjusted AS (
    SELECT campaign_id, any_value(slope) AS slope,
        if(count(*) = 2, sum(if(segment = 'T', mean, -mean)), NULL) AS adjusted_difference,
        if(count(*) = 2, sqrt(sum(variance)), NULL) AS adjusted_std_error
    FROM cells GROUP BY campaign_id
)
SELECT campaign_id, n_test, n_holdout, rate_difference, std_error,
    slope, adjusted_difference, adjusted_std_error,
    adjusted_difference - 1.96 * adjusted_std_error AS ci_low,
    adjusted_difference + 1.96 * adjusted_std_error AS ci_high
FROM ({HOLDOUT_INCREMENTAL_LIFT}) JOIN adjusted USING (campaign_id)
"""

CAMPAIGN_PAYBACK = f"""
WITH {_HISTORY_CTE},
effects AS (
    SELECT campaign_id, count(t) AS n_test, count(h) AS n_holdout,
        n_test * (avg(t) - avg(h)) AS incremental_revenue,
        n_test * sqrt(var_pop(t) / n_test + var_pop(h) / n_holdout) AS revenue_std_error
    FROM (
        SELECT campaign_id, if(segment = 'T', revenue::DOUBLE, NULL) AS t,
            if(segment = 'H', revenue::DOUBLE, NULL) AS h
        FROM history WHERE segment IN ('T', 'H')
    )
    GROUP BY campaign_id
),
bills AS (
    SELECT campaign_id,
        sum(coalesce(fixed_cost, 0) + n_test * coalesce(cost_per_piece, 0))::DECIMAL(28, 4)
            AS total_cost
    FROM (SELECT DISTINCT * FROM campaign_costs) JOIN effects USING (campaign_id) GROUP BY ALL
)
SELECT *, incremental_revenue - total_cost AS net_return,
    if(total_cost > 0, incremental_revenue / total_cost, NULL) AS payback_ratio
FROM effects LEFT JOIN bills USING (campaign_id)
"""

HOLDOUT_SIZE_PLAN = f"""
WITH kinds AS (
    SELECT channel, campaign_kind, floor(avg(n_test + n_holdout))::BIGINT AS n,
        sum(round(holdout_rate * n_holdout)) / nullif(sum(n_holdout), 0) AS p
    FROM ({HOLDOUT_INCREMENTAL_LIFT}) JOIN campaign_calendar USING (campaign_id)
    WHERE window_end < '2026-06-01' GROUP BY ALL
),
cases AS (
    SELECT *, p * (1 + lift_pct / 100) AS q, pow(2.801585, 2) AS z2
    FROM kinds, (VALUES (5), (10), (20), (50), (100)) lifts(lift_pct)
)
SELECT channel, campaign_kind, lift_pct,
    (
        SELECT first(campaign_id ORDER BY window_start, campaign_id) FROM campaign_calendar c
        WHERE window_start >= '2026-06-01' AND c.channel = cases.channel
            AND c.campaign_kind IS NOT DISTINCT FROM cases.campaign_kind
    ) AS next_campaign_id,
    n AS audience_size, p AS baseline_rate,
    if(0 < p AND q < 1, list_min(list_filter(range(1, n), lambda h:
        z2 * (p * (1 - p) / h + q * (1 - q) / (n - h)) <= pow(q - p, 2))), NULL) AS holdout_size,
    if(0 < p AND q < 1, ceil(z2 * (p * (1 - p) + q * (1 - q)) / pow(q - p, 2)), NULL)::BIGINT
        AS equal_cell_size
FROM cases
"""

CAMPAIGN_ORDER_ATTRIBUTION = f"""
WITH {MEMBERS_CTE}
SELECT order_id, o.enterprise_id,
    first(campaign_id ORDER BY window_start DESC, campaign_id) AS campaign_id,
    count(campaign_id)::INT AS n_claims,
    min(order_date::DATE - window_start)::INT AS days_after_send,
    any_value(coalesce(merchandise_amount + shipping_amount, 0))::DECIMAL(18, 2) AS revenue
FROM order_headers o LEFT JOIN (FROM members WHERE segment = 'T') sends
    ON o.enterprise_id = sends.enterprise_id
    AND order_date::DATE BETWEEN window_start AND window_end
GROUP BY order_id, o.enterprise_id
"""

TIME_TO_PURCHASE_CURVES = f"""
WITH {_HISTORY_CTE},
subjects AS (
    SELECT * FROM history
    WHERE segment IN ('T', 'H') AND isfinite(base_propensity_score) AND window_start < '2026-06-01'
),
{ALL_SCORES_CTES},
watched AS (
    SELECT segment, window_start,
        CASE greatest(abs(health), abs(seasonal), abs(activity))
            WHEN abs(health) THEN 'Customer Health Score'
            WHEN abs(seasonal) THEN 'Seasonal Return Signal'
            ELSE 'Recent Activity Signal'
        END AS dominant_driver,
        (SELECT min(day) FROM order_days
            WHERE enterprise_id = s.enterprise_id AND day BETWEEN s.window_start AND '2026-05-31')
            AS bought_on
    FROM all_scores s WHERE model_version = 'v1'
),
days AS (
    SELECT dominant_driver, segment,
        CAST(coalesce(bought_on, DATE '2026-05-31') - window_start AS INTEGER) AS days_after_send,
        count(bought_on) AS n_bought, count(*) - count(bought_on) AS n_censored
    FROM watched GROUP BY ALL
),
risks AS (
    SELECT dominant_driver, segment, days_after_send,
        CAST(sum(n_bought + n_censored)
            OVER (PARTITION BY dominant_driver, segment ORDER BY days_after_send DESC) AS BIGINT)
            AS n_at_risk,
        n_bought, n_censored
    FROM days
)
SELECT *, 1 - product(1 - n_bought / n_at_risk)
    OVER (PARTITION BY dominant_driver, segment ORDER BY days_after_send) AS cumulative_rate
FROM risks
"""
