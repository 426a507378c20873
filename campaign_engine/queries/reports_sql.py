"""DuckDB SQL equivalents of the report queries."""

from campaign_engine.queries.season_sql import RANKED_CTES

_AVG_SIGNAL_SHARES = """avg(health_pct) AS avg_health, avg(seasonal_pct) AS avg_seasonal,
    avg(activity_pct) AS avg_activity"""

_TOP_DRIVER_EXPR = """
    CASE WHEN avg_health >= greatest(avg_seasonal, avg_activity) THEN 'Customer Health Score'
        WHEN avg_seasonal >= avg_activity THEN 'Seasonal Return Signal'
        WHEN avg_activity IS NOT NULL THEN 'Recent Activity Signal' END AS dominant_driver,
    greatest(avg_health, avg_seasonal, avg_activity) AS dominant_pct"""

_LIFT_BAND_COLUMNS = """conversion_rate / 0.073 AS lift,
    CASE WHEN lift >= 1.05 THEN 'above' WHEN lift <= 0.95 THEN 'below'
        WHEN lift IS NOT NULL THEN 'neutral' END AS lift_band"""

VALIDATE_CAMPAIGN_LIFT = f"""
WITH {RANKED_CTES},
known AS (SELECT *, avg(outcome) OVER () AS population_rate FROM ranked WHERE outcome IS NOT NULL)
SELECT model_decile, count(*) AS n_customers, count(*) FILTER (outcome = 1) AS n_converters,
    avg(predicted_score) AS avg_predicted_score, avg(outcome) AS conversion_rate,
    conversion_rate / nullif(population_rate, 0) AS lift_vs_baseline, population_rate
FROM known GROUP BY model_decile, population_rate
"""

LIFT_HEADLINE = f"""
WITH {RANKED_CTES}
SELECT sum(outcome) FILTER (model_decile = 1) / nullif(sum(outcome), 0) AS decile_1_converter_share,
    avg(outcome) FILTER (model_decile = 1) AS decile_1_conversion_rate,
    avg(outcome) AS population_rate,
    decile_1_conversion_rate / nullif(population_rate, 0) AS lift_vs_baseline
FROM ranked
"""

CONVERSION_BY_DECILE = f"""
WITH {RANKED_CTES}
SELECT model_decile, avg(outcome) AS conversion_rate,
    (SELECT avg(outcome) FROM ranked) AS overall_rate, {_LIFT_BAND_COLUMNS}
FROM ranked GROUP BY model_decile
"""

CUMULATIVE_GAINS = f"""
WITH {RANKED_CTES},
steps AS (
    SELECT model_decile, subdecile_rank, count(*) AS n_customers,
        count(*) FILTER (outcome = 1) AS n_converters
    FROM banded WHERE outcome IS NOT NULL GROUP BY ALL
)
SELECT *, sum(n_customers) OVER so_far / sum(n_customers) OVER () AS cum_list_share,
    sum(n_converters) OVER so_far / nullif(sum(n_converters) OVER (), 0) AS cum_converter_share,
    cum_converter_share / cum_list_share AS cum_lift
FROM steps WINDOW so_far AS (ORDER BY model_decile, subdecile_rank)
"""

PREDICTED_VS_ACTUAL_BY_TIER = f"""
WITH {RANKED_CTES}
SELECT tier AS campaign_tier, count(*) AS n_customers, avg(predicted_score) AS predicted_rate,
    avg(outcome) AS actual_rate, predicted_rate - actual_rate AS rate_gap,
    avg((predicted_score - outcome) ** 2) AS brier_score
FROM (SELECT *, unnest([campaign_tier, 'All']) AS tier FROM ranked WHERE outcome IS NOT NULL)
GROUP BY tier
"""

DECILE_SCORE_SUMMARY = f"""
WITH {RANKED_CTES}
SELECT model_decile, count(*) AS n_customers, avg(predicted_score) AS avg_score, {_AVG_SIGNAL_SHARES}
FROM ranked GROUP BY model_decile
"""

TIER_SUMMARY = f"""
WITH {RANKED_CTES}
SELECT campaign_tier,
    list_position(['Priority', 'High Reach', 'Broad Reach', 'Suppress'], campaign_tier)
        AS tier_order,
    count(*) AS customers, count(*) FILTER (outcome = 1) AS converters,
    avg(outcome) AS conversion_rate, {_LIFT_BAND_COLUMNS}, {_AVG_SIGNAL_SHARES}
FROM ranked GROUP BY campaign_tier
"""

DRIVER_MIX_BY_TIER = f"""
WITH {RANKED_CTES}
SELECT campaign_tier, {_AVG_SIGNAL_SHARES}, {_TOP_DRIVER_EXPR}
FROM (SELECT unnest(['Priority', 'High Reach', 'Broad Reach', 'Suppress']) AS campaign_tier)
LEFT JOIN ranked USING (campaign_tier) GROUP BY campaign_tier
"""

DRIVER_MIX_BY_DECILE = f"""
WITH {RANKED_CTES}
SELECT model_decile, {_AVG_SIGNAL_SHARES}, {_TOP_DRIVER_EXPR} FROM ranked GROUP BY model_decile
"""

BUDGET_EFFICIENCY = f"""
WITH {RANKED_CTES},
cut AS (SELECT round(quantile_cont(predicted_score, 0.8), 9) FROM ranked),
marked AS (SELECT model_decile <= 6 AS sent, predicted_score >= (FROM cut) AS likely FROM ranked)
SELECT count(*) AS n_customers, (FROM cut) AS likely_threshold,
    avg(if(sent, 100, 0)) AS top_tiers_list_pct,
    coalesce(avg(if(sent, 100, 0)) FILTER (likely), 0) AS top_tiers_capture_pct,
    count(*) FILTER (NOT sent) AS suppress_count, avg(if(sent, 0, 100)) AS suppress_pct
FROM marked
"""

SCORE_KPIS = f"""
WITH {RANKED_CTES}
SELECT count(*) AS n_scored, (SELECT count(*) FROM customer_signals) - count(*) AS n_unscored,
    count(*) FILTER (model_decile = 1) AS priority_customers,
    avg(if(model_decile = 1, 100, 0)) AS priority_pct,
    CASE WHEN avg(predicted_score) = 0 THEN 0
        ELSE avg(predicted_score) FILTER (model_decile = 1) / avg(predicted_score)
    END AS score_lift,
    min(predicted_score) AS min_score, max(predicted_score) AS max_score
FROM ranked
"""
