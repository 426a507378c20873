"""DuckDB common table expressions (CTEs) shared by the SQL query modules.

They implement the business rules as simply as possible, without optimizing for scale, and import
nothing from the Spark code so that they serve as an independent reference implementation.
"""

FEATURES = """base_propensity_score, purchased_same_period_1yr_ago, purchased_same_period_2yr_ago,
    purchased_month_minus_1, purchased_month_minus_2, purchased_month_minus_3"""
FEATURE_NAMES = [name.strip() for name in FEATURES.split(",")]

DECILE_EDGES_EXPR = """list_transform(
    quantile_cont(predicted_score, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]),
    lambda edge: round(edge, 9))"""

DECILE_EXPR = (
    "CAST(10 - len(list_filter(edges, lambda edge: edge < predicted_score)) AS INTEGER)"
)

TIER_EXPR = """CASE WHEN model_decile = 1 THEN 'Priority' WHEN model_decile IN (2, 3) THEN 'High Reach'
    WHEN model_decile IN (4, 5, 6) THEN 'Broad Reach' WHEN model_decile >= 7 THEN 'Suppress' END"""

# Scores the rows of a previously defined `subjects` CTE with every saved model.
ALL_SCORES_CTES = """
contributions AS (
    SELECT subjects.*, model_version, intercept,
        least(greatest(base_propensity_score, nullif(lower_base, 'NaN')), upper_base) AS x_base,
        least(greatest(purchased_same_period_1yr_ago, nullif(lower_1yr, 'NaN')), upper_1yr) AS x_y1,
        least(greatest(purchased_same_period_2yr_ago, nullif(lower_2yr, 'NaN')), upper_2yr) AS x_y2,
        least(greatest(purchased_month_minus_1, nullif(lower_m1, 'NaN')), upper_m1) AS x_m1,
        least(greatest(purchased_month_minus_2, nullif(lower_m2, 'NaN')), upper_m2) AS x_m2,
        least(greatest(purchased_month_minus_3, nullif(lower_m3, 'NaN')), upper_m3) AS x_m3,
        coef_base * x_base AS health,
        coef_1yr * x_y1 + coef_2yr * x_y2 AS seasonal,
        coef_m1 * x_m1 + coef_m2 * x_m2 + coef_m3 * x_m3 AS activity,
        nullif(abs(health) + abs(seasonal) + abs(activity), 0) AS magnitude
    FROM subjects, scoring_models
),
all_scores AS (
    SELECT *,
        round_even(1 / (1 + exp(-(intercept + health + seasonal + activity))), 6)
            AS predicted_score,
        coalesce(round_even(abs(health) / magnitude * 100, 1), 0) AS health_pct,
        coalesce(round_even(abs(seasonal) / magnitude * 100, 1), 0) AS seasonal_pct,
        coalesce(round_even(abs(activity) / magnitude * 100, 1), 0) AS activity_pct
    FROM contributions
)"""

# Scores and ranks the rows of a previously defined `subjects` CTE with the champion model.
SCORE_AND_RANK_CTES = f"""{ALL_SCORES_CTES},
scored AS (SELECT * FROM all_scores WHERE model_version = 'v1'),
ranked AS (
    SELECT * EXCLUDE (edges), {DECILE_EXPR} AS model_decile, {TIER_EXPR} AS campaign_tier
    FROM (SELECT *, (SELECT {DECILE_EDGES_EXPR} FROM scored) AS edges FROM scored)
)"""

SCORABLE_CTE = """
subjects AS (
    SELECT *, CASE WHEN purchased_in_campaign IN (0, 1) THEN purchased_in_campaign END AS outcome
    FROM customer_signals
    WHERE isfinite(base_propensity_score)
        AND purchased_same_period_1yr_ago IS NOT NULL AND purchased_same_period_2yr_ago IS NOT NULL
        AND purchased_month_minus_1 IS NOT NULL AND purchased_month_minus_2 IS NOT NULL
        AND purchased_month_minus_3 IS NOT NULL
)"""

# Defines `ranked` (the customer file with deciles) and `banded` (which adds sub-deciles).
RANKED_CTES = f"""{SCORABLE_CTE}, {SCORE_AND_RANK_CTES},
decile_edges AS (
    SELECT model_decile, count(*) AS size,
        list_distinct({DECILE_EDGES_EXPR} || [min(predicted_score), max(predicted_score)]) AS edges
    FROM ranked GROUP BY model_decile
),
banded AS (
    SELECT ranked.*,
        CAST(CASE WHEN size < 10 OR len(edges) = 1 THEN 1 ELSE len(edges)
            - greatest(len(list_filter(edges, lambda edge: edge < predicted_score)), 1)
        END AS INTEGER) AS subdecile_rank,
        model_decile || '_' || subdecile_rank AS model_subdecile
    FROM ranked JOIN decile_edges USING (model_decile)
)"""
