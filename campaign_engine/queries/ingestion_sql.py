"""DuckDB SQL equivalents of the ingestion queries."""

from campaign_engine.queries.season_sql import (
    ALL_SCORES_CTES,
    DECILE_EXPR,
    FEATURES,
    DECILE_EDGES_EXPR,
    RANKED_CTES,
    TIER_EXPR,
)

# `checked` validates all but blank and header lines; `valid` casts the passing lines to typed columns.
PARSED_CTE = """
fields AS (
    SELECT *, [trim(part, ' ' || chr(13)) FOR part IN string_split(line_text, ',')] AS f
    FROM (SELECT DISTINCT * FROM upload_lines)
),
checked AS (
    SELECT *, CASE WHEN len(f) <> 13 THEN 'field_count'
        WHEN NOT regexp_full_match(f[1], '[0-9]{1,18}') THEN 'bad_id'
        WHEN NOT regexp_full_match(f[2], '-?[0-9]+([.][0-9]+)?')
            OR NOT list_has_all(['0', '1'], f[3:7]) THEN 'bad_feature'
        ELSE 'ok' END AS status
    FROM fields WHERE f <> [''] AND f[1] <> 'customer_id'
),
valid AS (
    SELECT file_name, line_no, exported_at, TRY_CAST(f[1] AS BIGINT) AS customer_id,
        TRY_CAST(f[2] AS DOUBLE) AS base_propensity_score,
        TRY_CAST(f[3] AS INTEGER) AS purchased_same_period_1yr_ago,
        TRY_CAST(f[4] AS INTEGER) AS purchased_same_period_2yr_ago,
        TRY_CAST(f[5] AS INTEGER) AS purchased_month_minus_1,
        TRY_CAST(f[6] AS INTEGER) AS purchased_month_minus_2,
        TRY_CAST(f[7] AS INTEGER) AS purchased_month_minus_3,
        TRY_CAST(regexp_extract(f[8], '^[01]$') AS INTEGER) AS birthday_occasion_flag,
        TRY_CAST(regexp_extract(f[9], '^[01]$') AS INTEGER) AS anniversary_occasion_flag,
        TRY_CAST(regexp_extract(f[10], '^[0-9]{1,9}$') AS INTEGER) AS total_orders_lifetime,
        TRY_CAST(regexp_extract(f[11], '^-?[0-9]+([.][0-9]+)?$') AS DOUBLE) AS lifetime_value,
        TRY_CAST(regexp_extract(f[12], '^[0-9]{1,9}$') AS INTEGER) AS days_since_last_order,
        TRY_CAST(regexp_extract(f[13], '^[01]$') AS INTEGER) AS purchased_in_campaign
    FROM checked WHERE status = 'ok'
)"""

LOAD_CUSTOMER_FILES = f"""
WITH {PARSED_CTE}
SELECT file_name, line_no, status, valid.* EXCLUDE (file_name, line_no, exported_at)
FROM checked LEFT JOIN valid USING (file_name, line_no)
"""

DUPLICATE_UPLOAD_IDS = f"""
WITH {PARSED_CTE}
SELECT file_name, customer_id, count(*) AS n_lines, min(line_no) AS first_line_no,
    max(line_no) AS last_line_no, count(DISTINCT ({FEATURES})) > 1 AS is_conflict
FROM valid GROUP BY file_name, customer_id HAVING count(*) > 1
"""

MERGE_CUSTOMER_UPLOADS = f"""
WITH {PARSED_CTE},
winners AS (
    SELECT DISTINCT ON (customer_id) * FROM valid
    ORDER BY exported_at DESC, file_name DESC, line_no DESC
)
SELECT * EXCLUDE (file_name, line_no, exported_at),
    if(customer_id IN (SELECT customer_id FROM customer_signals), 'updated', 'inserted')
        AS merge_action,
    file_name AS source_file
FROM winners
UNION ALL SELECT *, 'kept', NULL FROM customer_signals ANTI JOIN winners USING (customer_id)
"""

_CONTACT_COLUMNS = """current_client_cust_id, first_name, last_name, address, address_line_2, city,
    state_abbrev, zip5"""

MERGE_LATEST_CONTACTS = f"""
WITH loads AS (
    SELECT 'all' AS load, * FROM contact_records
    UNION ALL SELECT 'first', * FROM contact_records WHERE loaded_at < '2026-01-01'
),
winners AS (
    SELECT DISTINCT ON (load, enterprise_id) load, enterprise_id,
        struct_pack(update_date, {_CONTACT_COLUMNS}) AS record
    FROM loads WHERE enterprise_id IS NOT NULL ORDER BY update_date DESC NULLS FIRST, {_CONTACT_COLUMNS}
)
SELECT enterprise_id, unnest(latest.record),
    CASE WHEN earlier.load IS NULL THEN 'inserted'
        WHEN earlier.record IS DISTINCT FROM latest.record THEN 'updated'
        ELSE 'kept' END AS merge_action
FROM (FROM winners WHERE load = 'all') latest
LEFT JOIN (FROM winners WHERE load = 'first') earlier USING (enterprise_id)
"""

WAREHOUSE_QUALITY_AUDIT = """
SELECT 'order_headers' AS table_name,
    unnest(['no_customer', 'no_contact', 'no_source', 'no_date', 'no_amount', 'late'])
        AS check_name,
    count(*) AS n_rows,
    unnest([
        count(*) - count(enterprise_id),
        count(enterprise_id) - count(*) FILTER (
            enterprise_id IN (SELECT enterprise_id FROM contact_records)),
        count(*) - count(order_source),
        count(*) - count(order_date),
        count(*) - count(merchandise_amount + shipping_amount),
        count(*) FILTER (epoch_us(loaded_at) - epoch_us(order_date) > 86400000000)
    ]) AS n_failed
FROM order_headers
UNION ALL SELECT 'order_payments', 'no_header', count(*),
    count(*) - count(*) FILTER (order_id IN (SELECT order_id FROM order_headers))
FROM order_payments
UNION ALL SELECT 'order_adjustments', 'no_header', count(*),
    count(*) - count(*) FILTER (original_order_id IN (SELECT order_id FROM order_headers))
FROM order_adjustments
UNION ALL SELECT 'order_line_items', 'no_header', count(*),
    count(*) - count(*) FILTER (order_id IN (SELECT order_id FROM order_headers))
FROM order_line_items
UNION ALL SELECT 'contact_records', 'no_date', count(*), count(*) - count(update_date)
FROM contact_records
UNION ALL SELECT 'contact_records', 'repeated', count(*),
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM contact_records))
FROM contact_records
UNION ALL SELECT 'email_safelist', 'unusable', count(*),
    count(*) - count(file_date) FILTER (email_address NOT LIKE ' %' AND email_address NOT LIKE '% ')
FROM email_safelist
"""

UPLOAD_TIER_CHANGES = f"""
WITH stored AS (
    WITH {RANKED_CTES}
    SELECT customer_id, predicted_score, coalesce(campaign_tier, 'Unscored') AS tier
    FROM customer_signals LEFT JOIN ranked USING (customer_id)
),
subjects AS (
    SELECT *, (SELECT coalesce({DECILE_EDGES_EXPR}, []) FROM stored) AS edges
    FROM ({MERGE_CUSTOMER_UPLOADS}) WHERE merge_action <> 'kept'
),
{ALL_SCORES_CTES},
uploaded AS (
    SELECT customer_id, {DECILE_EXPR} AS model_decile, isfinite(base_propensity_score) AS scorable,
        if(scorable, {TIER_EXPR}, 'Unscored') AS tier, if(scorable, predicted_score, NULL) AS score
    FROM all_scores WHERE model_version = 'v1'
)
SELECT coalesce(stored.tier, 'New') AS from_tier, uploaded.tier AS to_tier,
    count(*) AS n_customers, avg(score - predicted_score) AS avg_score_change
FROM uploaded LEFT JOIN stored USING (customer_id) GROUP BY ALL
"""
