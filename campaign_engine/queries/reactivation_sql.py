"""DuckDB SQL equivalents of the reactivation queries, except those that return random samples."""

from campaign_engine.queries.season_sql import RANKED_CTES
from campaign_engine.queries.suppression_sql import SUPPRESSION_CTES

EXCLUDED_ORDERS = """
SELECT order_id, bool_or(why = 1) AS is_replenishment, bool_or(why = 2) AS is_cancelled,
    bool_or(why = 3) AS is_subscription
FROM (
    SELECT order_id, 1 AS why FROM order_payments WHERE payment_type = 'REP'
    UNION ALL SELECT original_order_id, 2 FROM order_adjustments WHERE adjustment_type = 'Cancel'
    UNION ALL SELECT order_id, 3 FROM order_line_items SEMI JOIN subscription_skus USING (sku)
)
WHERE order_id IS NOT NULL GROUP BY order_id
"""

# Exclude the source codes of internal and bulk orders.
_CONSUMER_ORDER_FILTER = """order_source NOT IN (
    '030', '100', '150', '430', '431', '391', '392', '393', '394',
    '348', '198', '008', '014', '058', '060', '074', '596', '600'
)"""

_ORDER_VALUES_CTE = f"""
valued AS (
    SELECT *, coalesce(merchandise_amount + shipping_amount, 0) AS value,
        is_cancelled IS NULL AND {_CONSUMER_ORDER_FILTER} AS genuine
    FROM order_headers LEFT JOIN ({EXCLUDED_ORDERS}) USING (order_id)
    WHERE enterprise_id IS NOT NULL
)"""

_CHANNEL_ROUTING_CTES = f"""{SUPPRESSION_CTES}, {_ORDER_VALUES_CTE},
allowed AS (SELECT * FROM valued ANTI JOIN blocks USING (enterprise_id)),
accounts AS (
    SELECT enterprise_id, email_address, count(*) AS n_orders,
        CAST(sum(value) AS DECIMAL(18, 2)) AS lifetime_value, max(order_date) AS last_order_date
    FROM allowed WHERE genuine GROUP BY ALL
),
established AS (SELECT * FROM accounts WHERE n_orders >= 3),
high_value AS (SELECT * FROM established WHERE lifetime_value > 300),
dormant AS (SELECT * FROM high_value WHERE last_order_date BETWEEN '2024-06-01' AND '2025-05-01'),
newest AS (
    SELECT upper(email_address) AS listed FROM email_safelist
    QUALIFY file_date = max(file_date) OVER ()
),
routed AS (
    SELECT enterprise_id,
        if(bool_or(upper(email_address) IN (FROM newest)), 'email', 'mail') AS channel,
        count(*) AS n_groups, CAST(sum(lifetime_value) AS DECIMAL(18, 2)) AS lifetime_value
    FROM dormant GROUP BY enterprise_id
)"""

CUSTOMER_LIFETIME_METRICS = f"""
WITH {_ORDER_VALUES_CTE}
SELECT enterprise_id, count(*) AS gross_orders, CAST(sum(value) AS DECIMAL(18, 2)) AS gross_value,
    count(*) FILTER (genuine) AS total_orders_lifetime,
    CAST(sum(if(genuine, value, 0)) AS DECIMAL(18, 2)) AS lifetime_value,
    CAST(DATE '2026-06-01' - CAST(max(order_date) FILTER (genuine) AS DATE) AS INTEGER)
        AS days_since_last_order
FROM valued GROUP BY enterprise_id
"""

DORMANT_HIGH_VALUE_CUSTOMERS = f"WITH {_CHANNEL_ROUTING_CTES} SELECT * FROM dormant"

REACTIVATION_CHANNELS = f"WITH {_CHANNEL_ROUTING_CTES} SELECT * FROM routed"

REACTIVATION_TIER_OVERLAP = f"""
WITH {_CHANNEL_ROUTING_CTES}, {RANKED_CTES}
SELECT coalesce(ranked.campaign_tier, 'Unscored') AS campaign_tier, count(*) AS n_dormant,
    count(*) / (SELECT count(*) FROM routed) AS dormant_share,
    CAST(sum(routed.lifetime_value) AS DECIMAL(18, 2)) AS lifetime_value
FROM routed LEFT JOIN ranked ON customer_id = enterprise_id GROUP BY ranked.campaign_tier
"""

DIRECT_MAIL_RUN = f"""
WITH {_CHANNEL_ROUTING_CTES}
SELECT 1 AS step_no, 'ordered' AS step_name, count(DISTINCT enterprise_id) AS n_customers
    FROM valued
UNION ALL SELECT 2, 'not_suppressed', count(DISTINCT enterprise_id) FROM allowed
UNION ALL SELECT 3, 'counting_orders', count(DISTINCT enterprise_id) FROM accounts
UNION ALL SELECT 4, 'established', count(DISTINCT enterprise_id) FROM established
UNION ALL SELECT 5, 'high_value', count(DISTINCT enterprise_id) FROM high_value
UNION ALL SELECT 6, 'dormant', count(*) FROM routed
UNION ALL SELECT 7, 'non_emailable', count(*) FROM routed WHERE channel = 'mail'
UNION ALL SELECT 8, 'drawn', least(count(*), 11211) FROM routed WHERE channel = 'mail'
"""

DORMANCY_RETURN_RATES = """
WITH customers AS (
    SELECT max(order_date) FILTER (order_date < '2025-06-01') AS last_seen,
        bool_or(order_date >= '2025-06-01' AND order_date < '2026-06-01') AS came_back
    FROM order_headers WHERE enterprise_id IS NOT NULL GROUP BY enterprise_id
)
SELECT CAST(date_diff('month', last_seen, TIMESTAMP '2025-06-01') AS INTEGER) AS months_dormant,
    CASE WHEN months_dormant <= 12 THEN 'active' WHEN months_dormant <= 24 THEN 'dormant'
        ELSE 'lapsed' END AS status,
    count(*) AS n_customers, count(*) FILTER (came_back) AS n_returned,
    n_returned / n_customers AS return_rate
FROM customers WHERE last_seen IS NOT NULL GROUP BY months_dormant
"""

SAFELIST_CHANGES = """
WITH entries AS (
    SELECT DISTINCT file_date, upper(email_address) AS address,
        dense_rank() OVER (ORDER BY file_date) AS edition
    FROM email_safelist WHERE email_address IS NOT NULL AND file_date IS NOT NULL
),
carried AS (SELECT address, edition + 1 AS edition FROM entries),
added AS (SELECT address, edition FROM entries EXCEPT FROM carried),
removed AS (FROM carried EXCEPT SELECT address, edition FROM entries),
returned AS (
    SELECT * FROM added a SEMI JOIN entries e ON e.address = a.address AND e.edition < a.edition
)
SELECT file_date, n_addresses,
    (SELECT count(*) FROM added WHERE edition = s.edition) AS n_added,
    (SELECT count(*) FROM returned WHERE edition = s.edition) AS n_returned,
    (SELECT count(*) FROM removed WHERE edition = s.edition) AS n_removed
FROM (SELECT file_date, edition, count(*) AS n_addresses FROM entries GROUP BY ALL) s
"""

REACTIVATION_POOL_HISTORY = f"""
WITH {SUPPRESSION_CTES},
days AS (SELECT (DATE '2024-06-01' + to_months(n::INT))::DATE AS day FROM range(25) months(n)),
cancelled AS (
    SELECT original_order_id AS order_id, day FROM order_adjustments JOIN days ON loaded_at < day
    WHERE adjustment_type = 'Cancel'
),
accounts AS (
    SELECT day, enterprise_id, email_address,
        sum(coalesce(merchandise_amount + shipping_amount, 0)) AS value,
        max(order_date) > day - INTERVAL 13 MONTH AS active,
        count(*) >= 3 AND value > 300 AND NOT active
            AND max(order_date) >= day - INTERVAL 24 MONTH AS qualifies
    FROM order_headers JOIN days ON loaded_at < day
    ANTI JOIN cancelled USING (order_id, day)
    ANTI JOIN (FROM ({EXCLUDED_ORDERS}) WHERE is_replenishment OR is_subscription) USING (order_id)
    WHERE enterprise_id IS NOT NULL AND {_CONSUMER_ORDER_FILTER}
    GROUP BY day, enterprise_id, email_address
),
blocked AS (SELECT DISTINCT enterprise_id, day FROM blocks JOIN days ON since < day),
pool AS (
    SELECT enterprise_id, day, sum(value) AS value
    FROM accounts ANTI JOIN blocked USING (enterprise_id, day) WHERE qualifies GROUP BY ALL
),
stays AS (
    SELECT enterprise_id, min(day) AS entered_on, arg_min(value, day) AS entry_value,
        (nullif(max(day), '2026-06-01') + INTERVAL 1 MONTH)::DATE AS left_on
    FROM (
        SELECT *, 12 * year(day) + month(day)
            - row_number() OVER (PARTITION BY enterprise_id ORDER BY day) AS stay
        FROM pool
    )
    GROUP BY enterprise_id, stay
),
comebacks AS (
    SELECT DISTINCT a.enterprise_id, b.day FROM accounts a JOIN accounts b
        ON a.enterprise_id = b.enterprise_id AND b.day = a.day + INTERVAL 1 MONTH
        AND a.email_address IS NOT DISTINCT FROM b.email_address
    WHERE a.qualifies AND b.active
)
SELECT s.enterprise_id, entered_on, entry_value::DECIMAL(18, 2) AS entry_value, left_on,
    CASE WHEN b.day IS NOT NULL THEN 'suppressed' WHEN c.day IS NOT NULL THEN 'returned'
        WHEN left_on IS NOT NULL THEN 'expired' END AS exit_reason
FROM stays s
LEFT JOIN blocked b ON b.enterprise_id = s.enterprise_id AND b.day = left_on
LEFT JOIN comebacks c ON c.enterprise_id = s.enterprise_id AND c.day = left_on
"""
