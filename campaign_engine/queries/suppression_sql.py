"""DuckDB reference SQL for the suppression queries."""

# `blocks` has one row per suppression rule match, with the time the match became known.
SUPPRESSION_CTES = """
records AS (SELECT * FROM contact_records WHERE enterprise_id IS NOT NULL),
broken AS (
    SELECT * FROM (
        SELECT enterprise_id, loaded_at, unnest([
            if(nixie_flag = 'X', 'nixie', NULL),
            if(mailable_flag <> 'Y', 'not_mailable', NULL),
            if(address_deliverability_code IN ('C', 'H'), 'deliverability', NULL),
            if(state_abbrev IN ('AE', 'AP', 'AS', 'VI', 'PR', 'GU', 'HI'), 'excluded_state', NULL),
            if(country <> 'USA', 'foreign', NULL),
            if(city IN ('APO', 'FPO', 'DPO'), 'military', NULL),
            if(regexp_matches(lower(address), '12 head office way|9 depot rd'),
                'company_address', NULL),
            if(list_count([first_name, last_name, address, city, state_abbrev, zip5]) < 6
                OR list_bool_or([regexp_full_match(part, ' *[.]? *')
                    FOR part IN [first_name, last_name, address, city]]),
                'missing_field', NULL)
        ]) AS rule_name
        FROM records
    ) WHERE rule_name IS NOT NULL
),
purchases AS (
    SELECT *, regexp_matches(lower(email_address), '@(corp|depot)[.]example') AS internal
    FROM order_headers WHERE enterprise_id IS NOT NULL
),
residents AS (
    SELECT address, enterprise_id, min(loaded_at) AS arrived
    FROM records WHERE address IS NOT NULL GROUP BY ALL
),
crowds AS (
    SELECT address, count(*) AS customer_count, min(arrived, 4)[4] AS crowded_since
    FROM residents GROUP BY address HAVING count(*) > 3
),
blocks AS (
    SELECT enterprise_id, 1 AS rule, loaded_at AS since FROM broken
    UNION ALL SELECT enterprise_id, 2, loaded_at FROM purchases WHERE internal
    UNION ALL SELECT enterprise_id, 3, greatest(arrived, crowded_since)
        FROM residents JOIN crowds USING (address)
    UNION ALL SELECT enterprise_id, 4, loaded_at FROM records WHERE deceased_flag = 'Y'
)"""

SUPPRESSION_LIST = f"WITH {SUPPRESSION_CTES} SELECT DISTINCT enterprise_id FROM blocks"

INVALID_ADDRESS_CUSTOMERS = f"""
WITH {SUPPRESSION_CTES}
SELECT enterprise_id, rule_name, count(*) AS n_records FROM broken GROUP BY ALL
"""

INTERNAL_EMPLOYEES = f"""
WITH {SUPPRESSION_CTES}
SELECT enterprise_id, count(*) FILTER (internal) AS n_internal_orders, count(*) AS n_orders
FROM purchases GROUP BY enterprise_id HAVING bool_or(internal)
"""

HIGH_DENSITY_ADDRESSES = f"""
WITH {SUPPRESSION_CTES}
SELECT address, enterprise_id, customer_count FROM residents JOIN crowds USING (address)
"""

DECEASED_CUSTOMERS = f"""
WITH {SUPPRESSION_CTES}
SELECT enterprise_id, count(*) AS n_flagged_records, n_records, min(since) AS first_reported_at
FROM blocks
JOIN (SELECT enterprise_id, count(*) AS n_records FROM records GROUP BY ALL) USING (enterprise_id)
WHERE rule = 4 GROUP BY ALL
"""

SUPPRESSION_REASON_OVERLAP = f"""
WITH {SUPPRESSION_CTES},
flags AS (
    SELECT count(*) FILTER (rule = 1) > 0 AS invalid_address,
        count(*) FILTER (rule = 2) > 0 AS employee,
        count(*) FILTER (rule = 3) > 0 AS high_density,
        count(*) FILTER (rule = 4) > 0 AS deceased
    FROM (SELECT enterprise_id FROM records UNION SELECT enterprise_id FROM purchases)
    LEFT JOIN blocks USING (enterprise_id) GROUP BY enterprise_id
)
SELECT *, count(*) AS n_customers, count(*) / (SELECT count(*) FROM flags) AS customer_share
FROM flags GROUP BY invalid_address, employee, high_density, deceased
"""

SUPPRESSION_REFRESH = f"""
WITH {SUPPRESSION_CTES}
SELECT enterprise_id,
    ['invalid_address', 'employee', 'high_density', 'deceased'][min(rule)] AS reason
FROM blocks GROUP BY enterprise_id HAVING min(since) >= TIMESTAMP '2026-01-01'
"""

LINKED_CUSTOMER_GROUPS = """
WITH RECURSIVE uses AS (
    SELECT * FROM (
        SELECT enterprise_id, 'address' AS kind, address AS value FROM contact_records
        UNION SELECT enterprise_id, 'email', upper(email_address) FROM order_headers
    ) WHERE enterprise_id IS NOT NULL
),
linking AS (
    SELECT * FROM uses WHERE value <> '' QUALIFY count(*) OVER (PARTITION BY kind, value) <= 3
),
links AS (
    SELECT DISTINCT a.enterprise_id AS here, b.enterprise_id AS there
    FROM linking a JOIN linking b USING (kind, value)
),
reachable(enterprise_id, other) AS (
    SELECT enterprise_id, enterprise_id FROM uses
    UNION SELECT enterprise_id, there FROM reachable JOIN links ON other = here
)
SELECT enterprise_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY ALL
"""
