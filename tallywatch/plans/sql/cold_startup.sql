WITH filled AS (
    SELECT list(DATE '2026-03-03' + back::INTEGER) AS dates FROM range(30) AS days (back)
)
SELECT 'daily_turnover' AS table_name, count(*) AS row_count
FROM (
    SELECT unnest((FROM filled)), business_id FROM ${business_profile}
    UNION SELECT date, business_id FROM ${daily_turnover} WHERE date >= '2026-03-31'
)
UNION ALL
SELECT 'daily_service_usage', count(*)
FROM (
    SELECT unnest((FROM filled)), client_id, service_id FROM ${usage_profile}
    UNION SELECT date, client_id, service_id FROM ${daily_service_usage} WHERE date >= '2026-03-31'
)
UNION ALL
SELECT 'daily_friction_stats', count(*)
FROM (
    SELECT unnest((FROM filled)), client_id, '00000000-0000-0000-0000-000000000000' FROM ${ux_profile}
    UNION SELECT date, client_id, funnel_id FROM ${daily_friction_stats} WHERE date >= '2026-03-31'
)
UNION ALL SELECT 'monthly_turnover', count(*) FROM ${monthly_turnover} WHERE month >= '2026-03-01'
UNION ALL SELECT 'monthly_service_usage', count(*) FROM ${monthly_service_usage} WHERE month >= '2026-03-01'
UNION ALL SELECT 'dim_businesses', count(*) FROM business_clients
UNION ALL SELECT 'dim_clients', count(*) FROM retail_clients
UNION ALL SELECT 'dim_services', count(*) FROM ecosystem_services
UNION ALL SELECT 'dim_funnels', count(*) FROM funnel_definitions
UNION ALL SELECT unnest(['business_baseline', 'client_service_baseline', 'client_friction_baseline']), 0
