WITH profiles (profile, most, entity_id, service_id) AS (
    SELECT 'business', 200, business_id, '' FROM ${successful_transactions}
    UNION SELECT 'usage', 1000, client_id, service_id FROM service_events
    UNION SELECT 'ux', 500, client_id, '' FROM ux_events
    UNION SELECT 'session', 500, client_id, '' FROM ux_sessions
)
SELECT profile,
       (row_number() OVER (PARTITION BY profile ORDER BY entity_id, service_id))::INTEGER AS position,
       entity_id,
       service_id
FROM profiles
QUALIFY position <= most
