WITH used (source_table, id_column, id_value, loaded_at) AS (
    SELECT 'bank_transactions', 'business_id', business_id, loaded_at FROM bank_transactions
    UNION ALL SELECT 'service_events', 'client_id', client_id, loaded_at FROM service_events
    UNION ALL SELECT 'service_events', 'service_id', service_id, loaded_at FROM service_events
    UNION ALL SELECT 'ux_events', 'client_id', client_id, loaded_at FROM ux_events
    UNION ALL SELECT 'ux_events', 'funnel_id', funnel_id, loaded_at FROM ux_events
    UNION ALL SELECT 'ux_sessions', 'client_id', client_id, loaded_at FROM ux_sessions
    UNION ALL SELECT 'ux_sessions', 'funnel_id', funnel_id, loaded_at FROM ux_sessions
    UNION ALL SELECT 'support_tickets', 'client_id', client_id, loaded_at FROM support_tickets
), listed (id_column, id_value) AS (
    SELECT 'business_id', business_id FROM business_clients
    UNION ALL SELECT 'client_id', client_id FROM retail_clients
    UNION ALL SELECT 'service_id', service_id FROM ecosystem_services
    UNION ALL SELECT 'funnel_id', funnel_id FROM funnel_definitions
    UNION ALL SELECT 'funnel_id', '00000000-0000-0000-0000-000000000000'
)
SELECT source_table, id_column, id_value,
       count(*) AS row_count, min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM used ANTI JOIN listed USING (id_column, id_value)
WHERE id_value IS NOT NULL
GROUP BY ALL
