WITH deliveries AS (
    SELECT 'bank_transactions' AS source_table, loaded_at, operation_time AS happened_at,
           amount IS NULL OR direction IS NULL OR status IS NULL AS incomplete,
           row_number() OVER (
               PARTITION BY transaction_id, operation_time, business_id, amount, direction, status,
                            counterparty_id, is_cash_withdrawal, balance_after
               ORDER BY loaded_at
           ) AS delivery
    FROM bank_transactions
    UNION ALL
    SELECT 'service_events' AS source_table, loaded_at, event_time AS happened_at,
           event_type IS NULL AS incomplete,
           row_number() OVER (
               PARTITION BY event_id, event_time, client_id, service_id, event_type, amount
               ORDER BY loaded_at
           ) AS delivery
    FROM service_events
    UNION ALL
    SELECT 'ux_events' AS source_table, loaded_at, event_time AS happened_at,
           event_type IS NULL AS incomplete,
           row_number() OVER (
               PARTITION BY ux_event_id, event_time, client_id, funnel_id, event_type
               ORDER BY loaded_at
           ) AS delivery
    FROM ux_events
    UNION ALL
    SELECT 'ux_sessions' AS source_table, loaded_at, start_time AS happened_at,
           is_completed IS NULL OR duration_sec IS NULL AS incomplete,
           row_number() OVER (
               PARTITION BY session_id, start_time, client_id, funnel_id, is_completed, duration_sec
               ORDER BY loaded_at
           ) AS delivery
    FROM ux_sessions
    UNION ALL
    SELECT 'support_tickets' AS source_table, loaded_at, created_at AS happened_at,
           is_ux_related IS NULL AS incomplete,
           row_number() OVER (
               PARTITION BY ticket_id, created_at, client_id, is_ux_related
               ORDER BY loaded_at
           ) AS delivery
    FROM support_tickets
)
SELECT source_table,
       loaded_at::DATE AS load_date,
       count(*) AS row_count,
       count(*) FILTER (loaded_at::DATE - happened_at::DATE > 2) AS late_rows,
       count(*) FILTER (happened_at > loaded_at) AS future_rows,
       count(*) FILTER (delivery > 1) AS repeated_rows,
       count(*) FILTER (incomplete) AS incomplete_rows
FROM deliveries
GROUP BY ALL
