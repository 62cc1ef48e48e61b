WITH events AS (
    SELECT * FROM ${dated_service_events} WHERE date BETWEEN DATE '2026-03-03' AND DATE '2026-04-01'
)
SELECT client_id,
       full_name,
       (SELECT count(DISTINCT date) FROM events WHERE client_id = client.client_id) AS active_days,
       (SELECT count(DISTINCT service_id) FROM events WHERE client_id = client.client_id) AS services_used,
       (SELECT coalesce(sum(spent), 0) FROM events WHERE client_id = client.client_id)::DECIMAL(18, 2) AS tx_sum,
       (SELECT service_id FROM events WHERE client_id = client.client_id
        GROUP BY service_id ORDER BY count(*) DESC, service_id LIMIT 1) AS top_service_id,
       (SELECT count(*) FROM ux_events WHERE client_id = client.client_id
        AND event_time::DATE BETWEEN DATE '2026-03-03' AND DATE '2026-04-01') AS friction_event_count,
       (SELECT count(*) FROM ux_sessions WHERE client_id = client.client_id
        AND start_time::DATE BETWEEN DATE '2026-03-03' AND DATE '2026-04-01') AS task_sessions,
       (SELECT count(*) FROM ux_sessions WHERE client_id = client.client_id AND is_completed = 1
        AND start_time::DATE BETWEEN DATE '2026-03-03' AND DATE '2026-04-01') AS completed_sessions,
       (SELECT count(*) FROM support_tickets WHERE client_id = client.client_id AND is_ux_related = 1
        AND created_at::DATE BETWEEN DATE '2026-03-03' AND DATE '2026-04-01') AS ux_tickets_count
FROM retail_clients AS client
