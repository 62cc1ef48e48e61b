SELECT ticket_id,
       ticket.client_id,
       created_at,
       count(ux_event_id) OVER candidates AS events_24h,
       ux_event_id,
       event_time,
       funnel_id
FROM (SELECT DISTINCT ticket_id, client_id, created_at FROM support_tickets WHERE is_ux_related = 1) AS ticket
LEFT JOIN (SELECT * REPLACE (coalesce(funnel_id, '00000000-0000-0000-0000-000000000000') AS funnel_id) FROM ux_events)
    AS sign ON sign.client_id = ticket.client_id AND event_time BETWEEN created_at - INTERVAL 24 HOUR AND created_at
WINDOW candidates AS (PARTITION BY ticket_id, ticket.client_id, created_at)
QUALIFY row_number() OVER (candidates ORDER BY event_time DESC, ux_event_id DESC, funnel_id DESC) = 1
