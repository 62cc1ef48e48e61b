WITH alerts AS ${standard_breaches},
drops AS (
    SELECT entity_id AS client_id, date AS drop_date, count(*) AS usage_alerts
    FROM alerts
    WHERE anomaly_type = 'service_usage_drop'
    GROUP BY ALL
), with_friction AS (
    SELECT drops.*, count(alerts.date) AS friction_alerts, max(alerts.date) AS last_friction_date
    FROM drops
    LEFT JOIN alerts ON anomaly_type = 'ux_friction_spike' AND entity_id = client_id
                    AND alerts.date BETWEEN drop_date - 7 AND drop_date
    GROUP BY ALL
)
SELECT with_friction.*, count(ticket_id) AS ux_tickets_count
FROM with_friction
LEFT JOIN support_tickets AS ticket ON ticket.client_id = with_friction.client_id AND is_ux_related = 1
                                   AND created_at::DATE BETWEEN drop_date - 7 AND drop_date
GROUP BY ALL
