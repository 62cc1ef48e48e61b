SELECT days.*, coalesce(ux_tickets_count, 0) AS ux_tickets_count, 1 AS is_active_day
FROM ${funnel_days} AS days
LEFT JOIN ${daily_ux_tickets} USING (date, client_id)
