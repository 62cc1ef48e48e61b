SELECT created_at::DATE AS date, client_id, count(*) AS ux_tickets_count
FROM support_tickets
WHERE is_ux_related = 1
GROUP BY ALL
