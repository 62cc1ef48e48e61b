SELECT month,
       service_id,
       coalesce(segment, '') AS segment,
       service_name,
       count(DISTINCT client_id) AS active_clients,
       count(DISTINCT (client_id, date)) AS client_days,
       count(*) FILTER (event_type = 'session_start') AS session_count,
       count(*) FILTER (event_type = 'purchase') AS tx_count,
       count(*) FILTER (event_type = 'cancel') AS cancel_count,
       sum(spent)::DECIMAL(18, 2) AS tx_sum
FROM ${dated_service_events}
LEFT JOIN retail_clients USING (client_id)
LEFT JOIN ecosystem_services USING (service_id)
GROUP BY ALL
