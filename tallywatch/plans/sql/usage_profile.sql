SELECT client_id,
       service_id,
       count(*) FILTER (event_type = 'session_start') AS session_count,
       count(*) AS event_count,
       count(*) FILTER (event_type = 'purchase') AS tx_count,
       count(*) FILTER (event_type = 'cancel') AS cancel_count
FROM service_events
GROUP BY ALL
