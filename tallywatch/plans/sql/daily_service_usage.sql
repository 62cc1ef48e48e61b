SELECT date,
       client_id,
       service_id,
       count(*) FILTER (event_type = 'session_start') AS session_count,
       count(*) AS event_count,
       sum(spent)::DOUBLE AS tx_sum,
       count(*) FILTER (event_type = 'purchase') AS tx_count,
       count(*) FILTER (event_type = 'cancel') AS cancel_count
FROM ${dated_service_events}
GROUP BY date, client_id, service_id
