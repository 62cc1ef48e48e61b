SELECT month,
       client_id,
       service_id,
       count(DISTINCT date) AS active_days,
       count(*) FILTER (event_type = 'session_start') AS session_count,
       sum(spent)::DOUBLE AS tx_sum,
       1::BIGINT AS unique_services_used
FROM ${dated_service_events}
GROUP BY month, client_id, service_id
