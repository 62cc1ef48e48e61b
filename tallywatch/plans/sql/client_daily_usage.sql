SELECT date,
       client_id,
       count(*) FILTER (event_type = 'session_start') AS total_sessions,
       count(DISTINCT service_id) AS unique_services
FROM ${dated_service_events}
GROUP BY ALL
