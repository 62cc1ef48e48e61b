-- One row per client, day and usage metric.
SELECT date, 'client' AS entity_type, client_id AS entity_id, metric_name, metric_value
FROM (
    SELECT date,
           client_id,
           (count(*) FILTER (event_type = 'session_start'))::DOUBLE AS session_count,
           count(DISTINCT service_id)::DOUBLE AS unique_services_used,
           sum(spent)::DOUBLE AS tx_sum,
           (count(*) FILTER (event_type = 'cancel'))::DOUBLE AS cancel_count
    FROM ${dated_service_events}
    GROUP BY ALL
) UNPIVOT (metric_value FOR metric_name IN (session_count, unique_services_used, tx_sum, cancel_count))
