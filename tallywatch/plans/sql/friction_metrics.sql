-- One row per client, day and friction metric.
SELECT date, 'client' AS entity_type, client_id AS entity_id, metric_name, metric_value
FROM (
    SELECT date, client_id, total_friction::DOUBLE AS friction_event_count,
           avg_success_rate AS funnel_success_rate, avg_duration AS avg_task_duration_sec
    FROM ${client_daily_friction}
) UNPIVOT (metric_value FOR metric_name IN (friction_event_count, funnel_success_rate, avg_task_duration_sec))
