SELECT * RENAME (entity_id AS client_id)
FROM ${period_baselines}
WHERE metric IN ('friction_event_count', 'funnel_success_rate', 'avg_task_duration_sec')
