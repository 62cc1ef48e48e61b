-- side is 1 for spikes, -1 for drops and 0 for both.
SELECT *
FROM (VALUES
    ('inflow_sum', 'turnover_anomaly', 0),
    ('tx_count', 'turnover_anomaly', 0),
    ('session_count', 'service_usage_drop', -1),
    ('unique_services_used', 'service_usage_drop', -1),
    ('friction_event_count', 'ux_friction_spike', 1),
    ('funnel_success_rate', 'ux_friction_spike', -1),
    ('avg_task_duration_sec', 'ux_friction_spike', 1)
) AS rules (metric_name, anomaly_type, side)
