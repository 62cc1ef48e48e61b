SELECT * FROM ${anomaly_alerts} WHERE metric_name = 'friction_event_count'
