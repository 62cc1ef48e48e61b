SELECT * FROM ${anomaly_alerts} WHERE metric_name = 'session_count'
