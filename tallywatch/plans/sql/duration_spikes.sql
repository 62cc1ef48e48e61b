SELECT * FROM ${anomaly_alerts} WHERE metric_name = 'avg_task_duration_sec'
