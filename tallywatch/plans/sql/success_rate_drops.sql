SELECT * FROM ${anomaly_alerts} WHERE metric_name = 'funnel_success_rate'
