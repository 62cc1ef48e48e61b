SELECT * FROM ${anomaly_alerts} WHERE metric_name = 'unique_services_used'
