SELECT * FROM ${anomaly_alerts} WHERE anomaly_type = 'service_usage_drop'
