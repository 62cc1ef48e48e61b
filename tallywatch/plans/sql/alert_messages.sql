SELECT entity_id, metric_name, details FROM ${anomaly_alerts}
