SELECT * FROM ${anomaly_alerts} WHERE metric_name = 'tx_count'
