SELECT * FROM ${anomaly_alerts} WHERE metric_name = 'inflow_sum'
