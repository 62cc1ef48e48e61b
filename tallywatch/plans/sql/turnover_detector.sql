SELECT * FROM ${anomaly_alerts} WHERE anomaly_type = 'turnover_anomaly'
