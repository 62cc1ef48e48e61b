SELECT * FROM ${anomaly_alerts} WHERE anomaly_type = 'ux_friction_spike'
