SELECT date, entity_type, entity_id, metric_name,
       metric_value, baseline_mean, baseline_std, deviation_sigma, severity
FROM ${standard_breaches}
