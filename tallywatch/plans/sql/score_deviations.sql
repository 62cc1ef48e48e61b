SELECT entity_type, entity_id, metric_name, days_count,
       metric_value, baseline_mean, baseline_std, deviation_sigma, severity
FROM ${daily_scores} JOIN ${standard_rules} USING (metric_name)
WHERE window_days = 30 AND date = DATE '2026-04-01'
