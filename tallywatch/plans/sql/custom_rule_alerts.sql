SELECT date, entity_id, metric_name, metric_value, baseline_mean, baseline_std, deviation_sigma, severity
FROM ${daily_scores}
WHERE metric_name = 'outflow_sum' AND window_days = 30 AND abs(deviation_sigma) >= 2.5
   OR metric_name = 'cash_withdrawal_sum' AND window_days = 90 AND deviation_sigma >= 3
   OR metric_name = 'cancel_count' AND window_days = 30 AND deviation_sigma >= 2
   OR metric_name = 'tx_sum' AND window_days = 90 AND abs(deviation_sigma) >= 3
