WITH metrics AS ${turnover_metrics},
baselines AS (
    SELECT day.date,
           entity_id AS business_id,
           metric_name,
           count(*) AS days_count,
           day.metric_value,
           avg(past.metric_value) AS baseline_mean,
           stddev_pop(past.metric_value) AS baseline_std
    FROM metrics AS day
    JOIN metrics AS past USING (entity_id, metric_name)
    WHERE day.date - past.date BETWEEN 1 AND 90 AND dayofweek(day.date) = dayofweek(past.date)
      AND day.date <= DATE '2026-04-01' AND metric_name IN ('inflow_sum', 'tx_count')
    GROUP BY ALL
)
SELECT *,
       CASE WHEN baseline_std >= 1e-9 THEN round((metric_value - baseline_mean) / baseline_std, 9) END
           AS deviation_sigma,
       CASE WHEN abs(deviation_sigma) >= 4 THEN 'critical'
            WHEN abs(deviation_sigma) >= 3 THEN 'high'
            WHEN abs(deviation_sigma) >= 2.5 THEN 'medium'
            WHEN abs(deviation_sigma) >= 0 THEN 'low' END AS severity
FROM baselines
WHERE days_count >= 5 AND abs(deviation_sigma) >= 2
