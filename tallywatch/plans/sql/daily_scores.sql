-- Every complete day of every metric, against the 30 and the 90 days before it.
WITH metrics AS ${daily_metrics},
baselines AS (
    SELECT day.*,
           window_days,
           count(*) AS days_count,
           avg(past.metric_value) AS baseline_mean,
           CASE WHEN max(past.metric_value) - min(past.metric_value) < 1e-9 THEN 0
                ELSE stddev_pop(past.metric_value) END AS baseline_std
    FROM metrics AS day
    JOIN metrics AS past USING (entity_id, metric_name)
    JOIN (VALUES (30), (90)) AS windows (window_days) ON day.date - past.date BETWEEN 1 AND window_days
    WHERE day.date <= DATE '2026-04-01'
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
WHERE days_count >= 5
