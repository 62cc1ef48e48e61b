WITH metrics AS (
    SELECT *
    FROM (
        SELECT date,
               funnel_id,
               sum(friction_event_count) / sum(session_count) AS friction_per_session,
               sum(completed_session_count) / sum(session_count) AS success_rate,
               sum(session_count)::BIGINT AS sessions
        FROM ${funnel_days}
        GROUP BY date, funnel_id
        HAVING sessions > 0
    ) UNPIVOT (metric_value FOR metric_name IN (friction_per_session, success_rate))
), baselines AS (
    SELECT day.date,
           funnel_id,
           metric_name,
           day.sessions AS session_count,
           day.metric_value,
           avg(past.metric_value) AS baseline_mean,
           stddev_pop(past.metric_value) AS baseline_std
    FROM metrics AS day
    JOIN metrics AS past USING (funnel_id, metric_name)
    WHERE day.date - past.date BETWEEN 1 AND 30 AND day.date <= DATE '2026-04-01'
    GROUP BY ALL
    HAVING count(*) >= 5
)
SELECT *,
       CASE WHEN baseline_std >= 1e-9 THEN round((metric_value - baseline_mean) / baseline_std, 9) END
           AS deviation_sigma,
       CASE WHEN abs(deviation_sigma) >= 4 THEN 'critical'
            WHEN abs(deviation_sigma) >= 3 THEN 'high'
            WHEN abs(deviation_sigma) >= 2.5 THEN 'medium'
            WHEN abs(deviation_sigma) >= 0 THEN 'low' END AS severity
FROM baselines
WHERE CASE metric_name WHEN 'success_rate' THEN deviation_sigma <= -2 ELSE deviation_sigma >= 2 END
