WITH alerts AS (
    SELECT *, date - 1 IS DISTINCT FROM lag(date) OVER (PARTITION BY entity_id, metric_name ORDER BY date) AS begins
    FROM ${rolling_anomalies}
), numbered AS (
    SELECT *, sum(begins::INTEGER) OVER (PARTITION BY entity_id, metric_name ORDER BY date) AS episode
    FROM alerts
)
SELECT entity_type,
       entity_id,
       metric_name,
       min(date) AS start_date,
       max(date) AS end_date,
       count(*) AS alert_days,
       max(abs(deviation_sigma)) AS peak_sigma,
       arg_max(severity, abs(deviation_sigma)) AS severity,
       max(date) = DATE '2026-04-01' AS is_open
FROM numbered
GROUP BY entity_type, entity_id, metric_name, episode
