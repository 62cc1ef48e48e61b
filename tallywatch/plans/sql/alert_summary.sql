SELECT CASE grouping(severity) WHEN 1 THEN 'anomaly_type' ELSE 'severity' END AS breakdown,
       coalesce(anomaly_type, severity) AS label,
       count(*) AS alert_count
FROM ${anomaly_alerts}
GROUP BY GROUPING SETS ((anomaly_type), (severity))
