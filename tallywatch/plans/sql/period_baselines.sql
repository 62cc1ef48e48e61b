-- The 30- and 90-day norms of every metric.
SELECT entity_id,
       baseline_period,
       metric_name AS metric,
       avg(metric_value) AS mean_value,
       CASE WHEN stddev_pop(metric_value) < 1e-9 THEN 0 ELSE stddev_pop(metric_value) END AS std_deviation,
       quantile_cont(metric_value, 0.25) AS p25,
       quantile_cont(metric_value, 0.75) AS p75,
       TIMESTAMPTZ '2026-04-02 12:00:00+00' AS calculated_at
FROM ${daily_metrics}
JOIN (VALUES ('30d', DATE '2026-03-02'), ('90d', DATE '2026-01-01')) AS periods (baseline_period, first_date)
  ON date BETWEEN first_date AND DATE '2026-03-31'
GROUP BY entity_id, baseline_period, metric_name
HAVING count(*) >= 5
