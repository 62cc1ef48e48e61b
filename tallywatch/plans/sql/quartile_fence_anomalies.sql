SELECT business_id,
       metric_name,
       metric_value,
       p25,
       p75,
       CASE WHEN metric_value - (p75 + 1.5 * (p75 - p25)) > 1e-5 THEN 'high'
            WHEN (p25 - 1.5 * (p75 - p25)) - metric_value > 1e-5 THEN 'low' END AS side
FROM ${turnover_metrics}
JOIN ${business_baseline} ON business_id = entity_id AND metric = metric_name
WHERE date = DATE '2026-04-01' AND baseline_period = '90d' AND p75 - p25 > 1e-5 AND side IS NOT NULL
