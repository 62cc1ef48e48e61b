WITH variants AS (
    SELECT *, unnest([2.0, 2.5, 3.0, 4.0]) AS threshold
    FROM (SELECT metric_name, side, unnest([30, 90]) AS window_days FROM ${standard_rules})
), scored AS (
    SELECT *, abs(deviation_sigma) >= threshold AND deviation_sigma * side >= 0 AS fires
    FROM variants LEFT JOIN ${daily_scores} USING (metric_name, window_days)
)
SELECT metric_name,
       window_days,
       threshold,
       count(deviation_sigma) AS scored_days,
       count(*) FILTER (fires) AS alert_count,
       count(DISTINCT entity_id) FILTER (fires) AS entity_count
FROM scored
GROUP BY ALL
