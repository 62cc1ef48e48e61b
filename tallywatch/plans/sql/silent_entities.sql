WITH activity AS (
    SELECT 'business' AS entity_type, business_id AS entity_id, date, count(*) AS amount
    FROM ${successful_transactions}
    GROUP BY ALL
    UNION ALL
    SELECT 'client', client_id, event_time::DATE, count(*) FROM service_events GROUP BY ALL
), calendar AS (
    SELECT *, DATE '2026-03-02' + unnest(range(30))::INTEGER AS date
    FROM (
        SELECT entity_type, entity_id FROM activity
        EXCEPT
        SELECT entity_type, entity_id FROM activity WHERE date = DATE '2026-04-01'
    )
)
SELECT entity_type,
       entity_id,
       count(amount) AS active_days,
       max(date) FILTER (amount > 0) AS last_active_date,
       avg(coalesce(amount, 0)) AS baseline_mean,
       stddev_pop(coalesce(amount, 0)) AS baseline_std,
       CASE WHEN baseline_std >= 1e-9 THEN round(-baseline_mean / baseline_std, 9) END AS deviation_sigma,
       coalesce(deviation_sigma <= -2, true) AS is_unusual
FROM calendar LEFT JOIN activity USING (entity_type, entity_id, date)
GROUP BY entity_type, entity_id
HAVING active_days >= 5
