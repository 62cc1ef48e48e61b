SELECT client_id,
       avg(total_sessions) AS mean_sessions,
       stddev_pop(total_sessions) AS std_sessions,
       avg(unique_services) AS mean_services,
       stddev_pop(unique_services) AS std_services,
       count(*) AS days_count
FROM ${client_daily_usage}
WHERE date BETWEEN DATE '2026-03-02' AND DATE '2026-03-31'
GROUP BY client_id
HAVING count(*) >= 5
