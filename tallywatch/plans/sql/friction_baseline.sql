SELECT client_id,
       avg(total_friction) AS mean_friction,
       stddev_pop(total_friction) AS std_friction,
       avg(avg_success_rate) AS mean_success_rate,
       stddev_pop(avg_success_rate) AS std_success_rate,
       avg(avg_duration) AS mean_duration,
       stddev_pop(avg_duration) AS std_duration,
       count(*) AS days_count
FROM ${client_daily_friction}
WHERE date BETWEEN DATE '2026-03-02' AND DATE '2026-03-31'
GROUP BY client_id
HAVING count(*) >= 5
