SELECT business_id,
       avg(inflow_sum) AS mean_inflow,
       stddev_pop(inflow_sum) AS std_inflow,
       avg(tx_count) AS mean_tx,
       stddev_pop(tx_count) AS std_tx,
       count(*) AS days_count
FROM ${daily_turnover}
WHERE date BETWEEN DATE '2026-03-02' AND DATE '2026-03-31'
GROUP BY business_id
HAVING count(*) >= 5
