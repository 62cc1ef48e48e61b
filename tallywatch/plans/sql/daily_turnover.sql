-- Means are cut to tenths of a cent in whole numbers and then rounded, which is exact.
SELECT date,
       business_id,
       sum(inflow)::DECIMAL(18, 2) AS inflow_sum,
       sum(outflow)::DECIMAL(18, 2) AS outflow_sum,
       count(*) FILTER (direction = 'приток') AS inflow_count,
       count(*) FILTER (direction = 'отток') AS outflow_count,
       count(*) AS tx_count,
       coalesce(round((sum(amount) * 1000)::HUGEINT // count(amount) * 0.001, 2), 0)::DECIMAL(18, 2)
           AS avg_tx_amount,
       count(DISTINCT counterparty_id) AS unique_counterparties,
       1 AS active_day,
       sum(cash)::DECIMAL(18, 2) AS cash_withdrawal_sum,
       coalesce(round((sum(balance_after) * 1000)::HUGEINT // count(balance_after) * 0.001, 2), 0)
           ::DECIMAL(18, 2) AS balance_avg,
       coalesce(min(balance_after), 0) AS balance_min,
       coalesce(stddev_pop(balance_after), 0)::DECIMAL(18, 2) AS balance_volatility
FROM ${successful_transactions}
GROUP BY date, business_id
