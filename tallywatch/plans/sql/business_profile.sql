SELECT business_id,
       avg(amount) AS avg_amount,
       count(*) FILTER (direction = 'приток') AS inflow_count,
       count(*) FILTER (direction = 'отток') AS outflow_count,
       sum(inflow)::DECIMAL(18, 2) AS inflow_sum,
       sum(outflow)::DECIMAL(18, 2) AS outflow_sum,
       count(DISTINCT counterparty_id) AS unique_counterparties,
       sum(cash)::DECIMAL(18, 2) AS cash_withdrawal_sum,
       avg(balance_after) AS balance_avg
FROM ${successful_transactions}
GROUP BY business_id
