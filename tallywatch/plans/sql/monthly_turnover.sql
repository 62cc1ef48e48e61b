SELECT month,
       business_id,
       sum(inflow)::DECIMAL(18, 2) AS inflow_sum,
       sum(outflow)::DECIMAL(18, 2) AS outflow_sum,
       count(*) AS tx_count,
       coalesce(round((sum(balance_after) * 1000)::HUGEINT // count(balance_after) * 0.001, 2), 0)
           ::DECIMAL(18, 2) AS avg_balance,
       count(DISTINCT counterparty_id) AS unique_counterparties
FROM ${successful_transactions}
GROUP BY month, business_id
