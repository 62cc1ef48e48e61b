SELECT month,
       coalesce(current_tariff, '') AS tariff,
       count(DISTINCT paid.business_id) AS business_count,
       count(*) AS tx_count,
       sum(inflow)::DECIMAL(18, 2) AS inflow_sum,
       sum(outflow)::DECIMAL(18, 2) AS outflow_sum
FROM ${successful_transactions} AS paid
ASOF LEFT JOIN business_snapshots AS seen ON seen.business_id = paid.business_id AND operation_time >= snapshot_at
GROUP BY ALL
