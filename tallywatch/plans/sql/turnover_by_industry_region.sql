WITH placed AS (
    SELECT paid.*, coalesce(industry, '') AS trade, coalesce(region, '') AS place
    FROM ${successful_transactions} AS paid
    LEFT JOIN business_clients USING (business_id)
)
SELECT month,
       CASE grouping(trade, place) WHEN 0 THEN 'region' WHEN 1 THEN 'industry' ELSE 'total' END AS grain,
       coalesce(trade, '*') AS industry,
       coalesce(place, '*') AS region,
       count(DISTINCT business_id) AS business_count,
       count(*) AS tx_count,
       sum(inflow)::DECIMAL(18, 2) AS inflow_sum,
       sum(outflow)::DECIMAL(18, 2) AS outflow_sum,
       sum(cash)::DECIMAL(18, 2) AS cash_withdrawal_sum
FROM placed
GROUP BY month, ROLLUP (trade, place)
