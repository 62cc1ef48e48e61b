-- One row per business, day and metric.
SELECT date, 'business' AS entity_type, business_id AS entity_id, metric_name, metric_value
FROM (
    SELECT date, business_id, sum(inflow)::DOUBLE AS inflow_sum, sum(outflow)::DOUBLE AS outflow_sum,
           count(*)::DOUBLE AS tx_count, sum(cash)::DOUBLE AS cash_withdrawal_sum
    FROM ${successful_transactions}
    GROUP BY ALL
) UNPIVOT (metric_value FOR metric_name IN (inflow_sum, outflow_sum, tx_count, cash_withdrawal_sum))
