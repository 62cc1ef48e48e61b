SELECT * RENAME (entity_id AS business_id)
FROM ${period_baselines}
WHERE metric IN ('inflow_sum', 'outflow_sum', 'tx_count')
