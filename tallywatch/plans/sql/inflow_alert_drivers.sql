WITH payers AS (
    SELECT business_id,
           coalesce(counterparty_id, '00000000-0000-0000-0000-000000000000') AS counterparty_id,
           coalesce(sum(inflow) FILTER (date = DATE '2026-04-01'), 0) AS on_day,
           coalesce(sum(inflow) FILTER (date < DATE '2026-04-01'), 0) AS before
    FROM ${successful_transactions}
    WHERE direction = 'приток' AND date BETWEEN DATE '2026-03-02' AND DATE '2026-04-01'
    GROUP BY ALL
)
SELECT business_id,
       (row_number() OVER (
           PARTITION BY business_id ORDER BY abs(on_day * days_count - before) DESC, counterparty_id
       ))::INTEGER AS position,
       counterparty_id,
       on_day::DECIMAL(18, 2) AS day_inflow,
       before::DECIMAL(18, 2) AS baseline_inflow,
       on_day - before / days_count AS contribution
FROM payers
JOIN ${standard_breaches} ON entity_id = business_id AND metric_name = 'inflow_sum' AND date = DATE '2026-04-01'
WHERE sign(on_day * days_count - before) = sign(deviation_sigma)
QUALIFY position <= 3
