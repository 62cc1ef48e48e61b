-- Successful transactions, with their day, month and amounts by kind.
SELECT *,
       operation_time::DATE AS date,
       date_trunc('month', operation_time)::DATE AS month,
       coalesce(CASE WHEN direction = 'приток' THEN amount END, 0) AS inflow,
       coalesce(CASE WHEN direction = 'отток' THEN amount END, 0) AS outflow,
       coalesce(CASE WHEN is_cash_withdrawal = 1 THEN amount END, 0) AS cash
FROM bank_transactions
WHERE status = 'успех'
