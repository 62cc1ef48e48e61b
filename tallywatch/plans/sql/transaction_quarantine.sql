SELECT transaction_id, operation_time, business_id, amount, direction, status, loaded_at,
       CASE WHEN operation_time > loaded_at THEN 'future_time'
            WHEN operation_time::DATE < DATE '2000-01-01' THEN 'unset_time'
            WHEN status IS NULL THEN 'missing_status'
            WHEN status <> 'успех' THEN NULL
            WHEN direction IS NULL OR direction NOT IN ('приток', 'отток') THEN 'unknown_direction'
            WHEN amount IS NULL OR amount <= 0 THEN 'bad_amount'
            WHEN balance_after IS NULL THEN 'missing_balance' END AS reason
FROM bank_transactions
WHERE reason IS NOT NULL
