SELECT *
FROM (${archived_clients} UNION ALL ${dim_clients})
QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY synced_at DESC) = 1
