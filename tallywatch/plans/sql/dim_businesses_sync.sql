SELECT *
FROM (${archived_businesses} UNION ALL ${dim_businesses})
QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY synced_at DESC) = 1
