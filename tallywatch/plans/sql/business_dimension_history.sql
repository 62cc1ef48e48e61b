WITH reads AS (
    SELECT synced_at,
           row_number() OVER (ORDER BY synced_at) AS read_number,
           lead(synced_at) OVER (ORDER BY synced_at) AS next_read
    FROM (SELECT DISTINCT snapshot_at AS synced_at FROM business_snapshots)
), listed AS (
    SELECT *,
           read_number - row_number() OVER (
               PARTITION BY business_id, company_name, inn, industry, segment, region, tax_regime,
                            current_tariff, is_active
               ORDER BY read_number
           ) AS run
    FROM (SELECT DISTINCT * FROM ${archived_businesses}) JOIN reads USING (synced_at)
), runs AS (
    SELECT business_id, run, min(synced_at) AS valid_from, max(read_number) AS read_number,
           company_name, inn, industry, segment, region, tax_regime, current_tariff, is_active
    FROM listed
    GROUP BY ALL
)
SELECT business_id,
       (row_number() OVER (PARTITION BY business_id ORDER BY valid_from))::INTEGER AS version,
       valid_from,
       next_read AS valid_to,
       company_name, inn, industry, segment, region, tax_regime, current_tariff, is_active
FROM runs JOIN reads USING (read_number)
