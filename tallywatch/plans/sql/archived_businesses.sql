-- Every archived read of a business, as a dimension row.
SELECT business_id,
       company_name,
       coalesce(inn, '') AS inn,
       coalesce(industry, '') AS industry,
       coalesce(segment, '') AS segment,
       coalesce(region, '') AS region,
       coalesce(tax_regime, '') AS tax_regime,
       coalesce(current_tariff, '') AS current_tariff,
       coalesce(is_active, false)::INTEGER AS is_active,
       snapshot_at AS synced_at
FROM business_snapshots
