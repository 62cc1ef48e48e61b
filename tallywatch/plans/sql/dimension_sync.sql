SELECT dimension, entity_id, name, inn, industry, segment, region, tax_regime, current_tariff,
       primary_product, subscription_plan, service_type, service_id, target_event,
       benchmark_duration_sec, is_active, synced_at
FROM (
    SELECT 'dim_businesses' AS dimension, * FROM ${dim_businesses} AS listed (entity_id, name)
    UNION ALL BY NAME
    SELECT 'dim_clients' AS dimension, * FROM ${dim_clients} AS listed (entity_id, name)
    UNION ALL BY NAME
    SELECT 'dim_services' AS dimension, * FROM ${dim_services} AS listed (entity_id, name)
    UNION ALL BY NAME
    SELECT 'dim_funnels' AS dimension, * FROM ${dim_funnels} AS listed (entity_id, name)
)
