SELECT entity_type,
       entity_id,
       metric_name,
       anomaly_type,
       severity,
       coalesce(business.company_name, client.full_name) AS entity_name,
       coalesce(business.segment, client.segment) AS segment,
       coalesce(business.region, client.region) AS region,
       coalesce(business.is_active, client.is_active) AS is_active
FROM ${anomaly_alerts}
LEFT JOIN ${dim_businesses} AS business ON entity_type = 'business' AND entity_id = business_id
LEFT JOIN ${dim_clients} AS client ON entity_type = 'client' AND entity_id = client_id
