SELECT mart.*, full_name, service_name
FROM ${monthly_service_usage} AS mart
LEFT JOIN retail_clients USING (client_id)
LEFT JOIN ecosystem_services USING (service_id)
