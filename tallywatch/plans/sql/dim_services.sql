SELECT service_id,
       service_name,
       coalesce(service_type, '') AS service_type,
       coalesce(is_active, false)::INTEGER AS is_active,
       TIMESTAMPTZ '2026-04-02 12:00:00+00' AS synced_at
FROM ecosystem_services
