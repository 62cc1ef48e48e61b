SELECT client_id,
       full_name,
       coalesce(segment, '') AS segment,
       coalesce(region, '') AS region,
       coalesce(primary_product, '') AS primary_product,
       coalesce(subscription_plan, '') AS subscription_plan,
       coalesce(is_active, false)::INTEGER AS is_active,
       TIMESTAMPTZ '2026-04-02 12:00:00+00' AS synced_at
FROM retail_clients
