SELECT funnel_id,
       funnel_name,
       coalesce(service_id, '00000000-0000-0000-0000-000000000000') AS service_id,
       coalesce(target_event, '') AS target_event,
       coalesce(benchmark_duration_sec, 0)::BIGINT AS benchmark_duration_sec,
       coalesce(is_active, false)::INTEGER AS is_active,
       TIMESTAMPTZ '2026-04-02 12:00:00+00' AS synced_at
FROM funnel_definitions
