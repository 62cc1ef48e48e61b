WITH sessions AS (
    SELECT * REPLACE (coalesce(funnel_id, '00000000-0000-0000-0000-000000000000') AS funnel_id),
           date_trunc('month', start_time)::DATE AS month
    FROM ux_sessions
), friction AS (
    SELECT date_trunc('month', date)::DATE AS month, funnel_id, sum(friction_event_count)::BIGINT AS events
    FROM ${daily_ux_events}
    GROUP BY ALL
)
SELECT month,
       funnel_id,
       funnel_name,
       service_name,
       benchmark_duration_sec::BIGINT AS benchmark_duration_sec,
       count(*) AS session_count,
       count(*) FILTER (is_completed = 1) / count(*) AS success_rate,
       avg(duration_sec) AS avg_duration_sec,
       CASE WHEN benchmark_duration_sec > 0 THEN count(*) FILTER (duration_sec > benchmark_duration_sec) END
           AS slow_sessions,
       coalesce(events, 0) AS friction_event_count
FROM sessions
LEFT JOIN friction USING (month, funnel_id)
LEFT JOIN funnel_definitions USING (funnel_id)
LEFT JOIN ecosystem_services USING (service_id)
GROUP BY month, funnel_id, funnel_name, service_name, benchmark_duration_sec, events
