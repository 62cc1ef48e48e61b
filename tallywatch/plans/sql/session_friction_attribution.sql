WITH sessions AS (
    SELECT *,
           (SELECT count(*) FROM ux_events
            WHERE client_id = task.client_id
              AND event_time BETWEEN task.start_time AND task.start_time + to_seconds(task.duration_sec)) AS friction
    FROM ux_sessions AS task
)
SELECT coalesce(funnel_id, '00000000-0000-0000-0000-000000000000') AS funnel_id,
       least(friction, 5)::INTEGER AS friction_level,
       count(*) AS session_count,
       count(*) FILTER (is_completed = 1) AS completed_sessions,
       sum(friction)::BIGINT AS friction_events,
       count(*) FILTER (is_completed = 1) / count(*) AS success_rate
FROM sessions
GROUP BY ALL
