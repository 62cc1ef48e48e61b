-- Rates are cut one place further in whole numbers and then rounded, which is exact.
SELECT start_time::DATE AS date,
       client_id,
       coalesce(funnel_id, '00000000-0000-0000-0000-000000000000') AS funnel_id,
       count(*) AS session_count,
       count(*) FILTER (is_completed = 1) AS completed_session_count,
       round(count(*) FILTER (is_completed = 1) * 100000 // count(*) * 0.00001, 4)::DOUBLE
           AS funnel_success_rate,
       coalesce(round(sum(duration_sec) * 1000 // count(duration_sec) * 0.001, 2), 0)::DOUBLE
           AS avg_task_duration_sec
FROM ux_sessions
GROUP BY ALL
