SELECT event_time::DATE AS date,
       client_id,
       coalesce(funnel_id, '00000000-0000-0000-0000-000000000000') AS funnel_id,
       count(*) AS friction_event_count,
       count(*) FILTER (event_type = 'rage_click') AS rage_click_count,
       count(*) FILTER (event_type = 'idle') AS idle_count,
       count(*) FILTER (event_type = 'ui_error') AS ui_error_count,
       count(*) FILTER (event_type = 'exit_without_action') AS exit_without_action_count
FROM ux_events
GROUP BY ALL
