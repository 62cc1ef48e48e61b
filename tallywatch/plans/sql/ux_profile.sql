SELECT client_id,
       count(*) AS friction_count,
       count(*) FILTER (event_type = 'rage_click') AS rage_click,
       count(*) FILTER (event_type = 'idle') AS idle,
       count(*) FILTER (event_type = 'ui_error') AS ui_error,
       count(*) FILTER (event_type = 'exit_without_action') AS exit_without
FROM ux_events
GROUP BY client_id
