-- UX events and sessions side by side, for each day, client and funnel with either.
SELECT date,
       client_id,
       funnel_id,
       coalesce(friction_event_count, 0) AS friction_event_count,
       coalesce(rage_click_count, 0) AS rage_click_count,
       coalesce(idle_count, 0) AS idle_count,
       coalesce(ui_error_count, 0) AS ui_error_count,
       coalesce(exit_without_action_count, 0) AS exit_without_action_count,
       coalesce(session_count, 0) AS session_count,
       coalesce(completed_session_count, 0) AS completed_session_count,
       coalesce(funnel_success_rate, 0) AS funnel_success_rate,
       coalesce(avg_task_duration_sec, 0) AS avg_task_duration_sec
FROM ${daily_ux_events}
FULL JOIN ${daily_sessions} USING (date, client_id, funnel_id)
