SELECT date,
       client_id,
       sum(friction_event_count)::BIGINT AS total_friction,
       avg(funnel_success_rate) AS avg_success_rate,
       avg(avg_task_duration_sec) AS avg_duration
FROM ${funnel_days}
GROUP BY ALL
