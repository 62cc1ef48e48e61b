SELECT client_id,
       count(*) AS session_count,
       count(*) FILTER (is_completed = 1) AS completed,
       avg(duration_sec) AS avg_duration
FROM ux_sessions
GROUP BY client_id
