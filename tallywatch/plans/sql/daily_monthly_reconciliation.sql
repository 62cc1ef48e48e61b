WITH events AS (
    SELECT *,
           date >= loaded_at::DATE - 2 AS in_daily,
           month >= date_trunc('month', loaded_at::DATE - 32) AS in_monthly
    FROM ${dated_service_events}
)
SELECT month,
       client_id,
       service_id,
       count(DISTINCT date) FILTER (in_daily) AS daily_active_days,
       count(DISTINCT date) FILTER (in_monthly) AS monthly_active_days,
       count(*) FILTER (in_daily AND event_type = 'session_start') AS daily_sessions,
       count(*) FILTER (in_monthly AND event_type = 'session_start') AS monthly_sessions,
       coalesce(sum(spent) FILTER (in_daily), 0)::DECIMAL(18, 2) AS daily_tx_sum,
       coalesce(sum(spent) FILTER (in_monthly), 0)::DECIMAL(18, 2) AS monthly_tx_sum
FROM events
GROUP BY month, client_id, service_id
HAVING daily_active_days <> monthly_active_days OR daily_sessions <> monthly_sessions
    OR daily_tx_sum <> monthly_tx_sum
