WITH visits AS (
    SELECT service_id,
           client_id,
           date_trunc('week', event_time)::DATE AS week,
           min(week) OVER (PARTITION BY service_id, client_id) AS cohort_week
    FROM service_events
    WHERE event_time::DATE BETWEEN DATE '2025-12-01' AND DATE '2026-04-01'
), cohorts AS (
    SELECT service_id, cohort_week, count(DISTINCT client_id) AS cohort_size FROM visits GROUP BY ALL
)
SELECT service_id,
       cohort_week,
       ((week - cohort_week) // 7)::INTEGER AS weeks_since,
       count(DISTINCT client_id) AS active_clients,
       cohort_size,
       count(DISTINCT client_id) / cohort_size AS retention
FROM visits JOIN cohorts USING (service_id, cohort_week)
GROUP BY service_id, cohort_week, week, cohort_size
