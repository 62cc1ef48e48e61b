WITH spaced AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY client_id ORDER BY event_time) AS gap
    FROM ux_events
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 120 SECOND) OVER (PARTITION BY client_id ORDER BY event_time) AS run
    FROM spaced
)
SELECT client_id,
       min(event_time) AS burst_start,
       max(event_time) AS burst_end,
       count(*) AS event_count,
       count(*) FILTER (event_type = 'rage_click') AS rage_click_count,
       count(*) FILTER (event_type = 'ui_error') AS ui_error_count
FROM numbered
GROUP BY client_id, run
HAVING count(*) >= 5
