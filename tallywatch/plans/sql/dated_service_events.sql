-- Service events, with their day, month and purchase amount.
SELECT *,
       event_time::DATE AS date,
       date_trunc('month', event_time)::DATE AS month,
       coalesce(CASE WHEN event_type = 'purchase' THEN amount END, 0) AS spent
FROM service_events
