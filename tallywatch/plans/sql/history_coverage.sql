SELECT *, history_rows = 0 AS needs_fill
FROM (
    SELECT 'daily_turnover' AS mart, count(*) AS history_rows FROM ${daily_turnover} WHERE date < '2026-04-02'
    UNION ALL
    SELECT 'daily_service_usage', count(*) FROM ${daily_service_usage} WHERE date < '2026-04-02'
    UNION ALL
    SELECT 'daily_friction_stats', count(*) FROM ${daily_friction_stats} WHERE date < '2026-04-02'
)
