-- The scores at which a standard rule fires.
SELECT *
FROM ${daily_scores} JOIN ${standard_rules} USING (metric_name)
WHERE window_days = 30 AND abs(deviation_sigma) >= 2 AND deviation_sigma * side >= 0
