${turnover_metrics} UNION ALL ${usage_metrics} UNION ALL ${friction_metrics}
