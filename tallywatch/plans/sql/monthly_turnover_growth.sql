WITH months AS ${monthly_turnover}
SELECT this.month,
       this.business_id,
       company_name,
       coalesce(industry, '') AS industry,
       this.inflow_sum,
       before.inflow_sum AS previous_inflow,
       CASE WHEN before.inflow_sum > 0 THEN (this.inflow_sum - before.inflow_sum) / before.inflow_sum END AS growth,
       rank() OVER (PARTITION BY this.month, coalesce(industry, '') ORDER BY this.inflow_sum DESC) AS industry_rank
FROM months AS this
LEFT JOIN months AS before ON before.business_id = this.business_id AND before.month = this.month - INTERVAL 1 MONTH
LEFT JOIN business_clients AS listed ON listed.business_id = this.business_id
