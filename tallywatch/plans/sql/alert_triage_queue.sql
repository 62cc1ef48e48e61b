WITH scored AS (
    SELECT entity_type,
           entity_id,
           sum(CASE severity WHEN 'low' THEN 1 WHEN 'medium' THEN 2 WHEN 'high' THEN 3 ELSE 4 END)::BIGINT AS score,
           count(*) AS alert_count,
           max(date) AS last_alert_date
    FROM ${rolling_anomalies}
    WHERE date >= DATE '2026-03-26'
    GROUP BY ALL
), located AS (
    SELECT scored.*, coalesce(business.region, client.region, '') AS region
    FROM scored
    LEFT JOIN business_clients AS business ON entity_type = 'business' AND entity_id = business_id
    LEFT JOIN retail_clients AS client ON entity_type = 'client' AND entity_id = client_id
)
SELECT entity_type,
       region,
       (row_number() OVER (PARTITION BY entity_type, region ORDER BY score DESC, last_alert_date DESC, entity_id))
           ::INTEGER AS position,
       entity_id,
       score,
       alert_count,
       last_alert_date
FROM located
QUALIFY position <= 20
