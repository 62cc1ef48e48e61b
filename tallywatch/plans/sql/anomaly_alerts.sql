WITH fired AS (
    SELECT *,
           md5(concat_ws(chr(31), anomaly_type, entity_id, metric_name, date)) AS digest,
           CASE WHEN deviation_sigma < 0 THEN 'падение' ELSE 'всплеск' END AS trend,
           CASE metric_name WHEN 'funnel_success_rate' THEN 100 ELSE 1 END AS shown_times,
           (metric_value * shown_times)::DECIMAL(38, 9) AS v,
           (baseline_mean * shown_times)::DECIMAL(38, 9) AS m,
           (baseline_std * shown_times)::DECIMAL(38, 9) AS s,
           concat(' (норма ', round(m, 0), ' ± ', round(s, 0), ')') AS whole_norm,
           concat(round(v, 0), ' (норма ', round(m, 1), ' ± ', round(s, 1), ')') AS count_and_norm
    FROM ${standard_breaches}
    WHERE date = DATE '2026-04-01'
)
SELECT concat(digest[1:8], '-', digest[9:12], '-3', digest[14:16], '-8', digest[18:20], '-', digest[21:32])
           AS alert_id,
       TIMESTAMPTZ '2026-04-02 12:00:00+00' AS detected_at,
       anomaly_type,
       entity_type,
       entity_id,
       metric_name,
       round(metric_value::DECIMAL(38, 9), 4)::DOUBLE AS metric_value,
       round(baseline_mean::DECIMAL(38, 9), 4)::DOUBLE AS baseline_mean,
       round(baseline_std::DECIMAL(38, 9), 4)::DOUBLE AS baseline_std,
       round(deviation_sigma::DECIMAL(38, 9), 4)::DOUBLE AS deviation_sigma,
       severity,
       CASE metric_name
           WHEN 'inflow_sum' THEN concat(trend, ' входящих оборотов: ', round(v, 0), ' руб', whole_norm)
           WHEN 'tx_count' THEN concat(trend, ' числа транзакций: ', count_and_norm)
           WHEN 'session_count' THEN concat('Падение сессий: ', count_and_norm)
           WHEN 'unique_services_used' THEN concat('Сокращение числа используемых сервисов: ', count_and_norm)
           WHEN 'friction_event_count' THEN concat('Всплеск friction-событий: ', count_and_norm)
           WHEN 'funnel_success_rate' THEN concat(
               'Падение успешности воронок: ', round(v, 2), '% (норма ', round(m, 2), '% ± ', round(s, 2), '%)')
           ELSE concat('Рост времени выполнения задач: ', round(v, 0), 'с', whole_norm)
       END AS details,
       0 AS is_resolved
FROM fired
