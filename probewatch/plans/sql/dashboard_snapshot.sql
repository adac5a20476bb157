WITH pages AS (
    SELECT *
    FROM unnest(['ALL', 'CRITICAL', 'HIGH', 'MEDIUM', 'LOW']) AS choices(severity_filter)
    LEFT JOIN sensor_alerts ON severity_filter IN ('ALL', severity)
    QUALIFY row_number() OVER (
        PARTITION BY severity_filter ORDER BY event_time DESC NULLS FIRST, alert_id DESC
    ) <= 20
)
SELECT severity_filter, count(alert_id) AS page_rows, max(event_time) AS last_alert_time,
    count(*) FILTER (severity = 'CRITICAL') > 0 AS page_has_critical,
    (SELECT count(*) FROM sensor_alerts WHERE severity = 'CRITICAL') AS critical_total
FROM pages GROUP BY severity_filter
