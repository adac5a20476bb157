WITH pages AS (
    SELECT request_id, event_time, a.severity AS shown_severity
    FROM alert_requests r JOIN sensor_alerts a ON event_time <= requested_at
        AND coalesce(r.severity, '') IN ('', a.severity)
        AND coalesce(r.sensor_id, '') IN ('', a.sensor_id)
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY event_time DESC, alert_id DESC)
        <= coalesce(row_limit, 50)
)
SELECT request_id, count(event_time) AS page_rows, max(event_time) AS last_alert_time,
    count(*) FILTER (shown_severity = 'CRITICAL') > 0 AS page_has_critical
FROM alert_requests LEFT JOIN pages USING (request_id)
WHERE coalesce(row_limit, 50) >= 0 GROUP BY request_id
