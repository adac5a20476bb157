WITH held AS (
    SELECT sensor_id, count(*) AS stored_readings
    FROM parsed_messages WHERE topic = 'reading' GROUP BY sensor_id
)
SELECT held.*, count(message_id) AS published_alerts,
    count(*) FILTER (severity = 'CRITICAL') AS critical_alerts, max(event_time) AS last_alert_time
FROM held LEFT JOIN live_alerts a ON topic = 'reading' AND a.sensor_id = held.sensor_id
GROUP BY ALL
