SELECT sensor_id,
    row_number() OVER (
        PARTITION BY sensor_id ORDER BY event_time DESC NULLS FIRST, alert_id DESC
    )::INT AS page_position,
    alert_id, temperature, z_score, severity, event_time
FROM sensor_alerts WHERE sensor_id IS NOT NULL QUALIFY page_position <= 50
