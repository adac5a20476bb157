SELECT row_number() OVER (ORDER BY event_time DESC NULLS FIRST, alert_id DESC)::INT AS page_position,
    alert_id, sensor_id, temperature, z_score, severity, event_time
FROM sensor_alerts QUALIFY page_position <= 50
