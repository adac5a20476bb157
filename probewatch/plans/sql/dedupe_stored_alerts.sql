SELECT min(alert_id) AS alert_id, sensor_id, temperature, z_score, severity, event_time,
    count(*) AS copies
FROM sensor_alerts GROUP BY ALL
