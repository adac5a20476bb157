SELECT sensor_id AS message_key, sensor_id, temperature, z_score, severity, event_time
FROM live_alerts WHERE topic = 'reading'
