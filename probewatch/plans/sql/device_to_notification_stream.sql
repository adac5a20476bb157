SELECT message_id, window_start, sensor_id, temperature, z_score, severity, event_time
FROM sent_from_devices
