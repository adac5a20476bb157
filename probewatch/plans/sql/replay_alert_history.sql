SELECT sensor_id, event_time, severity, window_start, temperature, z_score FROM sent_from_history
