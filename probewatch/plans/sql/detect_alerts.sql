SELECT sensor_id, event_time, window_start, temperature, z_score, severity
FROM scored_readings WHERE rank > 0
