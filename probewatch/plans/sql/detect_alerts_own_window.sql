SELECT sensor_id, event_time, temperature, reading_count AS window_readings, z_score, severity
FROM scored_readings WHERE rank > 0 AND window_start = own_window
