SELECT message_id, window_start, sensor_id, event_time, temperature, mean_temp, stddev_temp, z_score
FROM live_alerts WHERE topic = 'reading' AND abs(z_score) > 2 + 1e-9
