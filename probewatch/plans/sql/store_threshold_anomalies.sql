SELECT sensor_id, event_time, window_start, temperature, mean_temp, stddev_temp, z_score
FROM scored_readings WHERE abs(z_score) > 2 + 1e-9
