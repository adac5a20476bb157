SELECT sensor_id, window_start, window_start + INTERVAL 30 SECOND AS window_end, reading_count,
    mean_temp, stddev_temp
FROM live_moments WHERE topic = 'reading'
