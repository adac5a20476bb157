-- Statistics per sensor and window of the messages that arrived before the window closed.
SELECT topic, sensor_id, own_window AS window_start, count(*) AS reading_count,
    avg(temperature) AS mean_temp,
    stddev_samp(temperature) * (min(temperature) < max(temperature))::INT AS stddev_temp
FROM usable_messages WHERE arrived_at < own_window + INTERVAL 90 SECOND GROUP BY ALL
