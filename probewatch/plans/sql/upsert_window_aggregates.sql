SELECT sensor_id, own_window AS window_start, count(*) AS reading_count,
    avg(temperature) AS mean_temp,
    stddev_samp(temperature) * (min(temperature) < max(temperature))::INT AS stddev_temp,
    max(arrived_at) AS last_arrived_at
FROM usable_messages WHERE topic = 'reading' GROUP BY ALL
