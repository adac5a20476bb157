-- Statistics of the usable stored readings per sensor and window.
SELECT sensor_id, own_window AS window_start, count(*) AS reading_count,
    avg(temperature) AS mean_temp,
    stddev_samp(temperature) * (min(temperature) < max(temperature))::INT AS stddev_temp
FROM usable_readings GROUP BY ALL
