SELECT sensor_id, window_start, window_start + INTERVAL 30 SECOND AS window_end,
    count(t) AS reading_count, avg(t) AS mean_temp,
    stddev_samp(t) * (min(t) < max(t))::INT AS stddev_temp
FROM (
    SELECT sensor_id, to_timestamp(floor(epoch(event_time) / 30) * 30) AS window_start,
        if(isfinite(temperature), temperature, NULL) AS t
    FROM sensor_readings WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL
)
GROUP BY sensor_id, window_start
