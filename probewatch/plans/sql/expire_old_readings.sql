SELECT sensor_id, tier,
    if(tier = 'raw', count(*), count(DISTINCT floor(epoch(event_time) / 3600))) AS stored_rows,
    count(*) AS reading_count, min(t) AS min_temp, max(t) AS max_temp, avg(t) AS mean_temp
FROM (
    SELECT *, if(isfinite(temperature), temperature, NULL) AS t,
        if(event_time < TIMESTAMPTZ '2025-03-04 00:00:00+00', 'hourly', 'raw') AS tier
    FROM sensor_readings
)
GROUP BY sensor_id, tier
