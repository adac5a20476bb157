WITH sized AS (
    SELECT sensor_id, epoch(event_time) AS instant, temperature,
        unnest([10, 30, 60, 300]) AS window_seconds
    FROM usable_readings
), windows AS (
    SELECT sensor_id, window_seconds, floor(instant / window_seconds) * window_seconds AS start,
        avg(temperature) AS mean,
        stddev_samp(temperature) * (min(temperature) < max(temperature))::INT AS deviation
    FROM sized GROUP BY ALL
), scores AS (
    SELECT sensor_id, window_seconds, if(deviation > 0, abs(temperature - mean) / deviation, 0) AS z
    FROM sized JOIN windows USING (sensor_id, window_seconds)
    WHERE instant BETWEEN start AND start + windows.window_seconds
)
SELECT window_seconds, severity, count(*) AS score_count, count(DISTINCT sensor_id) AS sensor_count
FROM scores JOIN severity_bands ON z > above AND z <= up_to GROUP BY ALL
