WITH usable AS (
    SELECT * FROM sensor_readings WHERE event_time IS NOT NULL AND isfinite(humidity)
), windows AS (
    SELECT sensor_id, to_timestamp(floor(epoch(event_time) / 30) * 30) AS window_start,
        avg(humidity) AS mean, stddev_samp(humidity) AS deviation
    FROM usable GROUP BY ALL HAVING min(humidity) < max(humidity)
), scores AS (
    SELECT r.sensor_id, event_time, window_start, humidity, (humidity - mean) / deviation AS z_score
    FROM usable r JOIN windows w ON r.sensor_id = w.sensor_id
        AND event_time BETWEEN window_start AND window_start + INTERVAL 30 SECOND
)
SELECT scores.*, severity
FROM scores JOIN severity_bands ON abs(z_score) > above AND abs(z_score) <= up_to WHERE rank > 0
