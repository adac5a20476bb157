-- The alerts that live detection makes of each topic.
WITH scores AS (
    SELECT r.*, window_start, mean_temp, stddev_temp,
        CASE WHEN stddev_temp > 0 THEN (temperature - mean_temp) / stddev_temp ELSE 0 END AS z_score
    FROM usable_messages r JOIN live_moments w ON r.topic = w.topic AND r.sensor_id = w.sensor_id
        AND event_time BETWEEN window_start AND window_start + INTERVAL 30 SECOND
        AND arrived_at < window_start + INTERVAL 90 SECOND
)
SELECT scores.*, severity, rank
FROM scores JOIN severity_bands ON abs(z_score) > above AND abs(z_score) <= up_to WHERE rank > 0
