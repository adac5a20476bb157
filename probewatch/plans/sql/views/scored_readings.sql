-- Every usable stored reading against every window of its sensor that it touches.
WITH scores AS (
    SELECT w.*, event_time, own_window, temperature,
        CASE WHEN stddev_temp > 0 THEN (temperature - mean_temp) / stddev_temp ELSE 0 END AS z_score
    FROM usable_readings r JOIN window_moments w ON r.sensor_id = w.sensor_id
        AND event_time BETWEEN window_start AND window_start + INTERVAL 30 SECOND
)
SELECT scores.*, severity, rank
FROM scores JOIN severity_bands ON abs(z_score) > above AND abs(z_score) <= up_to
