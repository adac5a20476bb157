WITH placed AS (
    SELECT sensor_id, event_time, if(isfinite(temperature), temperature, NULL) AS t
    FROM sensor_readings WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL
), windows AS (
    SELECT sensor_id, to_timestamp(floor(epoch(event_time) / 30) * 30) AS window_start,
        avg(t) AS mean_temp, stddev_samp(t) * (min(t) < max(t))::INT AS stddev_temp
    FROM placed GROUP BY ALL
), scores AS (
    SELECT r.sensor_id, event_time, window_start, t AS temperature, mean_temp, stddev_temp,
        CASE WHEN stddev_temp > 0 THEN (t - mean_temp) / stddev_temp ELSE 0 END AS z
    FROM placed r JOIN windows w ON r.sensor_id = w.sensor_id
        AND event_time BETWEEN window_start AND window_start + INTERVAL 30 SECOND
)
SELECT scores.* EXCLUDE (z), if(abs(z) <= 1e-9, 0, z) AS z_score, severity
FROM scores JOIN severity_bands ON abs(coalesce(z, 0)) > above AND abs(coalesce(z, 0)) <= up_to
