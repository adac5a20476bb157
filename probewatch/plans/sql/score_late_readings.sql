WITH scores AS (
    SELECT message_id, r.sensor_id, event_time, temperature,
        coalesce(reading_count, 0) AS on_time_readings,
        CASE WHEN stddev_temp > 0 THEN (temperature - mean_temp) / stddev_temp
            WHEN reading_count > 0 THEN 0 END AS z
    FROM usable_messages r LEFT JOIN live_moments w
        ON r.topic = w.topic AND r.sensor_id = w.sensor_id AND own_window = window_start
    WHERE r.topic = 'reading' AND arrived_at >= own_window + INTERVAL 90 SECOND
)
SELECT scores.* EXCLUDE (z), if(abs(z) <= 1e-9, 0, z) AS z_score, severity
FROM scores LEFT JOIN severity_bands ON abs(z) > above AND abs(z) <= up_to
