WITH readings AS (SELECT * FROM usable_messages WHERE topic = 'reading'),
windows AS (
    SELECT sensor_id, own_window AS window_start, avg(temperature) AS mean_temp,
        stddev_samp(temperature) AS stddev_temp
    FROM readings GROUP BY ALL HAVING min(temperature) < max(temperature)
), scores AS (
    SELECT r.*, window_start, (temperature - mean_temp) / stddev_temp AS z_score
    FROM readings r JOIN windows w ON r.sensor_id = w.sensor_id
        AND event_time BETWEEN window_start AND window_start + INTERVAL 30 SECOND
), final AS (
    SELECT scores.*, severity
    FROM scores JOIN severity_bands ON abs(z_score) > above AND abs(z_score) <= up_to WHERE rank > 0
), live AS (SELECT * FROM live_alerts WHERE topic = 'reading')
SELECT message_id, window_start, sensor_id, event_time,
    CASE WHEN live.severity IS NULL THEN 'added' WHEN final.severity IS NULL THEN 'withdrawn'
        ELSE 'regraded' END AS correction,
    live.z_score AS live_z, live.severity AS live_severity,
    final.z_score AS final_z, final.severity AS final_severity
FROM live FULL JOIN final USING (message_id, window_start, sensor_id, event_time)
WHERE live.severity IS DISTINCT FROM final.severity
