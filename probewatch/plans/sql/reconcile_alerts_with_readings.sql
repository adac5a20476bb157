SELECT alert_id,
    CASE
        WHEN a.sensor_id IS NULL OR a.event_time IS NULL OR isfinite(a.temperature) IS NOT TRUE
            THEN 'incomplete'
        ELSE ['orphan', 'matched', 'repeated'][least(count(r.sensor_id), 2) + 1]
    END AS match_status,
    count(r.sensor_id) AS matching_rows, avg(r.humidity) FILTER (isfinite(r.humidity)) AS humidity
FROM sensor_alerts a LEFT JOIN usable_readings r
    ON a.sensor_id = r.sensor_id AND a.event_time = r.event_time AND a.temperature = r.temperature
GROUP BY alert_id, a.sensor_id, a.event_time, a.temperature
