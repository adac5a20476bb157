SELECT alert_id,
    count(*) FILTER (r.event_time < a.event_time) AS before_count,
    avg(r.temperature) FILTER (r.event_time < a.event_time) AS before_mean,
    count(*) FILTER (r.event_time > a.event_time) AS after_count,
    avg(r.temperature) FILTER (r.event_time > a.event_time) AS after_mean,
    max(r.temperature) AS peak_temp
FROM sensor_alerts a LEFT JOIN usable_readings r ON a.sensor_id = r.sensor_id
    AND r.event_time BETWEEN a.event_time - INTERVAL 60 SECOND AND a.event_time + INTERVAL 60 SECOND
GROUP BY alert_id
