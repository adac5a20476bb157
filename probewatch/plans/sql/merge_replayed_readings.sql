SELECT min(message_id) AS message_id, event_time, sensor_id, temperature, humidity,
    count(*) AS source_copies
FROM parsed_messages m
WHERE topic = 'reading' AND sensor_id IS NOT NULL AND event_time IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM sensor_readings r
    WHERE r.event_time = m.event_time AND r.sensor_id = m.sensor_id
        AND r.temperature IS NOT DISTINCT FROM m.temperature
        AND r.humidity IS NOT DISTINCT FROM m.humidity
)
GROUP BY event_time, sensor_id, temperature, humidity
