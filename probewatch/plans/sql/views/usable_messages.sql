-- The same of the reading topic, and of the valid device messages.
SELECT topic, message_id, arrived_at, sensor_id, event_time, temperature, humidity,
    to_timestamp(floor(epoch(event_time) / 30) * 30) AS own_window
FROM parsed_messages
WHERE (topic = 'reading' OR topic = 'device' AND reject_reason IS NULL)
    AND sensor_id IS NOT NULL AND event_time IS NOT NULL AND isfinite(temperature)
