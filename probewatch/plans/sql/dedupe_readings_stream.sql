SELECT message_id, event_time, sensor_id, temperature, humidity
FROM parsed_messages
WHERE topic = 'reading' AND sensor_id IS NOT NULL AND event_time IS NOT NULL
QUALIFY (
    arrived_at <= INTERVAL 3600 SECOND + lag(arrived_at) OVER (
        PARTITION BY event_time, sensor_id, temperature, humidity ORDER BY arrived_at, message_id
    )
) IS NOT TRUE
