SELECT if(topic = 'reading', 'topic', 'archive') AS source,
    message_id, event_time, sensor_id, temperature, humidity
FROM parsed_messages WHERE topic = 'reading' OR topic = 'device' AND reject_reason IS NULL
