SELECT message_id, event_time, sensor_id, temperature, humidity
FROM parsed_messages WHERE topic = 'reading'
