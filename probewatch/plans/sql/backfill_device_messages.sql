SELECT message_id, event_time, sensor_id, temperature, humidity,
    make_timestamp(epoch_us(event_time))::DATE AS reading_date
FROM parsed_messages WHERE topic = 'device' AND reject_reason IS NULL
