SELECT message_id, sensor_id, temperature, z_score, severity, event_time FROM sent_by_consumer
