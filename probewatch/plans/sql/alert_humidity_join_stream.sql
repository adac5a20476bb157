SELECT a.message_id, a.sensor_id, a.event_time, r.message_id AS reading_message_id,
    if(isfinite(r.humidity), r.humidity, NULL) AS humidity
FROM candidate_alerts a LEFT JOIN usable_messages r
    ON r.topic = 'reading' AND r.sensor_id = a.sensor_id AND r.event_time = a.event_time
    AND r.temperature = a.temperature
    AND r.arrived_at BETWEEN a.arrived_at - INTERVAL 600 SECOND AND a.arrived_at
QUALIFY row_number() OVER (PARTITION BY a.message_id ORDER BY r.arrived_at, r.message_id) = 1
