-- Every message with its reading, and the reason why validation would reject it.
WITH fields AS (
    SELECT topic, message_id, map(list(key), list(kind)) AS kinds,
        map(list(key), list(text)) AS texts, map(list(key), list(number)) AS numbers
    FROM payload_fields GROUP BY ALL
)
SELECT topic, message_id, arrived_at, kinds, texts, numbers,
    CASE WHEN trunc(numbers['timestamp']) BETWEEN 0 AND 253402300799
        THEN to_timestamp(trunc(numbers['timestamp'])) END AS event_time,
    texts['sensor_id'] AS sensor_id, numbers['temperature'] AS temperature,
    numbers['humidity'] AS humidity,
    CASE
        WHEN document IS NULL THEN 'malformed'
        WHEN kinds['sensor_id'] IS NULL THEN 'missing:sensor_id'
        WHEN kinds['temperature'] IS NULL THEN 'missing:temperature'
        WHEN kinds['humidity'] IS NULL THEN 'missing:humidity'
        WHEN kinds['timestamp'] IS NULL THEN 'missing:timestamp'
        WHEN kinds['sensor_id'] <> 'string' THEN 'type:sensor_id'
        WHEN kinds['temperature'] NOT IN ('number', 'boolean') THEN 'type:temperature'
        WHEN kinds['humidity'] NOT IN ('number', 'boolean') THEN 'type:humidity'
        WHEN kinds['timestamp'] NOT IN ('number', 'boolean') THEN 'type:timestamp'
    END AS reject_reason
FROM json_payloads LEFT JOIN fields USING (topic, message_id)
