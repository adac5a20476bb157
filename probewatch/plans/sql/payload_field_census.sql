SELECT key AS field_name, kind AS json_type,
    key IN ('sensor_id', 'temperature', 'humidity', 'timestamp') AS in_schema,
    count(*) AS message_count, min(arrived_at) AS first_at, max(arrived_at) AS last_at
FROM payload_fields WHERE topic = 'device' GROUP BY ALL
