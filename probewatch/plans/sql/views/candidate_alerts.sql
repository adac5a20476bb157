-- The well-formed alerts of the alert topic.
SELECT message_id, arrived_at, sensor_id, temperature, numbers['z_score'] AS z_score, severity,
    rank, try_cast(texts['time'] AS TIMESTAMPTZ) AS event_time
FROM parsed_messages JOIN severities ON texts['severity'] = severity
WHERE topic = 'alert' AND kinds['sensor_id'] = 'string'
    AND isfinite(temperature) AND isfinite(numbers['z_score'])
    AND regexp_full_match(texts['time'], '\d{4}-\d\d-\d\dT[\d:.]+(Z|[+-][\d:]+)')
    AND try_cast(texts['time'] AS TIMESTAMPTZ) IS NOT NULL
