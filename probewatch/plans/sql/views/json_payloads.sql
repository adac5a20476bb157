-- The messages of all topics; document is null unless the payload is one UTF-8 JSON value.
SELECT topic, message_id, arrived_at, CASE WHEN json_valid(text) THEN text::JSON END AS document
FROM (
    SELECT 'device' AS topic, message_id, arrived_at, try(decode(payload)) AS text FROM device_messages
    UNION ALL SELECT 'reading', message_id, arrived_at, try(decode(payload)) FROM reading_messages
    UNION ALL SELECT 'alert', message_id, arrived_at, try(decode(payload)) FROM alert_messages
)
