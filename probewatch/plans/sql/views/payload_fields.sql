-- The top-level keys of every object payload; of repeated keys the last.
SELECT topic, message_id, arrived_at, field.key, field.value ->> '$' AS text,
    CASE field.type
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
        WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number'
    END AS kind,
    CASE WHEN kind = 'number' THEN text::DOUBLE END AS number
FROM json_payloads, json_each(document) AS field
WHERE json_type(document) = 'OBJECT'
QUALIFY field.id = max(field.id) OVER (PARTITION BY topic, message_id, field.key)
