WITH heard AS (
    SELECT DISTINCT sensor_id, arrived_at FROM parsed_messages WHERE topic = 'reading'
), pauses AS (
    SELECT sensor_id, arrived_at AS last_heard,
        lead(arrived_at) OVER (PARTITION BY sensor_id ORDER BY arrived_at) AS resumed_at
    FROM heard WHERE sensor_id IS NOT NULL
)
SELECT * FROM pauses
WHERE coalesce(resumed_at, (SELECT max(arrived_at) FROM heard)) > last_heard + INTERVAL 60 SECOND
