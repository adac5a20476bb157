WITH readings AS (
    SELECT sensor_id, event_time, temperature, if(isfinite(humidity), humidity, NULL) AS humidity
    FROM (
        SELECT * FROM usable_readings
        UNION ALL BY NAME
        SELECT * FROM usable_messages WHERE topic = 'reading'
    )
)
SELECT sensor_id, min(event_time) OVER (PARTITION BY sensor_id) AS first_time,
    event_time AS last_time, temperature, humidity
FROM readings
QUALIFY row_number() OVER (
    PARTITION BY sensor_id ORDER BY event_time DESC, temperature DESC, humidity DESC NULLS LAST
) = 1
