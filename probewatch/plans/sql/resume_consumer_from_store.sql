WITH RECURSIVE restored AS (
    SELECT sensor_id, event_time, rank
    FROM sensor_alerts JOIN severities USING (severity)
    WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY event_time DESC, alert_id DESC) = 1
), queue AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY event_time, message_id) AS turn
    FROM (
        SELECT * FROM restored
        UNION ALL BY NAME
        SELECT * FROM candidate_alerts c
        ANTI JOIN restored r ON c.sensor_id = r.sensor_id AND c.event_time <= r.event_time
    )
), sent AS (
    SELECT sensor_id, turn FROM queue WHERE turn = 1
    UNION ALL
    SELECT a.sensor_id, min(b.turn)
    FROM sent JOIN queue a USING (sensor_id, turn)
    JOIN queue b ON b.sensor_id = a.sensor_id AND b.turn > a.turn
    WHERE epoch_us(b.event_time) - epoch_us(a.event_time) > 60e6 OR b.rank > a.rank
    GROUP BY ALL
)
SELECT message_id, sensor_id, temperature, z_score, severity, event_time
FROM sent JOIN queue USING (sensor_id, turn) WHERE message_id IS NOT NULL
