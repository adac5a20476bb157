-- The alerts of the device messages that pass the model, then the cooldown.
WITH RECURSIVE queue AS MATERIALIZED (
    SELECT *,
        row_number() OVER (PARTITION BY sensor_id ORDER BY event_time, window_start, message_id) AS turn
    FROM live_alerts JOIN device_scores USING (temperature, z_score)
    WHERE topic = 'device' AND anomaly
), sent AS (
    SELECT sensor_id, turn FROM queue WHERE turn = 1
    UNION ALL
    SELECT a.sensor_id, min(b.turn)
    FROM sent JOIN queue a USING (sensor_id, turn)
    JOIN queue b ON b.sensor_id = a.sensor_id AND b.turn > a.turn
    WHERE epoch_us(b.event_time) - epoch_us(a.event_time) > 60e6 OR b.rank > a.rank
    GROUP BY ALL
)
SELECT * FROM sent JOIN queue USING (sensor_id, turn)
