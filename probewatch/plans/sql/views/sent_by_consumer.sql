-- The alerts of the topic that pass the model, then the cooldown on arrival time.
WITH RECURSIVE queue AS MATERIALIZED (
    SELECT *,
        row_number() OVER (PARTITION BY sensor_id ORDER BY arrived_at, message_id) AS turn
    FROM candidate_alerts JOIN candidate_scores USING (temperature, z_score)
    WHERE anomaly
), sent AS (
    SELECT sensor_id, turn FROM queue WHERE turn = 1
    UNION ALL
    SELECT a.sensor_id, min(b.turn)
    FROM sent JOIN queue a USING (sensor_id, turn)
    JOIN queue b ON b.sensor_id = a.sensor_id AND b.turn > a.turn
    WHERE epoch_us(b.arrived_at) - epoch_us(a.arrived_at) > 60e6 OR b.rank > a.rank
    GROUP BY ALL
)
SELECT * FROM sent JOIN queue USING (sensor_id, turn)
