-- The alerts sent without a model under each of several cooldowns, on arrival time.
WITH RECURSIVE queue AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY arrived_at, message_id) AS turn
    FROM candidate_alerts
), sent AS (
    SELECT sensor_id, turn, unnest([0, 30, 60, 120, 240, 300, 480, 900, 960, 1920, 3840]) AS cooldown
    FROM queue WHERE turn = 1
    UNION ALL
    SELECT a.sensor_id, min(b.turn), cooldown
    FROM sent JOIN queue a USING (sensor_id, turn)
    JOIN queue b ON b.sensor_id = a.sensor_id AND b.turn > a.turn
    WHERE epoch_us(b.arrived_at) - epoch_us(a.arrived_at) > cooldown * 1e6 OR b.rank > a.rank
    GROUP BY ALL
)
SELECT * FROM sent JOIN queue USING (sensor_id, turn)
