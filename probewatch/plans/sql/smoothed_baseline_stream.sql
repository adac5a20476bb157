WITH RECURSIVE queue AS MATERIALIZED (
    SELECT message_id, sensor_id, temperature,
        row_number() OVER (PARTITION BY sensor_id ORDER BY arrived_at, message_id) AS turn
    FROM parsed_messages WHERE topic = 'reading' AND sensor_id IS NOT NULL AND isfinite(temperature)
), smoothed AS (
    SELECT *, temperature AS smoothed_temp, false AS spike FROM queue WHERE turn = 1
    UNION ALL
    SELECT q.*, 0.1::DOUBLE * q.temperature + 0.9::DOUBLE * s.smoothed_temp,
        abs(q.temperature - s.smoothed_temp) > 8 + 1e-9
    FROM smoothed s JOIN queue q ON q.sensor_id = s.sensor_id AND q.turn = s.turn + 1
)
SELECT * EXCLUDE (turn) FROM smoothed
