WITH held AS (
    SELECT sensor_id, count(*) AS "stored",
        count(*) FILTER (event_time IS NOT NULL AND isfinite(temperature)) AS usable
    FROM sensor_readings WHERE sensor_id IS NOT NULL GROUP BY ALL
), detected AS (
    SELECT sensor_id, count(*) AS candidates, count(*) FILTER (anomaly) AS confirmed
    FROM scored_readings JOIN history_scores USING (temperature, z_score) GROUP BY ALL
), passed AS (
    SELECT sensor_id, count(*) AS sent FROM sent_from_history GROUP BY ALL
)
SELECT held.*, coalesce(candidates, 0) AS candidates, coalesce(confirmed, 0) AS confirmed,
    coalesce(sent, 0) AS sent
FROM held LEFT JOIN detected USING (sensor_id) LEFT JOIN passed USING (sensor_id)
