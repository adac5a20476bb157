WITH instants AS (
    SELECT sensor_id, event_time, min(temperature) AS value FROM logged_readings
    WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL AND isfinite(temperature) GROUP BY ALL
), steps AS (
    SELECT *, lag(event_time, 2) OVER past AS began, abs(value - lag(value) OVER past) AS swing,
        coalesce(epoch_us(event_time) - epoch_us(lag(event_time, 2) OVER past) <= 60e6
            AND 0.25 * abs(value - lag(value) OVER past) > abs(value - lag(value, 2) OVER past) + 1e-9,
            false) AS swings_back
    FROM instants WINDOW past AS (PARTITION BY sensor_id ORDER BY event_time)
), runs AS (
    SELECT *, count(*) FILTER (NOT swings_back) OVER (PARTITION BY sensor_id ORDER BY event_time) AS run
    FROM steps
)
SELECT sensor_id, min(began) AS spell_start, max(event_time) AS spell_end,
    count(*) + 2 AS reading_count, avg(swing) AS mean_swing
FROM runs WHERE swings_back GROUP BY sensor_id, run HAVING reading_count >= 12
