WITH numbered AS (
    SELECT *,
        row_number() OVER (PARTITION BY sensor_id ORDER BY event_time, temperature)
            - row_number() OVER (PARTITION BY sensor_id, temperature ORDER BY event_time) AS run
    FROM (SELECT DISTINCT sensor_id, event_time, temperature FROM usable_readings)
)
SELECT sensor_id, min(event_time) AS run_start, max(event_time) AS run_end, temperature,
    count(*) AS reading_count
FROM numbered GROUP BY sensor_id, temperature, run HAVING count(*) >= 10
