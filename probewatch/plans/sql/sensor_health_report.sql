WITH counts AS (
    SELECT sensor_id, count(*) AS row_count, count(*) FILTER (event_time IS NULL) AS untimed_rows,
        count(*) FILTER (isfinite(temperature) IS NOT TRUE) AS bad_temperatures,
        count(*) FILTER ((humidity BETWEEN 0 AND 100) IS NOT TRUE) AS bad_humidities,
        count(*) - count(DISTINCT (event_time, temperature, humidity)) AS repeated_rows
    FROM sensor_readings GROUP BY sensor_id
), gaps AS (
    SELECT sensor_id,
        epoch(event_time) - epoch(lag(event_time) OVER (PARTITION BY sensor_id ORDER BY event_time)) AS gap
    FROM (SELECT DISTINCT sensor_id, event_time FROM sensor_readings WHERE event_time IS NOT NULL)
)
SELECT counts.*, count(*) FILTER (gap > 60) AS outages, max(gap) AS longest_gap,
    median(gap) AS median_gap
FROM counts LEFT JOIN gaps ON counts.sensor_id IS NOT DISTINCT FROM gaps.sensor_id GROUP BY ALL
