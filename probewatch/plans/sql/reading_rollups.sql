SELECT grain, sensor_id, to_timestamp(floor(epoch(event_time) / width) * width) AS bucket_start,
    count(*) AS row_count,
    min(temperature) FILTER (isfinite(temperature)) AS min_temp,
    max(temperature) FILTER (isfinite(temperature)) AS max_temp,
    avg(temperature) FILTER (isfinite(temperature)) AS mean_temp,
    avg(humidity) FILTER (isfinite(humidity)) AS mean_humidity
FROM (
    SELECT *, unnest(['minute', 'hour', 'day']) AS grain, unnest([60, 3600, 86400]) AS width
    FROM sensor_readings WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL
)
GROUP BY ALL
