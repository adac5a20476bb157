SELECT sensor_id, to_timestamp(start) AS window_start, to_timestamp(start + 300) AS window_end,
    count(*) AS reading_count, avg(temperature) AS mean_temp,
    stddev_samp(temperature) * (min(temperature) < max(temperature))::INT AS stddev_temp,
    max(temperature) AS max_temp
FROM (
    SELECT *, (floor(epoch(event_time) / 60) - unnest(range(5))) * 60 AS start
    FROM usable_messages WHERE topic = 'reading'
)
WHERE arrived_at < to_timestamp(start + 360) GROUP BY sensor_id, start
