WITH trends AS (
    SELECT sensor_id, make_timestamp(epoch_us(event_time))::DATE AS reading_date,
        count(*) AS reading_count,
        (epoch(max(event_time)) - epoch(min(event_time))) / 3600 AS hours_covered,
        avg(temperature) AS mean_temp,
        regr_slope(temperature, epoch(event_time) - floor(epoch(event_time) / 86400) * 86400) * 3600 AS slope
    FROM usable_readings GROUP BY ALL
)
SELECT * EXCLUDE (slope),
    CASE WHEN hours_covered > 0 THEN if(abs(slope) <= 1e-9, 0, slope) END AS degrees_per_hour
FROM trends
