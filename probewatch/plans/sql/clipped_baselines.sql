WITH RECURSIVE remaining AS (
    SELECT sensor_id, temperature, 0 AS pass
    FROM sensor_readings WHERE sensor_id IS NOT NULL AND isfinite(temperature)
    UNION ALL
    SELECT sensor_id, temperature, pass + 1
    FROM (
        SELECT *, abs(temperature - avg(temperature) OVER sensor)
            > 3 * stddev_samp(temperature) OVER sensor + 1e-9 AS is_far
        FROM remaining WINDOW sensor AS (PARTITION BY sensor_id)
    )
    QUALIFY bool_or(is_far) OVER (PARTITION BY sensor_id) AND NOT is_far
)
SELECT sensor_id, pass AS rounds, count(*) AS kept_count,
    max(count(*)) OVER (PARTITION BY sensor_id) - count(*) AS removed_count,
    avg(temperature) AS mean_temp,
    stddev_samp(temperature) * (min(temperature) < max(temperature))::INT AS stddev_temp
FROM remaining GROUP BY sensor_id, pass
QUALIFY pass = max(pass) OVER (PARTITION BY sensor_id)
