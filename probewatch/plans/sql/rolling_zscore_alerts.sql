WITH scores AS (
    SELECT sensor_id, event_time, temperature, count(*) OVER past AS baseline_count,
        (temperature - avg(temperature) OVER past) / stddev_samp(temperature) OVER past AS z_score
    FROM usable_readings
    WINDOW past AS (
        PARTITION BY sensor_id ORDER BY epoch_us(event_time)
        RANGE BETWEEN 30000000 PRECEDING AND 1 PRECEDING
    )
    QUALIFY min(temperature) OVER past < max(temperature) OVER past
)
SELECT scores.*, severity
FROM scores JOIN severity_bands ON abs(z_score) > above AND abs(z_score) <= up_to WHERE rank > 0
