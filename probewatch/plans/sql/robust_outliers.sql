WITH centred AS (
    SELECT *, floor(epoch(event_time) / 600) AS period,
        median(temperature) OVER (PARTITION BY sensor_id, period) AS median_temp
    FROM usable_readings
), spread AS (
    SELECT *, median(abs(temperature - median_temp)) OVER (PARTITION BY sensor_id, period) AS mad
    FROM centred
)
SELECT sensor_id, event_time, temperature, median_temp, mad,
    0.6745 * (temperature - median_temp) / mad AS robust_z
FROM spread WHERE mad > 0 AND abs(robust_z) > 3.5 + 1e-9
