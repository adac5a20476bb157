-- The stored readings with a sensor, a time and a finite temperature, and their 30-second window.
SELECT *, to_timestamp(floor(epoch(event_time) / 30) * 30) AS own_window
FROM sensor_readings
WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL AND isfinite(temperature)
