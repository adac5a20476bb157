SELECT event_time, sensor_id, temperature, humidity,
    make_timestamp(epoch_us(event_time))::DATE AS reading_date, count(*) AS copies
FROM sensor_readings WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
