SELECT sensor_id, count(*) AS message_count, count(*) FILTER (event_time IS NULL) AS untimed,
    count(*) FILTER (event_time < arrived_at - INTERVAL 3600 SECOND) AS far_behind,
    count(*) FILTER (event_time > arrived_at + INTERVAL 3600 SECOND) AS far_ahead,
    max(arrived_at) FILTER ((abs(epoch_us(event_time) - epoch_us(arrived_at)) <= 3600e6) IS NOT TRUE)
        AS last_fault_at
FROM parsed_messages WHERE topic = 'reading' AND sensor_id IS NOT NULL
GROUP BY sensor_id HAVING untimed + far_behind + far_ahead > 0
