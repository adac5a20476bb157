SELECT row_number() OVER (ORDER BY event_time DESC NULLS FIRST, alert_id DESC)::INT AS page_position,
    alert_id, sensor_id, temperature,
    try_cast(z_score::VARCHAR AS DECIMAL(38, 2))::VARCHAR AS z_text,
    coalesce(strftime(make_timestamp(epoch_us(event_time)), '%Y-%m-%d %H:%M:%S'), 'None') AS time_text
FROM sensor_alerts WHERE severity = 'CRITICAL' QUALIFY page_position <= 20
