SELECT request_id,
    row_number() OVER (
        PARTITION BY request_id ORDER BY event_time DESC NULLS FIRST, alert_id DESC
    )::INT AS page_position,
    alert_id, a.sensor_id, temperature, z_score, a.severity,
    coalesce(strftime(make_timestamp(epoch_us(event_time)), '%Y-%m-%d %H:%M:%S'), 'None') AS time_text
FROM alert_requests r JOIN sensor_alerts a
    ON coalesce(r.severity, '') IN ('', a.severity) AND coalesce(r.sensor_id, '') IN ('', a.sensor_id)
QUALIFY page_position <= coalesce(row_limit, 50)
