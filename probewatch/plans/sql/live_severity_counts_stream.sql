SELECT sensor_id, severity, count(*) AS alert_count, max(event_time) AS last_alert_time,
    max(abs(z_score)) AS max_abs_z
FROM candidate_alerts GROUP BY ALL
