SELECT message_id, rank IS NOT NULL AS well_formed, sensor_id, temperature, z_score, severity,
    event_time, rank AS severity_rank
FROM alert_messages LEFT JOIN candidate_alerts USING (message_id)
