SELECT message_id, sensor_id, temperature, z_score, severity, event_time, anomaly_score
FROM candidate_alerts JOIN candidate_scores USING (temperature, z_score) WHERE anomaly
