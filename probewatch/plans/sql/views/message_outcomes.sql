-- What becomes of each message of the alert topic.
SELECT message_id, sensor_id, severity,
    CASE
        WHEN rank IS NULL THEN 'malformed'
        WHEN NOT anomaly THEN 'ml_filtered'
        WHEN message_id IN (SELECT message_id FROM sent_by_consumer) THEN 'sent'
        ELSE 'throttled'
    END AS outcome
FROM alert_messages
LEFT JOIN candidate_alerts USING (message_id)
LEFT JOIN candidate_scores USING (temperature, z_score)
