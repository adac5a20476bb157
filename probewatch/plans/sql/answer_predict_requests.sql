SELECT request_id, anomaly_score, anomaly, if(anomaly, 'Anomaly Detected', 'Normal') AS label
FROM predict_requests LEFT JOIN request_scores USING (temperature, z_score)
