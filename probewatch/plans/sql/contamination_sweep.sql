WITH cutoffs AS (
    SELECT unnest([0.01, 0.02, 0.05, 0.1, 0.2]::DOUBLE[]) AS contamination,
        unnest(quantile_cont(anomaly_score, [0.99, 0.98, 0.95, 0.9, 0.8])) AS cutoff
    FROM sensor_alerts JOIN stored_scores USING (temperature, z_score)
), scored AS (
    SELECT * FROM candidate_alerts JOIN candidate_scores USING (temperature, z_score)
)
SELECT contamination, cutoff, count(message_id) AS passed_alerts,
    count(*) FILTER (severity = 'CRITICAL') AS passed_critical
FROM cutoffs LEFT JOIN scored ON anomaly_score > cutoff + 1e-9 GROUP BY ALL
