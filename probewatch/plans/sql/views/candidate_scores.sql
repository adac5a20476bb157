-- The deployed forest's verdict on each pair of features on the alert topic.
SELECT temperature, z_score, pow(2, -sum(exponent)) AS anomaly_score,
    anomaly_score > min(score_cutoff) AS anomaly
FROM (
    SELECT DISTINCT temperature, z_score
    FROM candidate_alerts
)
JOIN forest_leaves
    ON temperature > t_above AND temperature <= t_to AND z_score > z_above AND z_score <= z_to
GROUP BY temperature, z_score
