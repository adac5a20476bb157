SELECT threshold, count(z_score) AS alert_count, count(DISTINCT sensor_id) AS sensor_count,
    count(z_score) / nullif((SELECT count(*) FROM scored_readings), 0) AS alert_share
FROM unnest([0.5, 0.8, 1.2, 1.5, 2.0, 2.5, 3.0]::DOUBLE[]) AS choices(threshold)
LEFT JOIN scored_readings ON abs(z_score) > threshold + 1e-9
GROUP BY threshold
