WITH pairs AS (
    SELECT *, lead(mean_temp) OVER in_order AS next_mean,
        (epoch(lead(window_start) OVER in_order) - epoch(window_start))::BIGINT AS gap
    FROM window_moments WINDOW in_order AS (PARTITION BY sensor_id ORDER BY window_start)
)
SELECT sensor_id, window_start, mean_temp, false AS interpolated FROM window_moments
UNION ALL
SELECT sensor_id, window_start + to_seconds(step), mean_temp + (next_mean - mean_temp) * step / gap, true
FROM (SELECT *, unnest(range(30, gap, 30)) AS step FROM pairs WHERE gap <= 300)
