WITH training AS (
    SELECT unnest(['temperature', 'z_score']) AS feature, unnest([temperature, z_score]) AS value
    FROM sensor_alerts WHERE isfinite(temperature) AND isfinite(z_score)
), live AS (
    SELECT to_timestamp(floor(epoch(arrived_at) / 3600) * 3600) AS hour_start,
        unnest(['temperature', 'z_score']) AS feature, unnest([temperature, z_score]) AS value
    FROM candidate_alerts
), pooled AS (
    SELECT *, 1 AS is_live FROM live
    UNION ALL SELECT hour_start, feature, value, 0 FROM training, (SELECT DISTINCT hour_start FROM live)
), shares AS (
    SELECT *, sum(is_live) OVER so_far / sum(is_live) OVER whole AS live_share,
        sum(1 - is_live) OVER so_far / nullif(sum(1 - is_live) OVER whole, 0) AS training_share,
        value NOT BETWEEN min(value) FILTER (is_live = 0) OVER whole
            AND max(value) FILTER (is_live = 0) OVER whole AS outside
    FROM pooled
    WINDOW whole AS (PARTITION BY hour_start, feature),
        so_far AS (PARTITION BY hour_start, feature ORDER BY value)
)
SELECT hour_start, feature, sum(1 - is_live)::BIGINT AS training_rows,
    sum(is_live)::BIGINT AS live_rows, max(abs(live_share - training_share)) AS distance,
    sum(outside::INT)::BIGINT AS outside_range
FROM shares GROUP BY ALL
