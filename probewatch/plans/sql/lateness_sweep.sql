WITH windows AS (
    SELECT allowed_seconds, count(*) AS readings,
        count(*) FILTER (arrived_at >= own_window + to_seconds(30 + allowed_seconds)) AS late
    FROM (
        SELECT *, unnest([0, 10, 30, 60, 120, 300, 900]) AS allowed_seconds
        FROM usable_messages WHERE topic = 'reading'
    )
    GROUP BY allowed_seconds, sensor_id, own_window
)
SELECT allowed_seconds, coalesce(sum(late), 0)::BIGINT AS late_readings,
    sum(late) / sum(readings) AS late_share, count(*) FILTER (late > 0) AS affected_windows,
    count(*) FILTER (late = readings) AS lost_windows
FROM unnest([0, 10, 30, 60, 120, 300, 900]) AS choices(allowed_seconds)
LEFT JOIN windows USING (allowed_seconds) GROUP BY allowed_seconds
