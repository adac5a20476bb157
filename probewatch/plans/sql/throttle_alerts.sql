WITH marked AS (
    SELECT a.*, s.message_id IS NOT NULL AS is_sent
    FROM candidate_alerts a LEFT JOIN sent_by_event_time s ON a.message_id = s.message_id
), traced AS (
    SELECT *, last_value(if(is_sent, {'id': message_id, 'time': event_time}, NULL) IGNORE NULLS) OVER (
        PARTITION BY sensor_id ORDER BY event_time, message_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS last_sent
    FROM marked
)
SELECT message_id, sensor_id, event_time, severity,
    CASE
        WHEN NOT is_sent THEN 'throttled'
        WHEN last_sent IS NULL THEN 'first'
        WHEN event_time > last_sent['time'] + INTERVAL 60 SECOND THEN 'cooled_down'
        ELSE 'escalated'
    END AS decision,
    if(is_sent, NULL, last_sent['id']) AS suppressed_by
FROM traced
