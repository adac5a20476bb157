WITH tried AS (
    SELECT message_id, severity, unnest([0, 30, 60, 120, 300, 900]) AS cooldown FROM candidate_alerts
)
SELECT cooldown AS cooldown_seconds, tried.severity, count(turn) AS sent_count,
    count(*) - count(turn) AS throttled_count
FROM tried LEFT JOIN sent_by_arrival USING (message_id, cooldown) GROUP BY ALL
