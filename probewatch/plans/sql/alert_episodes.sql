WITH steps AS (
    SELECT *, rank > lag(rank) OVER in_order AS rises,
        coalesce(event_time > lag(event_time) OVER in_order + INTERVAL 300 SECOND, true) AS begins
    FROM sensor_alerts JOIN severities USING (severity)
    WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL
    WINDOW in_order AS (PARTITION BY sensor_id ORDER BY event_time, alert_id)
), numbered AS (
    SELECT *, sum(begins::INT) OVER (PARTITION BY sensor_id ORDER BY event_time, alert_id) AS episode
    FROM steps
)
SELECT sensor_id, min(event_time) AS episode_start, max(event_time) AS episode_end,
    count(*) AS alert_count, arg_max(severity, rank) AS peak_severity,
    count(*) FILTER (rises AND NOT begins) AS escalations
FROM numbered GROUP BY sensor_id, episode
