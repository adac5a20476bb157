WITH counts AS (
    SELECT to_timestamp(floor(epoch(event_time) / 3600) * 3600) AS hour_start, sensor_id,
        count(*) AS alert_count, count(*) FILTER (severity = 'CRITICAL') AS critical_count
    FROM sensor_alerts WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
)
SELECT hour_start,
    row_number() OVER (
        PARTITION BY hour_start ORDER BY alert_count DESC, critical_count DESC, sensor_id
    )::INT AS sensor_rank,
    sensor_id, alert_count, critical_count,
    alert_count / sum(alert_count) OVER (PARTITION BY hour_start) AS hour_share
FROM counts QUALIFY sensor_rank <= 10
