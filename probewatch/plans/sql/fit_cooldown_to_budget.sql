WITH hourly AS (
    SELECT sensor_id, cooldown, count(*) AS sent
    FROM sent_by_arrival WHERE cooldown IN (60, 120, 240, 480, 960, 1920, 3840)
    GROUP BY sensor_id, cooldown, floor(epoch(arrived_at) / 3600)
), totals AS (
    SELECT sensor_id, count(*) AS alert_count FROM candidate_alerts GROUP BY sensor_id
)
SELECT sensor_id, cooldown AS cooldown_seconds, alert_count, sum(sent)::BIGINT AS sent_count,
    max(sent) AS peak_hour_sent
FROM hourly JOIN totals USING (sensor_id)
GROUP BY sensor_id, cooldown, alert_count HAVING max(sent) <= 10
QUALIFY cooldown = min(cooldown) OVER (PARTITION BY sensor_id)
