SELECT severity, count(*) AS alert_count FROM sensor_alerts GROUP BY severity
