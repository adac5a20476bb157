SELECT coalesce(histogram(coalesce(severity, 'null')), MAP {})::MAP(VARCHAR, BIGINT) AS counts,
    count(*) AS alert_total
FROM sensor_alerts
