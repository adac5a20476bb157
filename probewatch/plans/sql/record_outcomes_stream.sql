SELECT message_id, arrived_at, sensor_id, severity, outcome
FROM alert_messages JOIN message_outcomes USING (message_id)
