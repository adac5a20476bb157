"""Explicit schemas for topics and tables. Schema inference is never used."""

MESSAGE_SCHEMA = (
    "message_id bigint, arrived_at timestamp, message_key string, payload binary"
)

READING_SCHEMA = (
    "event_time timestamp, sensor_id string, temperature double, humidity double"
)
READING_FIELDS = ("event_time", "sensor_id", "temperature", "humidity")

ALERT_SCHEMA = (
    "alert_id bigint, sensor_id string, temperature double, z_score double, severity string, "
    "event_time timestamp"
)
ALERT_FIELDS = ("sensor_id", "temperature", "z_score", "severity", "event_time")

OUTCOME_SCHEMA = "message_id bigint, arrived_at timestamp, sensor_id string, severity string, outcome string"
NOTIFICATION_SCHEMA = "alert_id bigint, chat_id string, message_text string"

ALERT_REQUEST_SCHEMA = "request_id bigint, requested_at timestamp, severity string, sensor_id string, row_limit int"
PREDICT_REQUEST_SCHEMA = (
    "request_id bigint, requested_at timestamp, temperature double, z_score double"
)

TREE_NODE_SCHEMA = (
    "node_id bigint, tree_id bigint, node_depth int, feature string, split_value double, "
    "left_id bigint, right_id bigint, sample_count int"
)
FOREST_NODE_SCHEMA = f"{TREE_NODE_SCHEMA}, score_cutoff double"

TABLE_SCHEMAS = {
    "device_messages": MESSAGE_SCHEMA,
    "reading_messages": MESSAGE_SCHEMA,
    "alert_messages": MESSAGE_SCHEMA,
    "sensor_readings": READING_SCHEMA,
    "logged_readings": READING_SCHEMA,
    "sensor_alerts": ALERT_SCHEMA,
    "alert_requests": ALERT_REQUEST_SCHEMA,
    "predict_requests": PREDICT_REQUEST_SCHEMA,
    "forest_nodes": FOREST_NODE_SCHEMA,
}
