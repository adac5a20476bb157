"""Alert consumer: confirm alerts with the model, apply the cooldown, then store and notify."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from probewatch import schemas
from probewatch.functions.times import add_seconds
from probewatch.models.forest import Forest, filter_confirmed_alerts, with_confirmation
from probewatch.operators.cooldown import (
    COOLDOWN_SECONDS,
    get_latest_sent,
    apply_cooldown,
)
from probewatch.operators.messages import (
    decode_alerts,
    build_notifications,
    filter_valid_messages,
    validate_messages,
)
from probewatch.operators.scoring import DEFAULT_DETECTION_RULES, DetectionRules
from probewatch.operators.triage import get_max_alert_id, with_alert_ids, with_outcomes
from probewatch.sources.layouts import align_to_stored_schema, resolve_column_mapping
from probewatch.sources.scratch import stage
from probewatch.sources.tables import ParquetTable, Sink, Table
from probewatch.streaming.clock import ensure_arrival_order, with_watermark
from probewatch.streaming.detection import detect_candidate_alerts, to_alert_messages
from probewatch.streaming.ingest import start_direct_ingest
from probewatch.streaming.runner import Batch, Runner, start_all
from probewatch.streaming.windows import (
    buffer_until_window_close,
    start_closed_window_query,
)

# Lineage columns linking a sent alert to its source message. Included in newly created alert tables.
_LINEAGE_COLUMN_TYPES = {
    "message_id": "bigint",
    "arrived_at": "timestamp",
    "window_start": "timestamp",
}
_ALERTS_PER_ID_LANE = 20_000


@dataclass(frozen=True)
class DeliveryConfig:
    """Configuration for filtering and delivering candidate alerts.

    Attributes:
        alerts: The alert table, created if it does not exist.
        model: Forest model that must confirm each alert. If None, all alerts reach the cooldown.
        outbox: Receives one notification per sent alert, if ``chat_id`` is also set.
        followers: Downstream sinks that receive sent alerts once stored; see ``LiveDashboard``.
    """

    alerts: Table
    model: Forest | None = None
    outbox: Sink | None = None
    chat_id: str | None = None
    cooldown_seconds: int = COOLDOWN_SECONDS
    followers: Sequence[Sink] = ()


def start_consumer(
    messages: DataFrame,
    delivery: DeliveryConfig,
    runner: Runner,
    outcomes: Sink | None = None,
) -> StreamingQuery:
    """Consume an alert topic, skipping malformed messages. Cooldowns are based on arrival time.

    ``outcomes`` receives one row per message: malformed, ml_filtered, throttled or sent.
    """
    sender = _AlertSender(delivery, runner, "arrived_at", ["message_id"])
    is_confirmed = F.col("well_formed") & F.col("confirmed")
    alerts = with_confirmation(
        decode_alerts(with_watermark(messages)), delivery.model
    ).select(
        "message_id",
        "arrived_at",
        *schemas.ALERT_FIELDS,
        "well_formed",
        "confirmed",
        "clock",
    )
    outcome_schema = StructType.fromDDL(schemas.OUTCOME_SCHEMA)
    if outcomes is None:
        alerts = alerts.filter(is_confirmed)
    else:
        outcomes.create(outcome_schema)

    def process_batch(batch: Batch) -> None:
        if batch.size:
            sent = sender.send(batch.rows.filter(is_confirmed), batch)
            if outcomes is not None:
                outcomes_df = with_outcomes(batch.rows, sent)
                outcomes.append(outcomes_df.select(*outcome_schema.names), batch.token)

    return runner.by_clock(
        "consumer", ensure_arrival_order(alerts), process_batch, messages
    )


def start_system(
    messages: DataFrame,
    rejects: Sink,
    readings: Sink,
    candidates: Sink,
    delivery: DeliveryConfig,
    runner: Runner,
    rules: DetectionRules = DEFAULT_DETECTION_RULES,
) -> list[StreamingQuery]:
    """Run every stage on raw device messages: validate, store, detect, publish, confirm and send.

    Windows close in chronological order, so cooldowns can use event time. Ingestion runs as a
    separate query so that it neither waits for windows to close nor shares their checkpoint.
    """
    lag_seconds = rules.window_seconds + rules.lateness_seconds
    sender = _AlertSender(
        delivery, runner, "event_time", ["window_start", "message_id"], lag_seconds
    )
    candidates.create(StructType.fromDDL(schemas.MESSAGE_SCHEMA))

    def detect_and_send(batch: Batch) -> None:
        alerts = detect_candidate_alerts(batch.rows, rules)
        alerts = stage(
            alerts.select("message_id", "window_start", *schemas.ALERT_FIELDS)
        )
        candidates.append(to_alert_messages(alerts, rules), batch.token)
        sender.send(filter_confirmed_alerts(alerts, delivery.model), batch)

    buffered = buffer_until_window_close(
        filter_valid_messages(validate_messages(with_watermark(messages))), rules
    )
    return start_all(
        lambda: start_direct_ingest(messages, readings, rejects, runner),
        lambda: start_closed_window_query(
            "detect_and_send", messages, buffered, detect_and_send, runner, rules
        ),
    )


class _AlertSender:
    """Sends alerts batch by batch, ordered by ``time_col`` and then ``tiebreakers``.

    Each batch's sent alerts and their IDs go to a write-ahead journal before any sink. A restart
    mid-batch therefore writes the same rows to the remaining sinks, even if the model has changed.
    The journal also holds all cooldown state, and is periodically compacted down to that state.
    ``time_col`` lags the topic's clock by at most ``lag_seconds``.
    """

    def __init__(
        self,
        delivery: DeliveryConfig,
        runner: Runner,
        time_col: str,
        tiebreakers: list[str],
        lag_seconds: int = 0,
    ):
        self._delivery = delivery
        self._clock = time_col
        self._ties = tiebreakers
        self._memory_seconds = delivery.cooldown_seconds + lag_seconds
        lineage_fields = [
            f"{c} {_LINEAGE_COLUMN_TYPES[c]}"
            for c in (time_col, *tiebreakers)
            if c in _LINEAGE_COLUMN_TYPES
        ]
        sent_schema = StructType.fromDDL(
            ", ".join([schemas.ALERT_SCHEMA, *lineage_fields])
        )
        for sink in (delivery.alerts, *delivery.followers):
            sink.create(sent_schema)
        if delivery.outbox is not None:
            delivery.outbox.create(StructType.fromDDL(schemas.NOTIFICATION_SCHEMA))
        self._layout = delivery.alerts.read().limit(0)
        resolve_column_mapping(self._layout.columns, schemas.ALERT_FIELDS)
        self._journal = ParquetTable(
            self._layout.sparkSession, f"{runner.checkpoint}/sent"
        )
        self._journal.create(sent_schema)
        self._highest_id: int | None = None

    def send(self, confirmed: DataFrame, batch: Batch) -> DataFrame:
        """Store the batch's alerts that pass the cooldown, send notifications and return the alerts."""
        delivery, token = self._delivery, batch.token
        if not self._journal.holds(token):
            self._journal.append(self._decide(confirmed, batch), token)
        sent = self._journal.read_commit(token)
        delivery.alerts.append(align_to_stored_schema(self._layout, sent), token)
        if delivery.outbox is not None and delivery.chat_id:
            delivery.outbox.append(build_notifications(sent, delivery.chat_id), token)
        for sink in delivery.followers:
            sink.append(sent, token)
        return sent

    def _decide(self, confirmed: DataFrame, batch: Batch) -> DataFrame:
        last_id = self._last_used_id()
        expiry_millis = F.unix_millis(add_seconds(self._clock, self._memory_seconds))
        in_cooldown = expiry_millis >= batch.since_millis
        if self._journal.is_fragmented():
            self._journal.replace(self._journal.read().filter(in_cooldown))
        active_cooldowns = self._journal.read().filter(in_cooldown)
        last_sent = get_latest_sent(
            active_cooldowns.join(confirmed, "sensor_id", "semi"), self._clock
        )
        cooldown_seconds = self._delivery.cooldown_seconds
        num_buckets = batch.size // _ALERTS_PER_ID_LANE + 1
        alerts_to_send = apply_cooldown(
            confirmed, self._clock, self._ties, cooldown_seconds, last_sent, batch.size
        )
        return with_alert_ids(
            alerts_to_send, [self._clock, *self._ties], last_id, num_buckets
        )

    def _last_used_id(self) -> int:
        """Return the highest alert ID. Scans the alert table only once; newer IDs are in the journal."""
        table = self._delivery.alerts if self._highest_id is None else self._journal
        self._highest_id = max(self._highest_id or 0, get_max_alert_id(table.read()))
        return self._highest_id
