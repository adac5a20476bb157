"""Analyze stored alerts: reconciliation, surrounding readings, incidents and noisiest sensors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from probewatch.functions.columns import finite_or_null, is_finite
from probewatch.functions.severity import is_critical, severity_name, severity_rank
from probewatch.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    floor_time,
    seconds_between,
)
from probewatch.operators.scoring import filter_keyed_readings, filter_usable_readings
from probewatch.operators.skew import (
    join_summary,
    running_max,
    top_k,
    with_running_aggregates,
)

_SENSOR_TIME_KEYS = ["sensor_id", "event_time"]


def reconcile_alerts(alerts: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the count and mean humidity of the readings that match each alert.

    The join keys are sensor, event time and temperature. ``match_status`` is matched, repeated or
    orphan, or incomplete if the alert is missing a join key.
    """
    join_keys = [*_SENSOR_TIME_KEYS, "temperature"]
    matched_readings = join_summary(
        filter_usable_readings(readings),
        alerts.select(*join_keys).distinct(),
        join_keys,
        "semi",
    )
    match_stats = matched_readings.groupBy(*join_keys).agg(
        F.count("*").alias("matching_rows"),
        F.avg(finite_or_null("humidity")).alias("humidity"),
    )
    has_sensor_and_time = (
        F.col("sensor_id").isNotNull() & F.col("event_time").isNotNull()
    )
    match_count = F.coalesce("matching_rows", F.lit(0))
    status = (
        F.when(match_count > 1, "repeated")
        .when(match_count == 1, "matched")
        .when(has_sensor_and_time & is_finite("temperature"), "orphan")
        .otherwise("incomplete")
    )
    return join_summary(alerts, match_stats, join_keys).select(
        "alert_id",
        status.alias("match_status"),
        match_count.alias("matching_rows"),
        "humidity",
    )


def compute_alert_context(
    alerts: DataFrame, readings: DataFrame, window_seconds: int = 60
) -> DataFrame:
    """Summarize the sensor's temperatures before and after each alert, including their peak.

    Time is bucketed into periods of ``window_seconds``, so the window on each side of an alert
    spans the end of one period and the start of the next. Readings are aggregated per timestamp,
    and each segment is looked up in forward or backward running aggregates. The cost is linear
    regardless of the sensor's reading rate.
    """
    window_micros = window_seconds * MICROS_PER_SECOND
    time_micros = F.unix_micros("event_time")
    period = time_micros - F.pmod(time_micros, window_micros)
    reading_stats = (
        filter_usable_readings(readings)
        .groupBy("sensor_id", period.alias("period"), time_micros.alias("at"))
        .agg(
            F.count("*").alias("readings"),
            F.sum("temperature").alias("total"),
            F.max("temperature").alias("peak"),
        )
    )

    def build_segment(
        side: str, period_offset: int, offset_micros: int, to_end: bool
    ) -> Column:
        return F.struct(
            F.lit(side).alias("side"),
            (period + period_offset * window_micros).alias("period"),
            (time_micros + offset_micros).alias("at"),
            F.lit(to_end).alias("to_end"),
        )

    segments = F.array(
        build_segment("before", -1, -window_micros, to_end=True),
        build_segment("before", 0, -1, to_end=False),
        build_segment("peak", 0, 0, to_end=False),
        build_segment("after", 0, 1, to_end=True),
        build_segment("after", 1, window_micros, to_end=False),
    )
    alert_segments = (
        filter_keyed_readings(alerts)
        .select(*_SENSOR_TIME_KEYS)
        .distinct()
        .select("*", F.inline(segments))
    )
    window = Window.partitionBy("sensor_id", "period")

    def accumulate(aggregate: Column) -> Column:
        backwards = aggregate.over(window.orderBy(F.desc("at")))
        return F.when(F.col("to_end"), backwards).otherwise(
            aggregate.over(window.orderBy("at"))
        )

    def aggregate_side(name: str) -> list[Column]:
        on_side = F.col("side") == name
        count, total = (F.sum(F.when(on_side, F.col(c))) for c in ("readings", "total"))
        return [count.alias(f"{name}_count"), (total / count).alias(f"{name}_mean")]

    agg_funcs = {"readings": F.sum, "total": F.sum, "peak": F.max}
    context = (
        reading_stats.unionByName(alert_segments, allowMissingColumns=True)
        .select(
            *_SENSOR_TIME_KEYS,
            "side",
            *(
                accumulate(agg_func(name)).alias(name)
                for name, agg_func in agg_funcs.items()
            ),
        )
        .filter(F.col("side").isNotNull())
        .groupBy(*_SENSOR_TIME_KEYS)
        .agg(
            *aggregate_side("before"),
            *aggregate_side("after"),
            F.max("peak").alias("peak_temp"),
        )
    )
    per_alert = join_summary(
        alerts.select("alert_id", *_SENSOR_TIME_KEYS), context, _SENSOR_TIME_KEYS
    )
    return per_alert.drop(*_SENSOR_TIME_KEYS).fillna(
        {"before_count": 0, "after_count": 0}
    )


def sessionize_alerts(alerts: DataFrame, gap_seconds: int = 300) -> DataFrame:
    """Group each sensor's alerts into incidents, splitting at gaps longer than ``gap_seconds``."""
    ranked = alerts.select(
        *_SENSOR_TIME_KEYS, "alert_id", severity_rank().alias("rank")
    ).dropna()
    continues_session = (
        seconds_between("previous.event_time", "event_time") <= gap_seconds
    )
    sessionized = with_running_aggregates(
        ranked,
        ["sensor_id"],
        ["event_time", "alert_id"],
        previous=running_max(
            F.struct("event_time", "alert_id", "rank"), include_current=False
        ),
        episode_start=running_max(
            F.when(continues_session, None).otherwise(F.col("event_time"))
        ),
    )
    return sessionized.groupBy("sensor_id", "episode_start").agg(
        F.max("event_time").alias("episode_end"),
        F.count("*").alias("alert_count"),
        severity_name(F.max("rank")).alias("peak_severity"),
        F.count_if(continues_session & (F.col("rank") > F.col("previous.rank"))).alias(
            "escalations"
        ),
    )


def rank_noisiest_sensors(alerts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` sensors by alert count per UTC hour, with their share of its alerts."""
    counts = (
        filter_keyed_readings(alerts)
        .groupBy(floor_time("event_time", HOUR).alias("hour_start"), "sensor_id")
        .agg(
            F.count("*").alias("alert_count"),
            F.count_if(is_critical()).alias("critical_count"),
        )
    )
    order = [F.desc("alert_count"), F.desc("critical_count"), "sensor_id"]
    top_sensors = top_k(counts, ["hour_start"], order, top_n, "sensor_rank")
    totals = counts.groupBy("hour_start").agg(F.sum("alert_count").alias("hour_total"))
    return join_summary(top_sensors, totals, ["hour_start"]).select(
        "hour_start",
        "sensor_rank",
        "sensor_id",
        "alert_count",
        "critical_count",
        (F.col("alert_count") / F.col("hour_total")).alias("hour_share"),
    )
