"""Process alert page requests in bulk.

Requests are never cross-joined with alerts. An alert can match only four filters (any or its own
severity, any or its own sensor), so it is exploded by filter and equi-joined to the requests.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probewatch.functions.columns import explode_distinct_pair
from probewatch.functions.severity import is_critical
from probewatch.operators.pages import PAGE_LENGTH, newest_first
from probewatch.operators.skew import (
    join_null_safe,
    get_map_side_limit,
    running_max,
    running_sum,
    top_k,
    with_running_aggregates,
)
from probewatch.sources.scratch import stage
from probewatch.sources.tables import Sink

log = logging.getLogger(__name__)

_FILTER_KEYS = ["severity_filter", "sensor_filter"]
_NO_FILTER = ""
_FIRST_TIER_ROWS = 32


def get_rejected_requests(requests: DataFrame) -> DataFrame:
    """Return the requests rejected for a negative ``row_limit``, with a ``reason`` column."""
    return requests.filter(F.col("row_limit") < 0).withColumn(
        "reason", F.lit("negative row_limit")
    )


def answer_requests(
    requests: DataFrame, alerts: DataFrame, reject_sink: Sink | None = None
) -> DataFrame:
    """Return each request's page as rows of ``request_id``, ``page_position`` and alert columns.

    Rejected requests are counted in a warning and appended to ``reject_sink``, if provided.
    """
    limit = F.coalesce("row_limit", F.lit(PAGE_LENGTH))
    max_limit, rejected_count = requests.agg(
        F.max(limit), F.count_if(limit < 0)
    ).first()
    if rejected_count:
        log.warning(
            "Refused %d alert requests for their negative row_limit", rejected_count
        )
    if reject_sink is not None:
        reject_sink.append(get_rejected_requests(requests))

    accepted_requests = _get_accepted_requests(requests).filter(
        F.col("page_length") > 0
    )
    pages = _build_pages(alerts, accepted_requests, max_limit or 0)
    # Include the tier in the join key so that short requests don't each scan a very long page.
    request_tiers = accepted_requests.withColumn(
        "_tier", F.explode(F.sequence(F.lit(0), _position_tier("page_length")))
    )
    return (
        request_tiers.join(
            pages.withColumn("_tier", _position_tier("page_position")),
            [*_FILTER_KEYS, "_tier"],
        )
        .filter(F.col("page_position") <= F.col("page_length"))
        .select("request_id", "page_position", *alerts.columns)
    )


def replay_requests(requests: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return the page summary as of ``requested_at`` for each accepted request.

    Pages are not materialized. Alerts and requests are unioned into one timeline per filter, where
    running aggregates give the number of alerts before each request and since the last critical one.
    """
    accepted_requests = _get_accepted_requests(requests).withColumnRenamed(
        "requested_at", "at"
    )
    alert_events = _explode_by_filter(
        alerts.filter(F.col("event_time").isNotNull()), accepted_requests
    ).select(
        *_FILTER_KEYS,
        F.col("event_time").alias("at"),
        "alert_id",
        is_critical().alias("critical"),
    )
    is_alert = F.col("alert_id").isNotNull()
    timeline = with_running_aggregates(
        alert_events.unionByName(accepted_requests, allowMissingColumns=True),
        _FILTER_KEYS,
        ["at", F.asc_nulls_last("alert_id"), "request_id"],
        alerts_seen=running_sum(is_alert.cast("long")),
        last_alert_time=running_max(F.when(is_alert, F.col("at"))),
        last_critical=running_max(F.when(F.col("critical"), F.col("alerts_seen"))),
    )
    page_has_critical = F.col("alerts_seen") - F.col("last_critical") < F.col(
        "page_length"
    )
    return timeline.filter(~is_alert).select(
        "request_id",
        F.least("alerts_seen", "page_length").alias("page_rows"),
        F.when(F.col("page_length") > 0, F.col("last_alert_time")).alias(
            "last_alert_time"
        ),
        F.coalesce(page_has_critical, F.lit(False)).alias("page_has_critical"),
    )


def _get_accepted_requests(requests: DataFrame) -> DataFrame:
    return requests.select(
        "request_id",
        "requested_at",
        F.coalesce("severity", F.lit(_NO_FILTER)).alias("severity_filter"),
        F.coalesce("sensor_id", F.lit(_NO_FILTER)).alias("sensor_filter"),
        F.coalesce("row_limit", F.lit(PAGE_LENGTH)).alias("page_length"),
    ).filter(F.col("page_length") >= 0)


def _build_pages(alerts: DataFrame, requests: DataFrame, max_limit: int) -> DataFrame:
    """Return the latest alerts per filter. Only filters with a very long page need a full sort."""
    map_side_limit = min(max_limit, get_map_side_limit(alerts.sparkSession))
    pages = top_k(
        _explode_by_filter(alerts, requests),
        _FILTER_KEYS,
        newest_first(),
        map_side_limit,
        "page_position",
    )
    if map_side_limit == max_limit:
        return pages
    long_page_filters = stage(
        requests.filter(F.col("page_length") > map_side_limit)
        .select(*_FILTER_KEYS)
        .distinct()
    )
    matching_alerts = _explode_by_filter(alerts, long_page_filters).join(
        long_page_filters, _FILTER_KEYS, "semi"
    )
    long_pages = top_k(
        matching_alerts, _FILTER_KEYS, newest_first(), max_limit, "page_position"
    )
    return pages.unionByName(long_pages.filter(F.col("page_position") > map_side_limit))


def _explode_by_filter(alerts: DataFrame, requests: DataFrame) -> DataFrame:
    """Explode each alert into one row per matching filter, skipping unrequested sensor filters."""
    requested_sensors = requests.select(
        "sensor_filter", F.col("sensor_filter").alias("sensor_id")
    ).distinct()
    return (
        join_null_safe(alerts, requested_sensors, ["sensor_id"], "left")
        .withColumn(
            "severity_filter",
            explode_distinct_pair(F.lit(_NO_FILTER), F.col("severity")),
        )
        .withColumn(
            "sensor_filter",
            explode_distinct_pair(F.lit(_NO_FILTER), F.col("sensor_filter")),
        )
    )


def _position_tier(position_col: str) -> Column:
    """Return tier 0 for a page's first rows, increasing by one each time the position doubles."""
    return F.greatest(
        F.lit(0), F.ceil(F.log2(F.col(position_col) / _FIRST_TIER_ROWS)).cast("int")
    )
