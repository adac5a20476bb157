"""Pages of the latest stored alerts and their dashboard summary metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from probewatch.functions.severity import SEVERITIES, is_critical
from probewatch.operators.skew import top_k

PAGE_LENGTH = 50
DASHBOARD_PAGE_LENGTH = 20
ALL_SEVERITIES = "ALL"


def newest_first() -> list[Column]:
    """Return the page sort order: event time descending (nulls first), then alert id descending."""
    return [F.desc_nulls_first("event_time"), F.desc("alert_id")]


def filter_alerts(
    alerts: DataFrame, severity: str | None = None, sensor_id: str | None = None
) -> DataFrame:
    """Filter alerts by exact severity and sensor id. None or an empty string disables a filter."""
    for name, value in (("severity", severity), ("sensor_id", sensor_id)):
        if value:
            alerts = alerts.filter(F.col(name) == value)
    return alerts


def get_alert_page(
    alerts: DataFrame,
    severity: str | None = None,
    sensor_id: str | None = None,
    limit: int = PAGE_LENGTH,
) -> DataFrame:
    """Return the latest ``limit`` matching alerts, with a 1-based ``page_position``."""
    _check_limit(limit)
    page = (
        filter_alerts(alerts, severity, sensor_id).orderBy(*newest_first()).limit(limit)
    )
    return page.withColumn(
        "page_position", F.row_number().over(Window.orderBy(*newest_first()))
    )


def get_sensor_page(
    alerts: DataFrame, sensor_id: str, limit: int = PAGE_LENGTH
) -> DataFrame:
    """Return the alert page for one sensor. An empty ``sensor_id`` is matched literally."""
    return get_alert_page(alerts.filter(F.col("sensor_id") == sensor_id), limit=limit)


def get_pages_by_sensor(alerts: DataFrame, limit: int = PAGE_LENGTH) -> DataFrame:
    """Return the equivalent of ``get_sensor_page`` for every sensor at once."""
    _check_limit(limit)
    alerts_with_sensor = alerts.filter(F.col("sensor_id").isNotNull())
    return top_k(
        alerts_with_sensor, ["sensor_id"], newest_first(), limit, "page_position"
    )


def count_by_severity(alerts: DataFrame) -> DataFrame:
    """Return the ``alert_count`` for each severity present, including null."""
    return alerts.groupBy("severity").agg(F.count("*").alias("alert_count"))


def count_by_severity_as_map(alerts: DataFrame) -> DataFrame:
    """Return one row with a ``counts`` map keyed by severity, and the ``alert_total``.

    Null severities are counted under the key 'null'.
    """
    counts = count_by_severity(alerts.fillna({"severity": "null"}))
    entries = F.sort_array(F.collect_list(F.struct("severity", "alert_count")))
    return counts.agg(
        F.map_from_entries(entries).alias("counts"),
        F.coalesce(F.sum("alert_count"), F.lit(0)).alias("alert_total"),
    )


def count_critical_alerts(alerts: DataFrame) -> DataFrame:
    """Return one row with ``critical_total``, the all-time count of critical alerts."""
    return alerts.filter(is_critical()).agg(F.count("*").alias("critical_total"))


def summarize_pages(pages: DataFrame, *keys: str) -> DataFrame:
    """Compute each page's ``page_rows``, ``last_alert_time`` and ``page_has_critical`` flag."""
    return pages.groupBy(*keys).agg(
        F.count("page_position").alias("page_rows"),
        F.max("event_time").alias("last_alert_time"),
        (F.count_if(is_critical()) > 0).alias("page_has_critical"),
    )


def get_severity_filter_options(spark: SparkSession) -> DataFrame:
    """Return one row per value of the dashboard's ``severity_filter``."""
    return spark.tvf.explode(F.lit([ALL_SEVERITIES, *SEVERITIES])).toDF(
        "severity_filter"
    )


def explode_by_severity_filter(alerts: DataFrame) -> DataFrame:
    """Explode each alert into one row per matching ``severity_filter``."""
    catch_all_filter = F.array(F.lit(ALL_SEVERITIES))
    matching_filters = F.when(
        F.col("severity").isin(*SEVERITIES),
        F.array_append(catch_all_filter, F.col("severity")),
    ).otherwise(catch_all_filter)
    return alerts.withColumn("severity_filter", F.explode(matching_filters))


def build_dashboard_summary(
    alerts: DataFrame, limit: int = DASHBOARD_PAGE_LENGTH
) -> DataFrame:
    """Return the ``summarize_pages`` metrics per ``severity_filter``, plus ``critical_total``."""
    _check_limit(limit)
    alerts_by_filter = explode_by_severity_filter(alerts)
    pages = top_k(
        alerts_by_filter, ["severity_filter"], newest_first(), limit, "page_position"
    )
    filter_options = get_severity_filter_options(alerts.sparkSession)
    with_empty_pages = pages.unionByName(filter_options, allowMissingColumns=True)
    summaries = summarize_pages(with_empty_pages, "severity_filter")
    return summaries.withColumn(
        "critical_total", count_critical_alerts(alerts).scalar()
    )


def _check_limit(limit: int) -> None:
    if limit < 0:
        raise ValueError(f"A page cannot have {limit} rows")
