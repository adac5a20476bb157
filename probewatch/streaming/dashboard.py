"""Dashboard metrics maintained incrementally, without rescanning the alert table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from probewatch.functions.severity import is_critical
from probewatch.operators.pages import (
    DASHBOARD_PAGE_LENGTH,
    get_severity_filter_options,
    explode_by_severity_filter,
)
from probewatch.operators.skew import top_k
from probewatch.sources.tables import ParquetTable, Sink, Table


class LiveDashboard(Sink):
    """Sink that maintains each severity filter's counts and page in a five-row summary table.

    Intended for ``DeliveryConfig.followers``. Among alerts with the same event time, those sent
    after the initial load rank first, ordered by message ID.
    """

    def __init__(
        self, alerts: Table, summary: ParquetTable, limit: int = DASHBOARD_PAGE_LENGTH
    ):
        self._alerts = alerts
        self._summary = summary
        self._limit = limit

    def create(self, schema: StructType) -> None:
        """Initialise the summary from existing alerts, unless a previous run already did."""
        if not self._summary.count_commits("*"):
            initial_summary = self._summarised(
                self._alerts.read(), "alert_id", is_new=False
            )
            filter_options = get_severity_filter_options(self._summary.spark)
            self._summary.replace(
                self._merged(initial_summary.unionByName(filter_options, True))
            )

    def append(self, df: DataFrame, token: str | None = None) -> None:
        """Merge newly sent alerts into the summary. Idempotent per token."""
        batch_summary = self._summarised(df, "message_id", is_new=True)
        self._summary.replace(
            self._merged(batch_summary.unionByName(self._summary.read(), True)), token
        )

    def _summarised(
        self, alerts: DataFrame, tiebreaker: str, is_new: bool
    ) -> DataFrame:
        entry = F.struct(
            F.col("event_time").isNull().alias("untimed"),
            "event_time",
            F.lit(is_new).alias("is_new"),
            F.col(tiebreaker).alias("tie"),
            F.coalesce(is_critical(), F.lit(False)).alias("critical"),
        )
        entries = explode_by_severity_filter(alerts).select(
            "severity_filter", entry.alias("entry")
        )
        top_entries = top_k(
            entries, ["severity_filter"], [F.desc("entry")], self._limit, "position"
        )
        counts = entries.groupBy("severity_filter").agg(
            F.count("*").alias("alert_count"),
            F.count_if("entry.is_new").alias("new_alerts"),
        )
        pages = top_entries.select("severity_filter", F.array("entry").alias("page"))
        return counts.unionByName(pages, allowMissingColumns=True)

    def _merged(self, partial_summaries: DataFrame) -> DataFrame:
        page = F.slice(
            F.sort_array(F.flatten(F.collect_list("page")), asc=False), 1, self._limit
        )
        return partial_summaries.groupBy("severity_filter").agg(
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("alert_count", "new_alerts")
            ),
            F.size(page).cast("long").alias("page_rows"),
            F.array_max(page["event_time"]).alias("last_alert_time"),
            F.array_contains(page["critical"], True).alias("page_has_critical"),
            page.alias("page"),
        )
