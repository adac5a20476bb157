"""Edge case tests for alert pages."""

from __future__ import annotations

import pytest

from probewatch import schemas
from probewatch.operators import pages
from probewatch.operators.page_requests import answer_requests
from probewatch.sources.tables import ParquetTable
from tests.builders import T0, make_df
from tests.comparison import assert_rows


@pytest.fixture
def alerts(spark):
    rows = [
        (1, "a", "LOW", 5),
        (2, "", "HIGH", 5),
        (3, "a", "CRITICAL", 1),
        (4, "a", "LOW", None),
    ]
    return make_df(
        spark,
        [(n, s, 20.0, 1.0, severity, t) for n, s, severity, t in rows],
        schemas.ALERT_SCHEMA,
    )


def get_alert_ids(page):
    return [row["alert_id"] for row in page.orderBy("page_position").collect()]


def test_order_and_filters(alerts):
    assert get_alert_ids(pages.get_alert_page(alerts, severity="", sensor_id="")) == [
        4,
        2,
        1,
        3,
    ]
    assert get_alert_ids(pages.get_alert_page(alerts, "LOW", "a", limit=1)) == [4]
    assert get_alert_ids(pages.get_alert_page(alerts, "low")) == []
    assert get_alert_ids(pages.get_sensor_page(alerts, "")) == [2]


def test_limits(alerts):
    assert get_alert_ids(pages.get_alert_page(alerts, limit=0)) == []
    with pytest.raises(ValueError, match="-1 rows"):
        pages.get_alert_page(alerts, limit=-1)


def test_alarm_flag_depends_only_on_page_rows(alerts):
    assert_rows(
        pages.summarize_pages(pages.get_alert_page(alerts, limit=3)),
        [(3, T0 + 5, False)],
    )
    assert_rows(
        pages.summarize_pages(pages.get_alert_page(alerts, limit=0)), [(0, None, False)]
    )


def test_empty_table_returns_zero_counts(alerts):
    severity_filters = ["ALL", "LOW", "MEDIUM", "HIGH", "CRITICAL"]
    assert_rows(
        pages.build_dashboard_summary(alerts.limit(0)),
        [(s, 0, None, False, 0) for s in severity_filters],
    )
    assert pages.count_by_severity_as_map(alerts.limit(0)).collect() == [({}, 0)]


def test_rejected_request_is_reported_without_affecting_others(
    spark, alerts, tmp_path, caplog
):
    requests = make_df(
        spark,
        [(1, 0, None, None, -1), (2, 0, "HIGH", "", None)],
        schemas.ALERT_REQUEST_SCHEMA,
    )
    rejects_table = ParquetTable(spark, str(tmp_path))
    assert_rows(
        answer_requests(requests, alerts, rejects_table).select(
            "request_id", "alert_id"
        ),
        [(2, 2)],
    )
    assert_rows(
        rejects_table.read().select("request_id", "reason"), [(1, "negative row_limit")]
    )
    assert "Refused 1" in caplog.text
