"""Test the CLI end to end, with stages connected through topics as in a deployment."""

from __future__ import annotations

import pytest

from probewatch.cli import build_parser, main
from probewatch.plans import sql
from probewatch.sources.tables import ParquetTable
from tests.builders import T0, AppendableTopic, reading_payload
from tests.comparison import assert_rows, assert_same_table, run_sql


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to the test's temporary directory."""
    return lambda line: main(line.replace("@", f"{tmp_path}/").split())


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name: ParquetTable(spark, str(tmp_path / name)).read()


def test_end_to_end_from_raw_messages_to_retrained_model(
    spark, tmp_path, run, stored, capsys
):
    readings = [(1, 20.0), (10, 22.0), (20, 24.0), (30, 30.0), (40, "warm"), (95, 21.0)]
    AppendableTopic(spark, tmp_path / "raw").receive(
        *((t, reading_payload("a", t, v)) for t, v in readings)
    )
    run("forward --source @raw --topic @valid --rejects @rejects --checkpoint @1")
    run(
        "monitor --source @valid --readings @readings --topic @candidates --checkpoint @2"
    )
    run(
        "consume --source @candidates --alerts @alerts --model @model --outbox @outbox "
        "--chat-id room --checkpoint @3"
    )
    assert [stored(name).count() for name in ("rejects", "readings", "outbox")] == [
        1,
        5,
        2,
    ]
    assert_rows(
        stored("alerts").select("event_time", "severity"),
        [(T0 + 1, "MEDIUM"), (T0 + 30, "CRITICAL")],
    )

    run("retrain --alerts @alerts --model @model --trees 5")
    assert stored("model").filter("node_depth = 0").count() == 5
    run("expire --folder @readings --summaries @hourly --cutoff 2025-03-05")
    assert stored("readings").isEmpty()
    assert_rows(stored("hourly").select("hour_start", "reading_count"), [(T0, 5)])
    run("show-alerts --alerts @alerts --limit 1")
    assert "CRITICAL" in capsys.readouterr().out
    run("show-dashboard --alerts @alerts")
    assert "{CRITICAL -> 1, MEDIUM -> 1}" in capsys.readouterr().out
    run("show-superseded --folder @readings")
    assert "reading_date=2025-03-04" in capsys.readouterr().out
    run("restate --source @valid --folder @final --table @corrections")
    assert (stored("final").count(), stored("corrections").count()) == (3, 0)


@pytest.mark.parametrize(
    ("command", "column"),
    [
        ("store --readings @out", "reading_date"),
        ("store-distinct --readings @out --start latest", "reading_date"),
        ("run-all --rejects @a --readings @b --topic @c --alerts @out", "alert_id"),
        ("aggregate --table @out --window 60 --slide 20", "stddev_temp"),
        ("store-anomalies --table @out --threshold 2.5", "z_score"),
        ("consume --alerts @a --outcomes @b --figures @out", "page_has_critical"),
        ("upsert-windows --folder @out", "last_arrived_at"),
        ("upsert-status --folder @out", "last_time"),
        ("count-alerts --folder @out", "alert_count"),
        ("watch-silence --table @out", "resumed_at"),
        ("watch-spikes --table @out", "spike"),
        ("join-humidity --reading-source @quiet --table @out", "humidity"),
    ],
)
def test_stream_creates_output_before_first_message(
    tmp_path, run, stored, command, column
):
    (tmp_path / "quiet").mkdir()
    run(f"{command} --source @quiet --checkpoint @progress")
    assert column in stored("out").columns


def test_batch_commands(data_root, run, stored):
    data_dir = f"{data_root}/sf0.001"
    run(
        f"import-readings --readings {data_dir}/sensor_readings.parquet --folder @readings"
    )
    run(
        f"backfill --source {data_dir}/device_messages.parquet --folder @readings --quarantine @bad"
    )
    loaded_count = stored("readings").count()
    run(f"merge --source {data_dir}/reading_messages.parquet --folder @readings")
    run("compact --readings @readings --folder @compacted --quarantine @unplaced")
    total_copies = stored("compacted").groupBy().sum("copies").first()[0]
    assert (
        total_copies + stored("unplaced").count()
        == stored("readings").count()
        > loaded_count
        > 0
    )
    run("merge-files --folder @readings")
    run("compact --readings @readings --folder @readings --quarantine @set_aside")
    assert stored("readings").count() == stored("compacted").count()

    run(f"import-alerts --alerts {data_dir}/sensor_alerts.parquet --folder @live")
    imported_count = stored("live").count()
    run(f"resume --source {data_dir}/alert_messages.parquet --alerts @live")
    sent_alerts = run_sql(sql.load_statement("resume_consumer_from_store"), data_dir)
    assert stored("live").count() == imported_count + len(sent_alerts)

    run(f"dedupe-alerts --alerts {data_dir}/sensor_alerts.parquet --folder @alerts")
    assert_same_table(
        stored("alerts"), run_sql(sql.load_statement("dedupe_stored_alerts"), data_dir)
    )
    run(
        f"predict --requests {data_dir}/predict_requests.parquet --output @verdicts "
        f"--model {data_dir}/forest_nodes.parquet"
    )
    expected = run_sql(sql.load_statement("answer_predict_requests"), data_dir)
    assert_same_table(stored("verdicts").select(*expected.column_names), expected)


def test_query_writes_result_to_table(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    main(
        [
            "query",
            "--name",
            "severity_counts",
            "--data-dir",
            data_dir,
            "--output",
            str(tmp_path),
        ]
    )
    expected = run_sql(sql.load_statement("severity_counts"), data_dir)
    assert_same_table(ParquetTable(spark, str(tmp_path)).read(), expected)
    with pytest.raises(SystemExit, match="detect_alerts"):
        main(["query", "--name", "unknown", "--data-dir", data_dir])


def test_help_lists_query_descriptions(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["query", "--help"])
    assert (
        "latest_alerts\n      The 50 newest stored alerts." in capsys.readouterr().out
    )


def test_stream_requires_checkpoint(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["preview", "--source", "somewhere"])
    assert "--checkpoint" in capsys.readouterr().err
