"""Tests for tables, topics and scratch storage. Kafka and JDBC calls are mocked."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from probewatch.sources.locations import open_table, open_topic
from probewatch.sources.scratch import released_stages, create_scratch_folder, stage
from probewatch.sources.tables import ParquetTable, read_parquet
from probewatch.sources.topics import NEWEST
from tests.builders import T0, make_df
from tests.comparison import assert_rows

SCHEMA = "value int, part string"


@pytest.fixture
def saved(monkeypatch):
    writes = []
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer, **options: writes.append((writer._df, options)),
    )
    return writes


def test_append_with_same_token_is_idempotent(spark, tmp_path):
    for token in ("a_1", "a_11", "a_1"):
        ParquetTable(spark, str(tmp_path)).append(
            make_df(spark, [(1, token)], SCHEMA), token
        )
    assert_rows(
        read_parquet(spark, str(tmp_path), "part string"), [("a_1",), ("a_11",)]
    )


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path))
    table.append(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(100).filter(F.assert_true(F.col("id") < 99).isNull()), "retry"
        )
    assert_rows(table.read(), [(0,), (1,)])
    table.replace(table.read().filter("id = 1"), "retry")
    assert_rows(table.read(), [(1,)])


def test_unversioned_files_require_explicit_replace(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path), mode="append")
    table = ParquetTable(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        table.append(spark.range(1))
    table.replace(spark.range(1))
    assert_rows(read_parquet(spark, table.path, "id bigint"), [(0,)])


def test_partition_overwrite_preserves_other_partitions(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path), partition_by="part")
    table.create(SCHEMA)
    assert_rows(table.read(), [])
    table.append(make_df(spark, [(1, "a"), (1, "b"), (1, "c"), (1, None)], SCHEMA))
    table.replace_partitions(make_df(spark, [(2, "a")], SCHEMA), also_empty=["b"])
    table.append(make_df(spark, [(3, "a")], SCHEMA))
    assert_rows(
        ParquetTable(spark, str(tmp_path)).read(),
        [(2, "a"), (3, "a"), (1, "c"), (1, None)],
    )


def test_cleanup_only_deletes_versions_from_current_run(spark, tmp_path):
    ParquetTable(spark, str(tmp_path)).replace(spark.range(1), "earlier")
    table = ParquetTable(spark, str(tmp_path))
    for version in range(4):
        table.replace(spark.range(version), f"own{version}")
    tokens_on_disk = sorted(
        path.name.split("-")[-1] for path in tmp_path.glob("commit=*")
    )
    assert tokens_on_disk == ["earlier", "own2", "own3"]
    assert [path.split("-")[-1] for path in table.hidden_folders()] == [
        "earlier",
        "own2",
    ]


def test_scratch_folder_is_under_checkpoint_dir(spark):
    folder = create_scratch_folder(spark, "test")
    assert folder.startswith(
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


def test_data_staged_in_context_is_deleted_on_exit(spark):
    outer_df = stage(spark.range(3))
    with released_stages():
        inner_file = Path(stage(spark.range(3)).inputFiles()[0].removeprefix("file://"))
        assert inner_file.exists()
    assert not inner_file.exists()
    assert outer_df.count() == 3


def test_kafka_records_round_trip(spark, configure, monkeypatch, saved):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    records = make_df(spark, [(b"k", b"a", 0, 1, 30), (None, b"b", 1, 1, 31)], schema)
    load_calls = []
    monkeypatch.setattr(
        DataStreamReader, "load", lambda _, **kw: load_calls.append(kw) or records
    )
    configure("spark.probewatch.kafka.maxOffsetsPerTrigger", 500)
    topic = open_topic(spark, "kafka://one:9092,two:9092/alerts")
    stream = topic.stream(NEWEST)
    topic.append(stream)

    base_options = {
        "format": "kafka",
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "maxOffsetsPerTrigger": "500",
    }
    assert load_calls == [
        {**base_options, "subscribe": "alerts", "startingOffsets": "latest"}
    ]
    assert_rows(
        stream,
        [(65536, T0 + 30, "k", b"a", T0 + 20), (65537, T0 + 31, None, b"b", T0 + 21)],
    )
    [(published_df, write_options)] = saved
    assert write_options == {**base_options, "topic": "alerts"}
    assert_rows(published_df.select("key", "value"), [("k", b"a"), (None, b"b")])


def test_append_aligns_to_existing_jdbc_schema(spark, configure, monkeypatch, saved):
    existing_df = make_df(spark, [], "id int, reading int, time timestamp")
    monkeypatch.setattr(DataFrameReader, "load", lambda _, **kw: existing_df)
    # Dummy username for this test.
    configure("spark.probewatch.jdbc.user", "example")
    configure("spark.probewatch.jdbcColumn.value", "reading")
    table = open_table(spark, "jdbc:postgresql://host/db#alerts")
    table.append(
        make_df(
            spark, [(7, 0, 1)], "value int, event_time timestamp, message_id bigint"
        )
    )

    (_, create_options), (inserted_df, insert_options) = saved
    assert (create_options["mode"], insert_options["mode"]) == ("ignore", "append")
    assert (
        insert_options.items()
        >= {
            "url": "jdbc:postgresql://host/db",
            "dbtable": "alerts",
            "user": "example",
        }.items()
    )
    assert sorted(inserted_df.columns) == ["reading", "time"]
    assert_rows(inserted_df.select("reading", "time"), [(7, T0)])
    with pytest.raises(ValueError, match="no column for .'part'"):
        table.append(make_df(spark, [(7, "x")], SCHEMA))


def test_append_aligns_to_existing_parquet_schema(spark, tmp_path):
    existing_df = make_df(spark, [(0, "old")], "time timestamp, note string")
    ParquetTable(spark, str(tmp_path)).append(existing_df)
    table = open_table(spark, str(tmp_path))
    table.append(make_df(spark, [(1, 9)], "event_time timestamp, message_id bigint"))
    assert_rows(
        table.read().select("event_time", "note"), [(T0, "old"), (T0 + 1, None)]
    )
    with pytest.raises(ValueError, match="no column for .'humidity'"):
        table.create(make_df(spark, [], "event_time timestamp, humidity double").schema)
