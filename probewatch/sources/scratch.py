"""Scratch space on shared cluster storage, where intermediate results survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from probewatch.session import get_unset_defaults, temporary_settings
from probewatch.sources.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Upstream shuffle files are never read again once the output is written.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_RUN_ID = f"probewatch-{uuid.uuid4().hex}"
_stages_to_release: ContextVar[list[Folder] | None] = ContextVar(
    "stages_to_release", default=None
)


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder that is deleted on application exit, and return its path."""
    run_folder = Folder(spark, f"{_get_shared_folder(spark)}/{_RUN_ID}")
    name = f"{prefix}-{uuid.uuid4().hex}"
    run_folder.make(name)
    run_folder.remove_on_exit()
    return run_folder.child(name)


def stage(rows: DataFrame) -> DataFrame:
    """Eagerly materialize the rows to scratch Parquet files and return a scan of those files.

    This truncates lineage and gives downstream queries column pruning and accurate size
    statistics for join planning.
    """
    folder = Folder(
        rows.sparkSession, create_scratch_folder(rows.sparkSession, "stage")
    )
    if (staged_folders := _stages_to_release.get()) is not None:
        staged_folders.append(folder)
    return _write_and_read_back(rows, folder)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a large DataFrame like ``stage``, deleting its files when the block exits."""
    folder = Folder(
        rows.sparkSession, create_scratch_folder(rows.sparkSession, "stage")
    )
    try:
        yield _write_and_read_back(rows, folder)
    finally:
        folder.remove()


@contextmanager
def released_stages() -> Iterator[None]:
    """Delete data staged in the block on exit. Long-running jobs need this to bound storage use."""
    staged_folders: list[Folder] = []
    reset_token = _stages_to_release.set(staged_folders)
    try:
        yield
    finally:
        _stages_to_release.reset(reset_token)
        for folder in staged_folders:
            folder.remove()


def _write_and_read_back(rows: DataFrame, folder: Folder) -> DataFrame:
    spark = rows.sparkSession
    with temporary_settings(spark, get_unset_defaults(spark, _SHUFFLE_CLEANUP_CONF)):
        rows.write.mode("append").parquet(folder.path)
    return spark.read.schema(rows.schema).parquet(folder.path)


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="probewatch-"))
    return sc.getCheckpointDir()
