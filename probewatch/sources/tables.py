"""Parquet tables with atomic, idempotent writes.

Spark writes to a staging folder, which is then renamed to ``commit=<version>-<kind>-<token>``.
Readers never see partial writes, and a rerun skips any write whose idempotency token is already
committed. Overwrites never delete data from an earlier run: a newer commit only supersedes it.
One job may append concurrently with one other job that rewrites. Like a streaming checkpoint, a
table requires a file system with atomic renames.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterable
from typing import Protocol
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from probewatch.sources.files import Folder
from probewatch.sources.layouts import to_canonical_names

_METADATA_FILE = "_table.json"
_APPEND = "append"
_REPLACE = "replace"
_PATCH = "patch"
_MOST_FRAGMENTS = 16


class Sink(Protocol):
    """A destination that jobs can append rows to."""

    def create(self, schema: StructType) -> None:
        """Initialize the sink for this schema. No-op if it is already initialized."""

    def append(self, rows: DataFrame, token: str | None = None) -> None:
        """Append rows. Writes with the same idempotency token must contain the same rows."""

    def holds(self, token: str) -> bool:
        """Return whether the write with this token is known to be committed."""
        return False


class Table(Sink, Protocol):
    """A sink that can be read back."""

    def read(self) -> DataFrame:
        """Read the table's current rows."""


class ParquetTable(Table):
    """A table stored as a folder of Parquet commits, optionally partitioned by one column."""

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._partition_by = partition_by
        self._schema: StructType | None = None
        self._own_commits: set[str] = set()

    @property
    def path(self) -> str:
        """The table's root path."""
        return self._folder.path

    @property
    def partition_by(self) -> str | None:
        """The partition column. An existing table keeps the one it was created with."""
        self._load_definition()
        return self._partition_by

    def exists(self) -> bool:
        """Return whether the table has been created."""
        self._load_definition()
        return self._schema is not None

    def create(self, schema: StructType | str) -> None:
        """Create an empty table if it does not exist."""
        if self.exists():
            return
        if self._folder.last_match("[!_.]*"):
            raise FileExistsError(
                f"{self.path} holds files that a new table there would hide"
            )
        self._define(StructType.fromDDL(schema) if isinstance(schema, str) else schema)

    def version(self) -> str:
        """Return the current table version. Later versions sort after it."""
        latest_commit = self._folder.last_match("commit=*")
        return _parse_commit_version(latest_commit) if latest_commit else _version(0, 0)

    def is_read_by(self, rows: DataFrame) -> bool:
        """Return whether any input file of ``rows`` belongs to this table."""
        return bool(self._versions_in(rows))

    def version_read_by(self, rows: DataFrame) -> str:
        """Return the latest version that ``rows`` reads files from, or else the current version."""
        return max(self._versions_in(rows), default=None) or self.version()

    def read(self, version: str | None = None) -> DataFrame:
        """Read the table as of ``version``, defaulting to the current version."""
        if not self.exists():
            raise FileNotFoundError(f"No table at {self.path}")
        return self._scan(self._live_and_hidden(version)[0])

    def read_commit(self, token: str) -> DataFrame:
        """Read the rows committed with this token."""
        return self._scan(self._folder.glob(f"commit=*-{token}"))

    def is_fragmented(self) -> bool:
        """Return whether the table has enough active folders to benefit from compaction."""
        return len(self._live_and_hidden()[0]) > _MOST_FRAGMENTS

    def append(self, rows: DataFrame, token: str | None = None) -> None:
        """Append rows, unless a write with this token has already been committed."""
        self._commit(rows, _APPEND, token)

    def replace(
        self, rows: DataFrame, token: str | None = None, version: str | None = None
    ) -> None:
        """Overwrite the table as of ``version``, preserving later appends.

        ``version`` defaults to the version that ``rows`` reads, or to the current version if
        ``rows`` does not read this table.
        """
        self._commit(rows, _REPLACE, token, (), version or self.version_read_by(rows))

    def replace_partitions(
        self,
        rows: DataFrame,
        token: str | None = None,
        also_empty: Iterable[str] = (),
        version: str | None = None,
    ) -> None:
        """Overwrite the partitions present in ``rows`` and those listed in ``also_empty``.

        As with ``replace``, rows appended after ``version`` are preserved.
        """
        if self.partition_by is None:
            raise ValueError(f"The table at {self.path} is not partitioned")
        self._commit(
            rows, _PATCH, token, also_empty, version or self.version_read_by(rows)
        )

    def holds(self, token: str) -> bool:
        """Return whether a write with this token has been committed."""
        return self.count_commits(token) > 0

    def count_commits(self, token_pattern: str) -> int:
        """Count the commits whose token matches the pattern, where ``*`` is a wildcard."""
        return len(self._folder.glob(f"commit=*-{token_pattern}"))

    def hidden_folders(self) -> list[str]:
        """List folders superseded by newer commits, for the table's owner to archive or delete."""
        return [self._folder.child(name) for name in self._live_and_hidden()[1]]

    def free_hidden(self) -> None:
        """Delete the superseded folders that were written by this instance."""
        for name in self._live_and_hidden()[1]:
            if name.partition("/")[0] in self._own_commits:
                self._folder.remove(name)
                self._own_commits.discard(name)

    def _versions_in(self, rows: DataFrame) -> set[str]:
        prefix = f"{urlsplit(self._folder.uri()).path}/commit="
        paths = (urlsplit(file).path for file in rows.inputFiles())
        return {
            _parse_commit_version(path.removeprefix(prefix))
            for path in paths
            if path.startswith(prefix)
        }

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return empty_dataframe(self.spark, self._schema)
        reader = self.spark.read.schema(self._schema).option("basePath", self.path)
        return reader.parquet(*map(self._folder.child, folders)).select(
            *self._schema.names
        )

    def _define(self, schema: StructType) -> None:
        fields = [StructField(field.name, field.dataType) for field in schema]
        nullable_schema = StructType(fields).toNullable()
        metadata = {
            "schema": nullable_schema.jsonValue(),
            "partition_by": self._partition_by,
        }
        self._folder.write_text(_METADATA_FILE, json.dumps(metadata))
        self._schema = nullable_schema

    def _load_definition(self) -> None:
        if self._schema is None and self._folder.exists(_METADATA_FILE):
            metadata = json.loads(self._folder.read_text(_METADATA_FILE))
            self._schema = StructType.fromJson(metadata["schema"])
            self._partition_by = metadata["partition_by"]

    def _commit(
        self,
        rows: DataFrame,
        kind: str,
        token: str | None,
        also_empty: Iterable[str] = (),
        version: str | None = None,
    ) -> None:
        token = token or uuid.uuid4().hex
        if not re.fullmatch(r"\w+", token, re.ASCII):
            raise ValueError(
                f"A token holds only letters, digits and underscores, got {token!r}"
            )
        if self.holds(token):
            return
        if kind == _REPLACE and not self.exists():
            self._define(rows.schema)
        self.create(rows.schema)
        staging_name = f"_draft-{uuid.uuid4().hex}"
        writer = rows.select(*self._schema.names).to(self._schema).write
        writer.parquet(self._folder.child(staging_name), partitionBy=self._partition_by)
        for partition_value in also_empty:
            self._folder.make(f"{staging_name}/{self._partition_by}={partition_value}")

        append_count, rewrite_count = map(int, (version or self.version()).split("."))
        next_version = (
            _version(append_count + 1, 0)
            if kind == _APPEND
            else _version(append_count, rewrite_count + 1)
        )
        commit_name = f"commit={next_version}-{kind}-{token}"
        if kind != _APPEND and len(self._own_commits) > 1:
            # Clean up before committing so the version being replaced stays available to readers.
            self.free_hidden()
        self._folder.rename(staging_name, commit_name)
        self._own_commits.add(commit_name)

    def _live_and_hidden(
        self, version: str | None = None
    ) -> tuple[list[str], list[str]]:
        version = version or self.version()

        def list_committed_folders(pattern: str) -> list[str]:
            return [
                name
                for name in self._folder.glob(pattern)
                if _parse_commit_version(name) <= version
            ]

        base_commit = max(list_committed_folders(f"commit=*-{_REPLACE}-*"), default="")
        pattern = f"commit=*/{self.partition_by}=*" if self.partition_by else "commit=*"
        folders = {
            name: name.partition("/")[::2] for name in list_committed_folders(pattern)
        }
        latest_patches = {
            partition: commit
            for commit, partition in folders.values()
            if f"-{_PATCH}-" in commit
        }
        active, superseded = [], []
        for name, (commit, partition) in folders.items():
            (
                active
                if commit >= max(base_commit, latest_patches.get(partition, ""))
                else superseded
            ).append(name)
        return active, superseded


class MergeOnReadTable(ParquetTable):
    """A table with one row per key, where upserts are appended as deltas and merged on read.

    ``merge`` must reduce any number of rows per key to one, regardless of their order. Once
    enough deltas accumulate, they are compacted into a single commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, path)
        self._merge = merge
        self.create(schema)

    def read(self, version: str | None = None) -> DataFrame:
        """Read the merged row for each key. Filters on the key are pushed down to the file scan."""
        return self._merge(super().read(version))

    def rows_for(self, keys: DataFrame) -> DataFrame:
        """Return the current rows for the given keys."""
        return self._merge(super().read().join(keys.distinct(), keys.columns, "semi"))

    def append(self, rows: DataFrame, token: str | None = None) -> None:
        """Upsert rows. Idempotency is guaranteed only for the most recent token."""
        if token and self.holds(token):
            return
        if self.is_fragmented():
            self.replace(self.read(), version=self.version())
        super().append(self._merge(rows), token)


def _version(append_count: int, rewrite_count: int) -> str:
    return f"{append_count:010d}.{rewrite_count:010d}"


def _parse_commit_version(folder: str) -> str:
    return folder.removeprefix("commit=").partition("-")[0]


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame the optimizer knows is empty, so it can eliminate joins against it."""
    select_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.sql(f"SELECT {', '.join(select_exprs)} LIMIT 0")


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the columns in ``schema`` from a ``ParquetTable`` or plain Parquet files."""
    table = ParquetTable(spark, path)
    if table.exists():
        column_names = StructType.fromDDL(schema).names
        return to_canonical_names(table.read(), column_names).select(*column_names)
    return spark.read.schema(schema).parquet(table.path)
