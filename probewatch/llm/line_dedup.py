"""Corpus-wide line deduplication using an LSM-style index of sorted runs of line hashes."""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probewatch.functions.columns import evaluate_once
from probewatch.llm.documents import join_document_results, dedupe_by_doc_id
from probewatch.llm.expressions import (
    WHITE_SPACE,
    ascii_lower,
    split_lines,
    remove_lines,
)
from probewatch.llm.sorted_runs import BUCKETED_SCAN_CONF, read_run, write_run
from probewatch.operators.skew import get_shuffle_partitions
from probewatch.session import temporary_settings
from probewatch.sources.files import Folder
from probewatch.sources.scratch import create_scratch_folder, stage, staged

_KEY = "line_hash"
_RUN_SCHEMA = f"{_KEY} binary, holders long, keeper long"


def dedupe_lines(
    docs: DataFrame, min_length: int = 40, min_documents: int = 5, batches: int = 4
) -> DataFrame:
    """Apply ``dedupe_by_doc_id``, then remove long lines shared by many documents.

    A line whose key (see ``hash_lines``) occurs in at least ``min_documents`` documents is kept
    only in the one with the largest ``doc_id``, including any repeats within that document. The
    corpus is loaded into a new ``LineIndex`` in ``batches`` descending id ranges; the batch count
    does not affect the result. See ``remove_repeated_lines`` for the added columns.
    """
    spark = docs.sparkSession
    docs = dedupe_by_doc_id(docs)
    folder = Folder(spark, create_scratch_folder(spark, "line-index"))
    index = LineIndex(spark, folder.path)
    with staged(hash_lines(docs, min_length)) as lines:
        for batch_id, batch in enumerate(_split_by_id_descending(lines, batches)):
            index.add(batch, str(batch_id))
        duplicates = index.repeats(lines, min_documents)
    folder.remove()
    return remove_repeated_lines(docs, duplicates)


def hash_lines(docs: DataFrame, min_length: int = 40) -> DataFrame:
    """Return each line's ``doc_id``, ``number`` and the 128-bit ``line_hash`` of its key.

    The key is the line with surrounding whitespace trimmed and A to Z lowercased. Lines whose key
    is shorter than ``min_length`` code points are skipped.
    """
    stripped = evaluate_once(F.btrim("line", F.lit(WHITE_SPACE)))
    return (
        docs.select("doc_id", F.posexplode(split_lines("text")).alias("number", "line"))
        .select(F.col("doc_id").cast("long"), "number", stripped.alias("key"))
        .filter(F.length("key") >= min_length)
        .select(
            "doc_id", "number", F.unhex(F.md5(ascii_lower(F.col("key")))).alias(_KEY)
        )
    )


def remove_repeated_lines(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Add ``n_lines``, ``dropped_lines`` (line numbers) and ``kept_text`` to each document.

    A null or empty text counts as one line and is unchanged. A text with all its lines dropped
    becomes empty.
    """
    return (
        join_document_results(docs.drop("dropped_lines"), duplicates, "left")
        .withColumn("n_lines", F.size(split_lines("text")).cast("long"))
        .withColumn("dropped_lines", F.coalesce("dropped_lines", F.array()))
        .withColumn("kept_text", remove_lines("text", "dropped_lines"))
    )


@dataclass(frozen=True)
class SortedRun:
    """A folder of sorted line hashes from one or more batches."""

    name: str
    level: int
    batches: list[str]


class LineIndex:
    """Tracks each line's document frequency and the document that retains it, across batches.

    Each batch adds a run to level 0. Once level 0 has ``fanout`` runs they are compacted into the
    single level 1 run, and level n is compacted into the next once it covers ``fanout ** (n + 1)``
    batches. A batch is therefore joined against only a logarithmic number of runs, none of which
    needs a shuffle or sort.

    A versioned manifest, written last, lists the current runs. A failed job leaves the index
    unchanged, and a later job can resume from the same folder. Only one writer at a time is
    supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fanout: int = 3,
        buckets: int | None = None,
    ):
        if fanout < 2:
            raise ValueError("fanout must be at least 2")
        self._spark = spark
        self._folder = Folder(spark, path)
        self._fanout = fanout
        latest = self._folder.last_match("manifest-*.json")
        manifest = json.loads(self._folder.read_text(latest)) if latest else {}
        self._version: int = manifest.get("version", 0)
        self._buckets: int = (
            manifest.get("buckets") or buckets or get_shuffle_partitions(spark)
        )
        self._written_here: set[str] = set()
        self.runs = [SortedRun(**run) for run in manifest.get("runs", [])]

    def add(self, lines: DataFrame, batch_id: str) -> None:
        """Index the ``hash_lines`` output of new documents, unless ``batch_id`` is already indexed.

        A new line is retained by the largest ``doc_id`` in the batch that contains it. For lines
        already indexed, the new run records only the additional document count.
        """
        if any(batch_id in run.batches for run in self.runs):
            return
        counts = lines.groupBy(_KEY).agg(
            F.count_distinct("doc_id").alias("holders"), F.max("doc_id").alias("keeper")
        )
        with staged(counts) as entries:
            new_lines = self.unseen(entries.drop("holders"))
            doc_counts = entries.drop("keeper").repartition(self._buckets, _KEY)
            run = self._write(
                doc_counts.join(new_lines.hint("merge"), _KEY, "left"), 0, [batch_id]
            )
        self._commit([*self.runs, run])
        self._compact()

    def unseen(self, lines: DataFrame) -> DataFrame:
        """Anti-join ``lines`` (one row per ``line_hash``) against each run to find new lines."""
        lines = lines.repartition(self._buckets, _KEY)
        for run in self.runs:
            lines = lines.join(self._read(run).hint("merge"), _KEY, "anti")
        return lines

    def repeats(self, lines: DataFrame, min_documents: int = 2) -> DataFrame:
        """Return ``doc_id`` and ``dropped_lines`` for indexed lines retained by another document.

        With ``min_documents=2``, the result for a batch is final as soon as it is added. With a
        higher value, later batches can push more of its lines over the threshold.
        """
        totals = _merged([self._read(run) for run in self.runs] or [self._no_entries()])
        # Stage these rows so the join uses a plain shuffle, which Spark can split for a skewed key.
        with temporary_settings(self._spark, BUCKETED_SCAN_CONF):
            frequent_lines = stage(
                totals.filter(F.col("holders") >= min_documents).drop("holders")
            )
        return stage(
            lines.join(frequent_lines, _KEY)
            .filter(F.col("doc_id") != F.col("keeper"))
            .groupBy("doc_id")
            .agg(F.sort_array(F.collect_list("number")).alias("dropped_lines"))
        )

    def _compact(self) -> None:
        level, input_runs = 0, [run for run in self.runs if run.level == 0]
        while sum(len(run.batches) for run in input_runs) >= self._fanout ** (
            level + 1
        ):
            level += 1
            input_runs += [run for run in self.runs if run.level == level]
        if level:
            batches = [batch_id for run in input_runs for batch_id in run.batches]
            merged = self._write(
                _merged([self._read(run) for run in input_runs]), level, batches
            )
            self._commit([*(run for run in self.runs if run.level > level), merged])

    def _read(self, run: SortedRun) -> DataFrame:
        return read_run(
            self._spark, self._folder.child(run.name), _RUN_SCHEMA, _KEY, self._buckets
        )

    def _no_entries(self) -> DataFrame:
        return self._spark.createDataFrame([], _RUN_SCHEMA)

    def _write(self, entries: DataFrame, level: int, batches: list[str]) -> SortedRun:
        run = SortedRun(f"run-{uuid.uuid4().hex}", level, batches)
        with temporary_settings(self._spark, BUCKETED_SCAN_CONF):
            write_run(entries, self._folder.child(run.name), _KEY, self._buckets)
        self._written_here.add(run.name)
        return run

    def _commit(self, runs: list[SortedRun]) -> None:
        """Write a new manifest. Superseded runs are deleted only if this instance wrote them."""
        version = self._version + 1
        manifest = {
            "version": version,
            "buckets": self._buckets,
            "runs": [*map(asdict, runs)],
        }
        self._folder.write_text(f"manifest-{version:010d}.json", json.dumps(manifest))
        self._version, self.runs = version, runs
        for name in self._written_here - {run.name for run in runs}:
            self._folder.remove(name)
            self._written_here.remove(name)


def _merged(runs: list[DataFrame]) -> DataFrame:
    grouped = reduce(DataFrame.unionByName, runs).groupBy(_KEY)
    return grouped.agg(
        F.sum("holders").alias("holders"), F.max("keeper").alias("keeper")
    )


def _split_by_id_descending(lines: DataFrame, batches: int) -> list[DataFrame]:
    """Split lines into descending ``doc_id`` ranges with roughly equal row counts."""
    fractions = [i / batches for i in range(batches + 1)]
    quantiles = (
        lines.select(F.percentile_approx("doc_id", fractions, 100 * batches)).first()[0]
        or []
    )
    boundaries = sorted(set(quantiles[1:-1]), reverse=True)
    predicates = [
        F.lit(False),
        *(F.col("doc_id") > bound for bound in boundaries),
        F.lit(True),
    ]
    return [
        lines.filter(gt_lower & ~gt_upper)
        for gt_upper, gt_lower in pairwise(predicates)
    ]
