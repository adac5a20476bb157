"""Test text statistics, frequent line removal and line deduplication against Python references."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from probewatch.llm.line_dedup import LineIndex, dedupe_lines, hash_lines
from probewatch.llm.line_frequency import BoilerplateThresholds, remove_frequent_lines
from probewatch.llm.sorted_runs import BUCKETED_SCAN_CONF
from probewatch.llm.text_stats import with_text_stats
from probewatch.session import temporary_settings
from tests.comparison import as_tuples, assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents,
    generate_text,
    has_python_stage,
    split_words,
    with_dirty_data,
    with_conflicting_columns,
)


def test_text_stats_match_reference(spark):
    rng = random.Random(0)
    texts = EDGE_CASE_TEXTS + ["a a a a", "a b c a b c", "# x\n\n# x\n \n \n#  x|<"]
    texts += ["".join(rng.choices("ab*  \n", k=60)) for _ in range(40)]

    def compute_expected_stats(text):
        words = split_words(text)
        trigrams = list(zip(words, words[1:], words[2:]))
        counts = Counter(trigrams)
        covered = {
            pos + i
            for pos, gram in enumerate(trigrams)
            if counts[gram] > 1
            for i in range(3)
        }
        lines = [line for line in text.split("\n") if split_words(line)]
        symbols = sum(character in "#*$%&|<>" for character in text)
        return (
            len(words),
            sum(map(len, words)),
            symbols,
            len(lines) - len(set(lines)),
            len(covered),
        )

    stats_df = with_text_stats(with_conflicting_columns(make_documents(spark, texts)))
    assert not has_python_stage(stats_df)
    assert_rows(
        stats_df.select("doc_id", *stats_df.columns[-5:]),
        [
            (doc_id, *compute_expected_stats(text or ""))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_removes_frequent_lines_per_host(spark):
    rng = random.Random(1)
    bodies = [generate_text(rng, 6) for _ in range(20)]
    footers = [
        f"\n\n Page  {n}\tOF 99 " if n % 2 else f"\n\npage {n} of 7" for n in range(7)
    ]
    texts = [body + footer for body, footer in zip(bodies, footers)] + bodies[7:]
    texts += [
        "page 1 of 2\npage 2 of 2\nbye",
        f"{bodies[0]} x\ntwice\ntwice\ntwice\ntwice\ntwice",
    ]
    # The footer appears in five documents from "large", both with a null host, and one from "other".
    sources = ["large"] * 4 + [None, None, "other"] + ["large"] * 15
    limits = BoilerplateThresholds(
        max_documents=4, max_share=0.5, min_documents=2, min_words=2
    )
    cleaned_df = remove_frequent_lines(
        with_dirty_data(make_documents(spark, texts, sources)), limits=limits
    )
    expected = [f"{body}\n" for body in bodies[:6]] + texts[6:20] + ["bye", texts[21]]
    assert_rows(
        cleaned_df.select("doc_id", "kept_text", "depleted", "host"),
        [(doc_id, text, doc_id == 20, "mine") for doc_id, text in enumerate(expected)],
    )


@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS[:-1], []])
def test_remove_frequent_lines_preserves_edge_case_texts(spark, texts):
    cleaned_df = remove_frequent_lines(
        make_documents(spark, texts), limits=BoilerplateThresholds(min_words=1)
    )
    expected = [(text, not split_words(text)) for text in texts]
    assert_rows(cleaned_df.select("kept_text", "depleted"), expected)


def deduplicate_lines_reference(texts):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in enumerate(texts):
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    canonical_ids = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 40 and len(ids) >= 5
    }
    for doc_id, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if canonical_ids.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, len(lines), text and "\n".join(kept_lines)


@pytest.mark.parametrize("batches", [1, 4])
def test_dedupe_lines_matches_reference(spark, batches):
    rng = random.Random(2)
    pool = [generate_text(rng, 9) for _ in range(25)] + [
        "é" * 39,
        "é" * 40,
        "É" * 40,
        "",
    ]
    formatters = [str, str.title, " {}\t\r".format]
    texts = EDGE_CASE_TEXTS + [pool[0]] * 30
    for _ in range(50):
        texts.append(
            "\n".join(rng.choice(formatters)(line) for line in rng.choices(pool, k=3))
        )
    deduped_df = dedupe_lines(
        with_dirty_data(make_documents(spark, texts)), batches=batches
    )
    assert not has_python_stage(deduped_df)
    assert_rows(
        deduped_df.select("doc_id", "n_lines", "kept_text"),
        deduplicate_lines_reference(texts),
    )


def test_dedupe_lines_handles_empty_input(spark):
    assert dedupe_lines(make_documents(spark, [])).isEmpty()


def test_line_index_compacts_by_level_and_persists_across_reopens(spark, tmp_path):
    lines_df = hash_lines(
        make_documents(spark, [f"shared\nown {n}" for n in range(5)]), min_length=1
    )
    levels = []
    for doc_id in range(5):
        index = LineIndex(spark, str(tmp_path), fanout=2, buckets=2)
        index.add(lines_df.filter(f"doc_id = {doc_id}"), f"day {doc_id}")
        levels.append([run.level for run in index.runs])
    index.add(lines_df, "day 0")
    assert levels == [[0], [1], [1, 0], [2], [2, 0]]
    assert sorted(as_tuples(index.repeats(lines_df))) == [
        (doc_id, [0]) for doc_id in range(1, 5)
    ]
    assert index.repeats(lines_df, min_documents=6).isEmpty()

    with temporary_settings(spark, BUCKETED_SCAN_CONF):
        plan = index.unseen(lines_df)._jdf.queryExecution().executedPlan().toString()
    assert [
        plan.count(operator) for operator in ("SortMergeJoin", "Exchange", "Sort [")
    ] == [2, 1, 1]
