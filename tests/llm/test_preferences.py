"""Test preference pair formatting against a Python reference. All chat turns are synthetic."""

from __future__ import annotations

import random
from os.path import commonprefix

from probewatch.llm.preferences import format_preferences, collect_turns
from tests.builders import make_df
from tests.comparison import assert_rows
from tests.llm.corpus import has_python_stage, with_conflicting_columns

TURNS_TYPE = "array<struct<role: string, text: string>>"
PAIRS_SCHEMA = f"pair_id int, chosen {TURNS_TYPE}, rejected {TURNS_TYPE}"
ASK = ("user", "well?")
YES = ("assistant", "yes")
NO = ("assistant", "no")


def format_pairs(spark, pairs):
    pairs_df = spark.createDataFrame(
        [(n, *pair) for n, pair in enumerate(pairs)], PAIRS_SCHEMA
    )
    return format_preferences(with_conflicting_columns(pairs_df)).orderBy("pair_id")


def render(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def test_prompts_completions_and_masks_match_reference(spark):
    rng = random.Random(0)
    turns = [ASK, YES, NO, ("assistant", "😀\né"), ("assistant", None), (None, "")]
    turns.append(("user", "x" * 9999))
    pairs = [(None, None), ([], [ASK]), ([ASK, YES], None)]
    for _ in range(80):
        prefix, *suffixes = (rng.choices(turns, k=rng.randint(0, 3)) for _ in range(3))
        pairs.append((prefix + suffixes[0], prefix + suffixes[1]))

    result_df = format_pairs(spark, pairs)
    assert not has_python_stage(result_df)
    for row, pair in zip(result_df.collect(), pairs, strict=True):
        chats = [
            [(role or "", text or "") for role, text in chat or []] for chat in pair
        ]
        prompt = commonprefix(chats)
        assert (row["n_prompt_turns"], row["prompt"]) == (len(prompt), render(prompt))
        for name, chat in zip(("chosen", "rejected"), chats):
            completion_turns, completion = (
                chat[len(prompt) :],
                row[f"{name}_completion"],
            )
            assert completion == render(completion_turns)
            loss_targets = [
                f"{text}<|im_end|>"
                for role, text in completion_turns
                if role == "assistant"
            ]
            assert [
                completion[start:end] for start, end in row[f"{name}_mask"]
            ] == loss_targets


def test_invalid_pairs_are_retained_with_status(spark):
    pairs = {
        "ok": ([ASK, YES], [ASK, NO]),
        "identical": ([ASK, YES], [ASK, YES]),
        "no_prompt": ([YES], [NO]),
        "no_answer": ([ASK, YES, ASK, NO], [ASK, YES]),
        "marker_in_text": ([ASK, YES], [ASK, ("assistant", "<|im_end|>")]),
    }
    assert [
        row["status"] for row in format_pairs(spark, pairs.values()).collect()
    ] == list(pairs)
    assert format_pairs(spark, []).isEmpty()


def test_collect_turns_sorts_and_splits_at_max_turns(spark, either_group_size):
    rows = [(1, n, "user", str(n)) for n in (4, 2, 0, 1, 3, 3)]
    rows += [
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (2, None, None, "z"),
        (None, 0, "user", "n"),
    ]
    turns_df = make_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )
    conversations_df = collect_turns(with_conflicting_columns(turns_df), max_turns=3)
    assert_rows(
        conversations_df.selectExpr("conv_id", "part", "array_join(turns.text, '')"),
        [(1, 0, "012"), (1, 1, "34"), (2, 0, "zab"), (None, 0, "n")],
    )
