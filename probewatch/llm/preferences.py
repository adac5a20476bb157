"""Format chosen/rejected conversation pairs for preference training."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from probewatch.llm.documents import with_struct_fields
from probewatch.llm.expressions import let, or_empty
from probewatch.operators.skew import (
    apply_by_group_size,
    running_sum,
    with_running_aggregates_in_slices,
)

_TURNS_TYPE = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``start``, role, newline, text, ``end``, newline.

    The loss covers the text and ``end`` marker of turns whose role is ``learnt_role``.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    learnt_role: str = "assistant"

    def header(self, turn: Column) -> Column:
        """Render the header that precedes a turn's text."""
        return F.concat(F.lit(self.start), turn["role"], F.lit("\n"))

    def turn(self, turn: Column) -> Column:
        """Render a single turn, including its header and end marker."""
        return F.concat(self.header(turn), turn["text"], F.lit(f"{self.end}\n"))

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""
        return F.array_join(F.transform(turns, self.turn), "")


def format_preferences(
    pairs: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render each row's ``chosen`` and ``rejected`` turns without a shuffle.

    Both columns are arrays of structs with ``role`` and ``text``; nulls are treated as empty. Their
    common prefix of ``n_prompt_turns`` turns is rendered once as ``prompt``. The remaining turns of
    each side become ``<side>_completion``, and ``<side>_mask`` lists its half-open code point ranges
    that contribute to the loss. No pairs are dropped; ``status`` is the first matching value:

    * ``identical``: both sides are equal;
    * ``no_prompt``: the sides have no common prefix;
    * ``no_answer``: a completion has no turn with the template's ``learnt_role``;
    * ``marker_in_text``: a turn contains a template marker, which injects a false turn boundary;
    * ``ok``.
    """

    def build_output(pair: Column, n_prompt_turns: Column) -> Column:
        chosen = pair["chosen"]
        rejected = pair["rejected"]
        completions = {
            side: F.slice(pair[side], n_prompt_turns + 1, F.size(pair[side]))
            for side in ("chosen", "rejected")
        }
        has_answer = [
            F.array_contains(turns["role"], template.learnt_role)
            for turns in completions.values()
        ]
        status = (
            F.when(chosen == rejected, "identical")
            .when(n_prompt_turns == 0, "no_prompt")
            .when(~(has_answer[0] & has_answer[1]), "no_answer")
            .when(
                _has_marker(F.concat(chosen, completions["rejected"]), template),
                "marker_in_text",
            )
            .otherwise("ok")
        )
        return F.struct(
            n_prompt_turns.alias("n_prompt_turns"),
            template.render(F.slice(chosen, 1, n_prompt_turns)).alias("prompt"),
            *(
                template.render(turns).alias(f"{side}_completion")
                for side, turns in completions.items()
            ),
            *(
                _loss_mask(turns, template).alias(f"{side}_mask")
                for side, turns in completions.items()
            ),
            status.alias("status"),
        )

    def format_pair(pair: Column) -> Column:
        prefix_length = _common_prefix_length(pair["chosen"], pair["rejected"])
        return let(prefix_length, lambda length: build_output(pair, length))

    pair_struct = F.struct(
        *(_fill_null_turns(side).alias(side) for side in ("chosen", "rejected"))
    )
    return with_struct_fields(pairs, let(pair_struct, format_pair))


def collect_turns(turns: DataFrame, max_turns: int = 1000) -> DataFrame:
    """Aggregate one row per ``turn`` into ``conv_id``, ``part`` and an ordered ``turns`` array.

    Duplicate rows are dropped. Null turn numbers sort first, and ties are broken by role and text.
    Conversations longer than ``max_turns`` are split into parts numbered from 0, so that no single
    row or task has to hold an entire oversized conversation.
    """
    keys = ["conv_id"]
    order_by = ["turn", "role", "text"]

    def aggregate_turns(numbered: DataFrame) -> DataFrame:
        sorted_turns = F.sort_array(F.collect_list(F.struct("number", "role", "text")))
        return numbered.groupBy(
            *keys, F.expr(f"(number - 1) div {max_turns}").alias("part")
        ).agg(
            F.transform(sorted_turns, lambda turn: turn.dropFields("number")).alias(
                "turns"
            )
        )

    def collect_with_window(df: DataFrame) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(keys).orderBy(order_by))
        return aggregate_turns(
            df.repartition(*keys).distinct().withColumn("number", row_number)
        )

    def collect_in_slices(df: DataFrame) -> DataFrame:
        row_number = running_sum(F.lit(1))
        return aggregate_turns(
            with_running_aggregates_in_slices(
                df.distinct(), keys, order_by, number=row_number
            )
        )

    return apply_by_group_size(
        turns.select(*keys, *order_by), keys, collect_with_window, collect_in_slices
    )


def _fill_null_turns(turns_col: str) -> Column:
    def fill_null_fields(turn: Column) -> Column:
        return F.struct(
            *(or_empty(turn[field]).alias(field) for field in ("role", "text"))
        )

    return F.coalesce(
        F.transform(turns_col, fill_null_fields), F.array().cast(_TURNS_TYPE)
    )


def _common_prefix_length(chosen: Column, rejected: Column) -> Column:
    matches = F.zip_with(chosen, rejected, lambda left, right: left.eqNullSafe(right))
    return (F.array_position(F.array_append(matches, False), False) - 1).cast("int")


def _has_marker(turns: Column, template: ChatTemplate) -> Column:
    def contains_marker(turn: Column) -> Column:
        content = F.concat_ws("\n", turn["role"], turn["text"])
        return content.contains(template.start) | content.contains(template.end)

    return F.exists(turns, contains_marker)


def _loss_mask(turns: Column, template: ChatTemplate) -> Column:
    def make_state(offset: Column, spans: Column) -> Column:
        return F.struct(offset.alias("at"), spans.alias("spans"))

    def merge_turn(acc: Column, turn: Column) -> Column:
        start = acc["at"] + F.length(template.header(turn))
        end = start + F.length(turn["text"]) + len(template.end)
        extended_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        is_target_role = turn["role"] == template.learnt_role
        return make_state(
            end + 1, F.when(is_target_role, extended_spans).otherwise(acc["spans"])
        )

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    return F.aggregate(turns, make_state(F.lit(0), empty_spans), merge_turn)["spans"]
