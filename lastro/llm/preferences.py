"""Format preference pairs as a shared prompt and two completions with loss masks.

Built-in functions only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    least,
    length,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from lastro.llm.frames import AliasedFrame

SIDES = ("chosen", "rejected")

_TURNS_PER_CHUNK = 512


@dataclass(frozen=True)
class ChatTemplate:
    """Template for a chat turn: `opening`, role, `separator`, text, `closing`. ChatML by default.

    The loss mask covers the text and `closing` of each turn whose role is `trained_role`.
    """

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"

    def render(self, turns: Column) -> Column:
        rendered = transform(
            turns, lambda turn: concat(self._head(turn), self._body(turn))
        )
        return array_join(rendered, "")

    def mask(self, turns: Column) -> Column:
        """Return the loss mask for `render(turns)` as [`start`, `end`) spans of code points."""

        def add_turn(acc: Column, turn: Column) -> Column:
            start = acc["length"] + length(self._head(turn))
            end = start + length(self._body(turn))
            appended = array_append(
                acc["spans"], struct(start.alias("start"), end.alias("end"))
            )
            spans = when(turn["role"] == self.trained_role, appended).otherwise(
                acc["spans"]
            )
            return struct(end.alias("length"), spans.alias("spans"))

        # Appending copies the array, so accumulate spans one chunk of turns at a time.
        def add_chunk(acc: Column, chunk_start: Column) -> Column:
            return aggregate(
                F.slice(turns, chunk_start + 1, _TURNS_PER_CHUNK),
                struct(acc["length"].alias("length"), empty_spans),
                add_turn,
                lambda chunk: chunk.withField(
                    "spans", concat(acc["spans"], chunk["spans"])
                ),
            )

        empty_spans = array().cast("array<struct<start:int,end:int>>").alias("spans")
        chunk_starts = sequence(lit(0), size(turns), lit(_TURNS_PER_CHUNK))
        initial = struct(lit(0).alias("length"), empty_spans)
        return aggregate(chunk_starts, initial, add_chunk, lambda acc: acc["spans"])

    def _head(self, turn: Column) -> Column:
        return concat(lit(self.opening), turn["role"], lit(self.separator))

    def _body(self, turn: Column) -> Column:
        return concat(turn["text"], lit(self.closing))


def format_preferences(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render each pair's longest common turn prefix as its prompt and the rest as its completions.

    `turns` has conv_id (the pair ID), `side` ("chosen" or "rejected"), `turn` (the position in the
    conversation), role and text. The common prefix continues while turn, role and text all match.

    Returns one row per pair, regardless of turn numbering: conv_id, n_prompt_turns, prompt, chosen,
    chosen_mask, rejected, rejected_mask and `usable`, which is true when both loss masks are
    non-empty. Mask offsets are relative to the start of the completion. Turns are deduplicated
    before the single shuffle, so a task holds little more data per pair than its output.

    Duplicate rows count once. Distinct turns with the same number are ordered by role, then text,
    and null turn numbers sort first. A null role or text is treated as empty, and a null conv_id
    is a valid pair ID. A missing side has no turns and identical sides have empty completions;
    neither case is usable. Text is never truncated, and empty input returns no rows. Other columns
    are ignored, as are turns with a null or unknown side.
    """
    aliased = AliasedFrame(turns)
    turn_number = aliased["turn"].cast("long")
    side = aliased["side"]
    text_cols = (
        coalesce(aliased[c].cast("string"), lit("")).alias(c) for c in ("role", "text")
    )
    entries = aliased.rows.filter(side.isin(*SIDES)).select(
        aliased["conv_id"].alias("conv_id"),
        side.alias("side"),
        struct(turn_number.alias("turn"), *text_cols).alias("entry"),
    )
    pairs = entries.groupBy("conv_id").agg(*map(_sort_turns, SIDES))

    matches = zip_with("chosen_turns", "rejected_turns", lambda x, y: x.eqNullSafe(y))
    n_common = array_position(array_append(matches, False), False) - 1
    split_pairs = pairs.withColumn("n_prompt_turns", n_common.cast("int"))

    n_prompt = col("n_prompt_turns")
    columns = [
        n_prompt,
        template.render(F.slice("chosen_turns", 1, n_prompt)).alias("prompt"),
    ]
    for name in SIDES:
        all_turns = col(f"{name}_turns")
        completion = col(f"{name}_rest")
        split_pairs = split_pairs.withColumn(
            f"{name}_rest", F.slice(all_turns, n_prompt + 1, size(all_turns))
        )
        columns += [
            template.render(completion).alias(name),
            template.mask(completion).alias(f"{name}_mask"),
        ]
    is_usable = least(*(size(f"{name}_mask") for name in SIDES)) > 0
    return split_pairs.select("conv_id", *columns).withColumn("usable", is_usable)


def _sort_turns(side: str) -> Column:
    entries = collect_set(when(col("side") == side, col("entry")))
    return sort_array(entries).alias(f"{side}_turns")
