"""Preference pairs for training chat models: a prompt and two loss-masked completions, built without UDFs."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_sort,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    length,
    lit,
    replace,
    sha2,
    size,
    struct,
    transform,
    unhex,
    when,
)

_SIDES = ("chosen", "rejected")
_SPANS_SCHEMA = "array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is rendered as `opening`, role, `after_role`, text, `closing` and `after_turn`. The default is ChatML.

    The loss mask covers the text and `closing` marker of each `trained_role` turn.
    """

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_role: str = "assistant"

    def escaped(self, text: Column) -> Column:
        """Escape the turn markers in `text` with a zero-width space to prevent turn injection."""
        for marker in filter(str.strip, (self.opening, self.closing)):
            text = replace(text, lit(marker), lit(f"{marker[0]}\u200b{marker[1:]}"))
        return text

    def render(self, turns: Column) -> Column:
        def render_turn(turn: Column) -> Column:
            suffix = lit(self.closing + self.after_turn)
            return concat(
                lit(self.opening),
                turn["role"],
                lit(self.after_role),
                turn["text"],
                suffix,
            )

        return array_join(transform(turns, render_turn), "")

    def mask(self, turns: Column) -> Column:
        """Return the loss mask as character spans of `render(turns)`."""

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = (
                acc["length"]
                + len(self.opening + self.after_role)
                + length(turn["role"])
            )
            end = start + length(turn["text"]) + len(self.closing)
            extended_spans = array_append(
                acc["spans"], struct(start.alias("start"), end.alias("end"))
            )
            spans = when(turn["role"] == self.trained_role, extended_spans).otherwise(
                acc["spans"]
            )
            return struct(
                (end + len(self.after_turn)).alias("length"), spans.alias("spans")
            )

        initial = struct(
            lit(0).cast("long").alias("length"),
            array().cast(_SPANS_SCHEMA).alias("spans"),
        )
        return aggregate(turns, initial, accumulate_spans, lambda acc: acc["spans"])


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = 1024,
) -> DataFrame:
    """Pair the conversations of two tables of turns (conv_id, turn, role, text) by `conv_id`, and render each pair.

    Turns are aligned by turn number. The `n_prompt_turns` turns before the two sides first diverge
    become the `prompt`, and the rest of each side becomes its completion, `chosen` or `rejected`.
    `chosen_mask` and `rejected_mask` list the completion spans included in the loss, as zero-based,
    end-exclusive character offsets. A pair is `usable` if both completions have such a span. Identical
    and one-sided conversations are returned with `usable` set to false.

    Each row aggregates at most `turns_per_row` turn numbers, which bounds task memory. Longer conversations
    span multiple rows; concatenate them in `piece` order to get the full texts.

    Duplicate rows are dropped. Distinct messages with the same turn number are sorted by role and text.
    A null turn defaults to 0, a null role to `unknown` and a null text to the empty string. Rows with a
    null `conv_id` are dropped, and other columns are ignored.
    """
    turns = _normalize_turns(chosen, template, "chosen").union(
        _normalize_turns(rejected, template, "rejected")
    )
    turns = turns.withColumn("piece", call_function("div", "turn", lit(turns_per_row)))
    message = struct("turn", "role", "text")
    side_aggs = [
        array_sort(collect_set(when(col(side), message))).alias(side) for side in _SIDES
    ]
    chunks = (
        turns.repartition("conv_id", "piece")
        .groupBy("conv_id", "piece")
        .agg(*side_aggs)
    )

    def is_prompt_turn(turn: Column) -> Column:
        return col("fork").isNull() | (turn["turn"] < col("fork"))

    split_chunks = chunks.join(
        _find_divergence_points(turns, template).hint("shuffle_hash"),
        ["conv_id", "piece"],
    ).select(
        "conv_id",
        "piece",
        "usable",
        F.filter("chosen", is_prompt_turn).alias("prompt"),
        *(
            F.filter(side, lambda turn: ~is_prompt_turn(turn)).alias(side)
            for side in _SIDES
        ),
    )
    return split_chunks.select(
        "conv_id",
        "piece",
        "usable",
        size("prompt").alias("n_prompt_turns"),
        *(template.render(col(name)).alias(name) for name in ("prompt", *_SIDES)),
        *(template.mask(col(side)).alias(f"{side}_mask") for side in _SIDES),
    )


def _normalize_turns(turns: DataFrame, template: ChatTemplate, side: str) -> DataFrame:
    return turns.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        coalesce(col("turn").cast("long"), lit(0)).alias("turn"),
        template.escaped(coalesce("role", lit("unknown"))).alias("role"),
        template.escaped(coalesce("text", lit(""))).alias("text"),
        *(lit(name == side).alias(name) for name in _SIDES),
    )


def _find_divergence_points(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return, per chunk, its conversation's first divergent turn and whether both sides have a trained turn from there on.

    Only hashes of the texts are shuffled, and the window processes just one row per chunk.
    """
    messages = turns.groupBy(
        "conv_id", "piece", "turn", "role", unhex(sha2("text", 256))
    )
    messages = messages.agg(*(bool_or(side).alias(side) for side in _SIDES))
    turn = col("turn")
    is_trained_role = col("role") == template.trained_role
    chunks = messages.groupBy("conv_id", "piece").agg(
        F.min(when(col("chosen") != col("rejected"), turn)).alias("fork"),
        *(
            F.max(when(col(side) & is_trained_role, turn)).alias(f"last_{side}")
            for side in _SIDES
        ),
    )
    conv_window = Window.partitionBy("conv_id")
    divergence_turn = F.min("fork").over(conv_window)
    is_usable = (F.max("last_chosen").over(conv_window) >= divergence_turn) & (
        F.max("last_rejected").over(conv_window) >= divergence_turn
    )
    return chunks.select(
        "conv_id",
        "piece",
        divergence_turn.alias("fork"),
        coalesce(is_usable, lit(False)).alias("usable"),
    )
