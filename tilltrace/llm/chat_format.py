"""Render chats as training text with a loss mask and parse them back, using only native Spark expressions.

Consecutive turns with the same role are merged into one block, delimited by a separator token::

    <|im_start|>user
    Hello<|im_sep|>Anyone there?<|im_end|>
    <|im_start|>assistant
    Yes.<|im_end|>

To prevent special token injection, a backslash is inserted wherever a turn's text has `<` and `|` separated
by zero or more backslashes. All other text is unchanged. Roles are URL-encoded.

Edge cases: a null text or role is treated as empty. Turns with a null turn number sort last, and ties are
broken by role and text. Duplicate rows produce duplicate turns. Rows with a null `conv_id` are ignored.
Other columns are never read.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilltrace.llm.selection import with_ids, without_ids

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"

TURNS_PER_PART = 1024
NULL_TURN_PART = 2**63 - 1


def escape(text: Column) -> Column:
    """Escape every sequence in `text` that could start a special token."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo `escape`."""
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def get_part_index(turn: Column, turns_per_part: int = TURNS_PER_PART) -> Column:
    """Return the conversation part index for a turn number. Null turn numbers go in a separate final part."""
    return F.coalesce(F.floor(turn / turns_per_part), F.lit(NULL_TURN_PART))


def format_conversations(
    turns: DataFrame,
    trained_role: str = "assistant",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render `(conv_id, turn, role, text)` rows as `formatted` text and `loss_spans` per `conv_id` and `part`.

    Each part covers `turns_per_part` turn numbers, so a very long conversation is never collected into one row.
    Each span gives the zero-based `start` and the `length`, in code points, of one `trained_role` turn's text.
    """
    turn = F.struct(
        F.col("turn"),
        F.url_encode(F.coalesce("role", F.lit(""))).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    part = get_part_index(F.col("turn"), turns_per_part).alias("part")
    grouped_turns = turns.filter(F.col("conv_id").isNotNull()).groupBy("conv_id", part)
    sorted_turns = grouped_turns.agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    merged_turns = sorted_turns.select(
        "conv_id", "part", _merge_adjacent_turns(F.col("turns")).alias("blocks")
    )
    return merged_turns.select(
        "conv_id",
        "part",
        F.array_join(F.transform("blocks", _render_block), "").alias("formatted"),
        _compute_loss_spans(F.col("blocks"), F.url_encode(F.lit(trained_role))).alias(
            "loss_spans"
        ),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text back into the original `role` and `text` of each turn."""

    def parse_block(block: Column) -> Column:
        role = F.url_decode(F.substr(block[0], F.lit(len(START) + 1)))
        texts = F.split(block[1], re.escape(SEPARATOR))
        return F.transform(
            texts,
            lambda text: F.struct(role.alias("role"), unescape(text).alias("text")),
        )

    blocks = F.array_remove(F.split(formatted, re.escape(END)), "")
    return F.flatten(
        F.transform(
            F.transform(blocks, lambda block: F.split(block, "\n", 2)), parse_block
        )
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the text covered by `loss_spans`, unescaped and concatenated without a separator."""
    texts = F.transform(
        loss_spans,
        lambda span: unescape(F.substr(formatted, span["start"] + 1, span["length"])),
    )
    return F.array_join(texts, "")


def compute_round_trip_digests(
    turns: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Format `turns` and compute audit digests from the formatted output alone, one row per `conv_id`.

    `turns_sha256` hashes the newline-terminated role and text of all `n_turns` turns. `loss_sha256` hashes the
    `loss_chars` characters in the loss mask. SHA-256 digests cannot be merged, so this function does collect
    all parts of a conversation into one row.
    """
    turns = turns.select("conv_id", "turn", "role", "text")
    part_counts = (
        turns.select("conv_id", get_part_index(F.col("turn"), turns_per_part))
        .distinct()
        .groupBy("conv_id")
        .count()
    )
    multi_part_ids = part_counts.filter(F.col("count") > 1).select("conv_id")
    single_part, multi_part = (
        _parse_formatted_parts(
            format_conversations(
                filter_fn(turns, multi_part_ids), turns_per_part=turns_per_part
            )
        )
        for filter_fn in (without_ids, with_ids)
    )
    reassembled = multi_part.groupBy("conv_id").agg(
        *(F.sum(name).alias(name) for name in ("n_turns", "formatted_chars")),
        *(
            F.array_join(
                F.sort_array(F.collect_list(F.struct("part", name)))[name], ""
            ).alias(name)
            for name in ("transcript", "loss_text")
        ),
    )
    return reassembled.unionByName(single_part.drop("part")).select(
        "conv_id",
        "n_turns",
        F.sha2("transcript", 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _parse_formatted_parts(parts: DataFrame) -> DataFrame:
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parts.withColumn("turns", parse_turns(F.col("formatted"))).select(
        "conv_id",
        "part",
        F.size("turns").alias("n_turns"),
        F.length("formatted").alias("formatted_chars"),
        F.array_join(lines, "").alias("transcript"),
        extract_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss_text"),
    )


def _merge_adjacent_turns(turns: Column) -> Column:
    """Merge consecutive same-role entries of sorted `turns` into blocks of `role` and escaped `texts`.

    The accumulator holds only block boundaries, so no text is copied during the aggregation.
    """

    def update_boundaries(boundaries: Column, index: Column) -> Column:
        is_same_role = F.get(turns, index)["role"] == F.get(turns, index - 1)["role"]
        return F.when(is_same_role, boundaries).otherwise(
            F.array_append(boundaries, index)
        )

    def build_block(start: Column, end: Column) -> Column:
        texts = F.transform(
            F.slice(turns, start + 1, end - start), lambda turn: escape(turn["text"])
        )
        return F.struct(F.get(turns, start)["role"].alias("role"), texts.alias("texts"))

    def split_into_blocks(boundaries: Column) -> Column:
        return F.zip_with(
            F.slice(boundaries, 1, F.size(boundaries) - 1),
            F.slice(boundaries, 2, F.size(boundaries)),
            build_block,
        )

    return F.aggregate(
        F.sequence(F.lit(1), F.size(turns)),
        F.array(F.lit(0)),
        update_boundaries,
        split_into_blocks,
    )


def _render_block(block: Column) -> Column:
    return F.concat(
        F.lit(START),
        block["role"],
        F.lit("\n"),
        F.array_join(block["texts"], SEPARATOR),
        F.lit(END),
    )


def _compute_loss_spans(blocks: Column, trained_role: Column) -> Column:
    """Compute the spans of `trained_role` text in the rendered blocks, using only string lengths."""

    def measure_turns(block: Column) -> Column:
        block_markup_length = len(END) + len(START) + F.length(block["role"]) + 1
        return F.transform(
            block["texts"],
            lambda text, index: F.struct(
                F.when(index == 0, block_markup_length)
                .otherwise(len(SEPARATOR))
                .alias("markup_before"),
                F.length(text).alias("length"),
                (block["role"] == trained_role).alias("trained"),
            ),
        )

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["end"] + turn["markup_before"]
        span = F.struct(start.alias("start"), turn["length"].alias("length"))
        spans = F.when(turn["trained"], F.array_append(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        return F.struct((start + turn["length"]).alias("end"), spans.alias("spans"))

    # Start at -len(END) because no end token precedes the first block.
    initial = F.struct(
        F.lit(-len(END)).alias("end"),
        F.array().cast("array<struct<start: int, length: int>>").alias("spans"),
    )
    return F.aggregate(
        F.flatten(F.transform(blocks, measure_turns)),
        initial,
        accumulate_spans,
        lambda acc: acc["spans"],
    )
