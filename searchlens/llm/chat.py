"""Format conversations for fine-tuning, as windows that fit a token budget.

A turn is rendered as ``<|im_start|>role\\ntext<|im_end|>\\n``. To prevent special-token injection, a backslash is added
after any ``<`` followed by zero or more backslashes and a ``|``. Other text is unchanged. Roles are URL-encoded.

Each window spans whole turns, chosen using prefix sums of their token counts. A window starts with the conversation's
system turn and a limited history of preceding turns. These repeated turns are masked out of the loss, so every
assistant turn is a training target exactly once.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from searchlens.llm.ragged import lengths_to_offsets
from searchlens.llm.tasks import (
    Batches,
    rows_to_batches,
    map_batches,
    split_text_blocks,
)
from searchlens.llm.tokens import Vocabulary
from searchlens.operators.joins import join_null_safe, force_repartition
from searchlens.sources.scratch import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

WINDOW_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "section": pa.int64(),
        "window": pa.int64(),
        "text": pa.string(),
        "repeated_turns": pa.int32(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
        "input_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
        "over_budget": pa.bool_(),
        "is_long": pa.bool_(),
    }
)


@dataclass(frozen=True)
class Budget:
    """Window size limits: at most ``tokens`` in total, with history capped by ``history_turns`` and ``history_tokens``.

    Windows are built per section of ``section_turns`` turn numbers, so a very long conversation is spread across tasks.
    """

    tokens: int = 2_048
    history_turns: int = 2
    history_tokens: int = 512
    section_turns: int = 256


def choose_spans(
    turn_lengths: np.ndarray, start: int, available_tokens: int, budget: Budget
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(history_start, start, end)`` turn indices for the windows covering all turns from ``start`` onward."""
    offsets = lengths_to_offsets(turn_lengths)
    while start < len(turn_lengths):
        min_offset = max(
            offsets[start] - budget.history_tokens,
            offsets[start + 1] - available_tokens,
        )
        history_start = min(
            max(
                int(np.searchsorted(offsets, min_offset)), start - budget.history_turns
            ),
            start,
        )
        end = max(
            int(
                np.searchsorted(
                    offsets, offsets[history_start] + available_tokens, "right"
                )
            )
            - 1,
            start + 1,
        )
        yield history_start, start, end
        start = end


@dataclass(frozen=True)
class _Turn:
    header: str
    body: str
    ids: np.ndarray
    header_tokens: int


def _encode_turns(
    headers: pa.Array, bodies: pa.Array, vocabulary: Vocabulary
) -> Iterator[_Turn]:
    """Encode turns as token ids. The start and end special tokens use the first two ids after the vocabulary."""
    prefix_ids = [vocabulary.size]
    suffix_ids = [vocabulary.size + 1, *vocabulary.encode(pa.array(["\n"])).values]
    for header, body, *ids in zip(
        headers.to_pylist(),
        bodies.to_pylist(),
        *map(vocabulary.encode, (headers, bodies)),
    ):
        yield _Turn(
            header,
            body,
            np.concatenate([prefix_ids, *ids, suffix_ids], dtype=np.int32),
            1 + len(ids[0]),
        )


def _render_window(
    repeated_turns: list[_Turn], new_turns: list[_Turn], budget: Budget
) -> dict:
    turns = repeated_turns + new_turns
    texts = [f"{TURN_START}{turn.header}{turn.body}{TURN_END}\n" for turn in turns]
    char_offsets = lengths_to_offsets([len(text) for text in texts])
    token_offsets = lengths_to_offsets([len(turn.ids) for turn in turns])
    loss_spans = []
    loss_mask = np.zeros(token_offsets[-1], bool)
    for index, turn in enumerate(new_turns, len(repeated_turns)):
        if turn.header == "assistant\n":
            start = char_offsets[index] + len(TURN_START) + len(turn.header)
            loss_spans.append((start, start + len(turn.body)))
            loss_mask[
                token_offsets[index] + turn.header_tokens : token_offsets[index + 1]
            ] = True
    return {
        "text": "".join(texts),
        "repeated_turns": len(repeated_turns),
        "loss_spans": loss_spans,
        "input_ids": np.concatenate([turn.ids for turn in turns]),
        "loss_mask": loss_mask,
        "over_budget": bool(token_offsets[-1] > budget.tokens),
    }


def _build_section_windows(rows: Iterator[dict], budget: Budget) -> Iterator[dict]:
    """Yield a section's windows. Rows are read in chunks because duplicate turn numbers make its size unbounded."""
    first_row = next(rows)
    starts_with_system = (
        first_row["section"] == 0 and first_row["turn"].header == "system\n"
    )
    system_turns = (
        [first_row["turn"]] if starts_with_system or first_row["is_retained"] else []
    )
    rows, turns = rows if system_turns else chain([first_row], rows), []
    while (
        chunk := list(islice(rows, budget.section_turns + budget.history_turns))
    ) or starts_with_system:
        turns = turns[max(len(turns) - budget.history_turns, 0) :]
        first_new_index = len(turns) + sum(row["is_history"] for row in chunk)
        turns += [row["turn"] for row in chunk]
        available_tokens = budget.tokens - sum(len(turn.ids) for turn in system_turns)
        spans = list(
            choose_spans(
                [len(turn.ids) for turn in turns],
                first_new_index,
                available_tokens,
                budget,
            )
        )
        if starts_with_system:
            yield _render_window(
                [], system_turns + turns[: spans.pop(0)[2] if spans else 0], budget
            )
            starts_with_system = False
        for history_start, start, end in spans:
            yield _render_window(
                system_turns + turns[history_start:start], turns[start:end], budget
            )


def _with_first_turn(turns: DataFrame, budget: Budget) -> DataFrame:
    """Add ``first_turn`` to conversations that may exceed one section. Few do, so the join rarely shuffles text."""
    turn_ranges = turns.groupBy("conv_id").agg(
        F.min("turn").alias("first_turn"), F.max("turn").alias("last_turn")
    )
    may_exceed_section = (F.col("first_turn") < 0) | (
        F.col("last_turn") >= budget.section_turns - budget.history_turns
    )
    long_conversations = materialize(
        turn_ranges.filter(may_exceed_section).drop("last_turn"), "conversations"
    )
    return join_null_safe(turns, long_conversations, ["conv_id"], "left")


def _replicate_system_turns(sections: DataFrame) -> DataFrame:
    """Replicate a conversation's initial system turn into each of its later sections."""
    is_first_turn = F.col("first_turn").isNotNull() & F.coalesce(
        F.col("turn") == F.col("first_turn"), F.lit(True)
    )
    first_turns = (
        sections.filter(is_first_turn)
        .groupBy("conv_id")
        .agg(F.min(F.struct("turn", "role", "text")).alias("turn"))
    )
    system_turns = first_turns.select("conv_id", "turn.*").filter(
        F.col("role") == "system"
    )
    later_sections = (
        sections.filter("section > 0")
        .select("conv_id", "first_turn", "section")
        .distinct()
    )
    return join_null_safe(later_sections, system_turns, ["conv_id"])


def _build_sections(conversations: DataFrame, budget: Budget) -> DataFrame:
    """Escape turns and sort them into sections. Later sections start with the system turn and the preceding history."""
    turns = conversations.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text"
    ).fillna("")
    turn_index = F.greatest(F.col("turn") - F.zeroifnull("first_turn"), F.lit(0))
    primary_section, overlap_section = (
        F.floor((turn_index + offset) / budget.section_turns)
        for offset in (0, budget.history_turns)
    )
    sections = _with_first_turn(turns, budget).withColumn(
        "section", F.explode(F.sequence(primary_section, overlap_section))
    )
    system_turns = _replicate_system_turns(sections).withColumn(
        "is_retained", F.lit(True)
    )
    all_turns = sections.withColumn(
        "is_history", F.col("section") != primary_section
    ).unionByName(system_turns, allowMissingColumns=True)
    sort_keys = ["conv_id", "section", F.desc("is_retained"), "turn", "role", "text"]
    sorted_turns = force_repartition(
        all_turns, "conv_id", "section"
    ).sortWithinPartitions(*sort_keys)
    header = F.concat(F.url_encode("role"), F.lit("\n")).alias("header")
    text = escape(F.col("text")).alias("text")
    is_long = F.col("first_turn").isNotNull().alias("is_long")
    return sorted_turns.select(
        "conv_id", "section", is_long, "is_retained", "is_history", header, text
    )


def escape(text: Column) -> Column:
    """Escape any text that could be read as a special token."""
    return F.regexp_replace(text, r"<(\\*\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    """Reverse ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*\|)", "<$1")


def format_conversations(
    conversations: DataFrame, vocabulary: Vocabulary, budget: Budget = Budget()
) -> DataFrame:
    """Convert ``conv_id``, ``turn``, ``role``, ``text`` rows to ``WINDOW_SCHEMA`` rows, ordered by section and window.

    ``loss_spans`` holds the code point ranges of the target texts. ``loss_mask`` marks their tokens and the end-of-turn
    tokens, which teach the model to stop. A turn that does not fit alongside the system turn is never truncated: it
    gets its own window, flagged ``over_budget``. Unless a conversation is flagged ``is_long``, all its windows are
    contiguous within one partition.

    A null role or text is treated as empty, and a null turn sorts first. Duplicate turn numbers are kept, ordered by
    role and text. Rows with a null ``conv_id`` form one conversation. Only an initial system turn is in every window.
    """
    if not 0 <= budget.history_turns < budget.section_turns - 1:
        raise ValueError("A section must be longer than the history.")

    def encode_rows(batches: Batches) -> Iterator[dict]:
        for block in split_text_blocks(batches):
            turns = _encode_turns(block["header"], block["text"], vocabulary)
            for row, turn in zip(
                block.drop_columns(["header", "text"]).to_pylist(), turns
            ):
                yield row | {"turn": turn}

    def build_windows(batches: Batches) -> Iterator[dict]:
        sections = groupby(
            encode_rows(batches), itemgetter("conv_id", "section", "is_long")
        )
        for (conv_id, section, is_long), rows in sections:
            for index, window in enumerate(_build_section_windows(rows, budget)):
                yield window | {
                    "conv_id": conv_id,
                    "section": section,
                    "window": index,
                    "is_long": is_long,
                }

    def format_batches(batches: Batches) -> Batches:
        return rows_to_batches(
            build_windows(batches), WINDOW_SCHEMA, lambda window: len(window["text"])
        )

    return map_batches(
        _build_sections(conversations, budget),
        format_batches,
        from_arrow_schema(WINDOW_SCHEMA).toDDL(),
    )


def parse_windows(windows: DataFrame) -> DataFrame:
    """Parse each window's text into its new ``turns`` (``role``, ``text``) and its ``loss_text``, unescaped."""
    raw_turns = F.regexp_extract_all(
        "text", F.lit(r"(?s)<\|im_start\|>(.*?)<\|im_end\|>"), 1
    )

    def parse_turn(turn: Column) -> Column:
        parts = F.split(turn, "\n", 2)
        return F.struct(
            F.url_decode(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    def extract_loss_text(span: Column) -> Column:
        return unescape(
            F.substring("text", span["start"] + 1, span["end"] - span["start"])
        )

    turns = F.transform(
        F.filter(raw_turns, lambda _, index: index >= F.col("repeated_turns")),
        parse_turn,
    )
    return windows.withColumns(
        {
            "turns": turns,
            "loss_text": F.array_join(F.transform("loss_spans", extract_loss_text), ""),
        }
    )
