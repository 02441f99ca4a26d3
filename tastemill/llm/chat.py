"""Format conversations as training windows that fit a token budget.

Prefix sums over token counts split a conversation at turn boundaries. Every window after the first
starts with the system turn and a short history. These repeated turns are masked out of the loss, so
each assistant message is a training target exactly once.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, groupby, islice
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    explode,
    floor,
    least,
    lit,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastemill.config import require
from tastemill.llm.chat_template import (
    BOS_TOKEN,
    count_tokens,
    parse_turns,
    render_turn,
    unescape,
)
from tastemill.llm.joins import join_lookup
from tastemill.llm.prefix_sums import with_prefix_sums
from tastemill.session import parallelism
from tastemill.sources.storage import stage

WINDOW_SCHEMA = (
    "conv_id bigint, first_turn bigint, n_repeated int, n_tokens bigint, text string, "
    "loss_spans array<struct<start: int, end: int>>"
)
_SUMMARY_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, n_windows bigint"
)
_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class WindowBudget:
    """Limits on a window's token count and on the turns and tokens of history it repeats.

    Conversations are also split into chapters of ``chapter_turns`` turns, each of which ends a
    window, so a very long conversation can be formatted by several tasks.
    """

    max_tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    chapter_turns: int = 4096

    def __post_init__(self) -> None:
        require(self.max_tokens > 0, "a window needs room for some tokens")
        require(
            0 <= self.history_turns < self.chapter_turns,
            "the history must fit a chapter",
        )


def format_conversations(
    turns: DataFrame, sentencepiece_file: str, budget: WindowBudget = WindowBudget()
) -> DataFrame:
    """Convert ``conv_id, turn, role, text`` rows into windows with ``WINDOW_SCHEMA``.

    ``first_turn`` is the zero-based index in the conversation of the window's first new turn, which
    follows ``n_repeated`` repeated turns. ``loss_spans`` are the code point ranges of the new
    assistant messages in ``text``. Each control string counts as one token. Only the first turn can
    be the system turn. A turn too long for any window is not truncated: its window exceeds the
    budget.

    Null texts and roles are treated as empty. Turns are sorted by ``turn``, nulls last, then by
    role and text; duplicate rows are kept. Rows with a null ``conv_id`` form one conversation.
    Other columns are ignored regardless of name, and empty input produces no windows.
    """
    model_broadcast = turns.sparkSession.sparkContext.broadcast(
        Path(sentencepiece_file).read_bytes()
    )

    def format_chapters(chapters: Iterable[Iterator[dict]]) -> Iterator[tuple]:
        tokenizer = sentencepiece.SentencePieceProcessor(
            model_proto=model_broadcast.value
        )
        for chapter in chapters:
            yield from _build_windows(
                list(chapter), lambda text: len(tokenizer.encode(text)), budget
            )

    df = turns.select(col("conv_id").cast("bigint"), "turn", "role", "text")
    df = _assign_chapters(df.fillna("", ["role", "text"]), budget)
    return _map_sorted_groups(
        df, ["conv_id", "chapter"], _turn_sort_order(), format_chapters, WINDOW_SCHEMA
    )


def summarize_windows(windows: DataFrame) -> DataFrame:
    """Parse windows and return one row of counts and SHA-256 digests per conversation.

    ``turns_sha256`` covers the role and text of every turn, each followed by a newline, and
    ``loss_sha256`` covers the unescaped text in the loss spans. Hashing is sequential, so each
    conversation's windows are streamed through a single task.
    """
    return _map_sorted_groups(
        windows,
        ["conv_id"],
        ["first_turn"],
        lambda groups: map(_summarize_conversation, groups),
        _SUMMARY_SCHEMA,
    )


def plan_windows(
    token_counts: list[int], first_new: int, has_system: bool, budget: WindowBudget
) -> Iterator[tuple[list[int], range]]:
    """Yield the indices of each window's repeated and new turns, starting at ``first_new``."""
    prefix_sums = list(accumulate(token_counts, initial=0))
    while first_new < len(token_counts):
        system_indices = [0] if has_system and first_new else []
        capacity = budget.max_tokens - 1 - prefix_sums[len(system_indices)]
        min_offset = max(
            prefix_sums[first_new] - budget.history_tokens,
            prefix_sums[first_new + 1] - capacity,
        )
        min_start = max(first_new - budget.history_turns, len(system_indices))
        start = bisect_left(prefix_sums, min_offset, min_start, first_new)
        end = max(
            first_new + 1, bisect_right(prefix_sums, prefix_sums[start] + capacity) - 1
        )
        yield [*system_indices, *range(start, first_new)], range(first_new, end)
        first_new = end


def _build_windows(
    turns: list[dict], count_text: Callable[[str], int], budget: WindowBudget
) -> Iterator[tuple]:
    """Yield the windows of one chapter. Turns copied from earlier chapters must come first."""
    rendered = [render_turn(turn["role"], turn["text"]) for turn in turns]
    token_counts = [count_tokens("".join(parts), count_text) for parts in rendered]
    n_borrowed = sum(turn["borrowed"] for turn in turns)
    turn_offset = turns[0]["chapter"] * budget.chapter_turns - n_borrowed
    has_system = turns[0]["role"] == "system" and turns[0]["may_lead"]
    for repeated, new in plan_windows(token_counts, n_borrowed, has_system, budget):
        indices = [*repeated, *new]
        parts = [BOS_TOKEN, *[part for i in indices for part in rendered[i]]]
        end_offsets = list(accumulate(map(len, parts)))
        text_spans = zip(indices, zip(end_offsets[1::3], end_offsets[2::3]))
        loss_spans = [
            span
            for i, span in text_spans
            if i in new and turns[i]["role"] == "assistant"
        ]
        n_tokens = 1 + sum(token_counts[i] for i in indices)
        first_turn = turn_offset + new.start
        yield turns[0]["conv_id"], first_turn, len(repeated), n_tokens, "".join(
            parts
        ), loss_spans


def _assign_chapters(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Add ``chapter``, and copy turns into later chapters that may repeat them, as ``borrowed``."""
    chapter_size = budget.chapter_turns
    turns = turns.withColumn("key", xxhash64("conv_id"))
    long_counts = stage(
        turns.groupBy("key").count().filter(col("count") > chapter_size)
    )
    single_chapter_cols = {
        "chapter": lit(0),
        "borrowed": lit(False),
        "may_lead": lit(True),
    }
    if long_counts.isEmpty():
        return turns.withColumns(single_chapter_cols)
    short_df = join_lookup(turns, long_counts, "key", "left_anti").withColumns(
        single_chapter_cols
    )
    long_df = join_lookup(
        turns, with_prefix_sums(long_counts, ["key"], origin="count"), "key", "inner"
    )
    long_df = with_prefix_sums(
        long_df.withColumn("one", lit(1)), ["key", *_turn_sort_order()], rank="one"
    )
    turn_index = col("rank") - col("origin")
    own_chapter = floor(turn_index / chapter_size)
    last_chapter = floor((col("count") - 1) / chapter_size)
    history_chapter = least(
        last_chapter, floor((turn_index + budget.history_turns) / chapter_size)
    )
    max_chapter = when(
        (turn_index == 0) & (col("role") == "system"), last_chapter
    ).otherwise(history_chapter)
    long_df = long_df.withColumn("chapter", explode(sequence(own_chapter, max_chapter)))
    long_df = long_df.withColumns(
        {"borrowed": col("chapter") > own_chapter, "may_lead": turn_index == 0}
    )
    return short_df.union(long_df.select(short_df.columns))


def _turn_sort_order() -> list[Column]:
    return [asc_nulls_last("turn"), col("role"), col("text")]


def _summarize_conversation(windows: Iterator[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_windows = 0
    for window in windows:
        formatted = window["text"]
        for role, text in islice(parse_turns(formatted), window["n_repeated"], None):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in window["loss_spans"]:
            target = unescape(formatted[span["start"] : span["end"]])
            loss_hash.update(target.encode())
            loss_chars += len(target)
        formatted_chars += len(formatted)
        n_windows += 1
    summary = n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest()
    return window["conv_id"], *summary, formatted_chars, n_windows


def _map_sorted_groups(
    df: DataFrame, keys: list[str], order: list, func: Callable, schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's groups, given as sorted row iterators; it yields tuples."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = (record for batch in batches for record in batch.to_pylist())
        results = func(group for _, group in groupby(records, itemgetter(*keys)))
        while batch_rows := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*batch_rows)), schema=arrow_schema)

    partitioned = df.repartition(parallelism(df.sparkSession), *keys)
    return partitioned.sortWithinPartitions(*keys, *order).mapInArrow(
        process_partition, schema
    )
