"""Expand conversations into training examples: one per reply, with all earlier turns as context.

Turns are shuffled once. The examples, whose total size is quadratic in conversation length, are
then generated without another shuffle. A very long conversation is never collected into one row.
It is sorted across tasks and split into *parts*, and each of its examples has one row per part.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    concat,
    expr,
    first,
    isnotnull,
    isnull,
    last,
    length,
    lit,
    replace,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
    xxhash64,
)

from earshot.llm.words import sanitize_text
from earshot.operators.bitmaps import filter_by_bitmap
from earshot.operators.ranking import number_rows
from earshot.sources.workspace import checkpoint_and_collect_if_small

REPLY_ROLE = "assistant"
PART_TURNS = 1024
# A part is repeated in all later examples. Each task writes it for this many examples at a time.
EXAMPLES_PER_RUN = 256


@dataclass(frozen=True)
class ChatTemplate:
    """Serialization format of a turn: ``opening``, the role, ``divider``, the text, ``closing``.

    Within a role or text, each marker and ``escape`` itself is replaced by ``escape`` plus a digit,
    so user input cannot inject a turn boundary.

    Raises:
        ValueError: if an escape sequence or another marker could accidentally form a marker.
    """

    opening: str = "<turn>"
    divider: str = "<text>"
    closing: str = "</turn>"
    escape: str = "\N{SYMBOL FOR ESCAPE}"

    def __post_init__(self) -> None:
        escape, *markers = self._controls
        if len(escape) != 1 or escape.isdigit():
            raise ValueError("the escape must be one character, and not a digit")
        if any(char == escape or char.isdigit() for char in "".join(markers)):
            raise ValueError("a marker may hold neither the escape nor a digit")
        is_nested = any(inner in outer for inner, outer in permutations(markers, 2))
        suffixes = tuple(
            marker[i:] for marker in markers for i in range(1, len(marker))
        )
        if is_nested or any(marker.startswith(suffixes) for marker in markers):
            raise ValueError(
                "markers may not overlap, neither each other nor themselves"
            )

    def escaped(self, text: Column) -> Column:
        """Escape all markers, and the escape character itself, in ``text``."""
        for index, control in enumerate(self._controls):
            text = replace(text, lit(control), lit(f"{self.escape}{index}"))
        return text

    def unescaped(self, text: Column) -> Column:
        """Invert :meth:`escaped`."""
        for index, control in reversed(list(enumerate(self._controls))):
            text = replace(text, lit(f"{self.escape}{index}"), lit(control))
        return text

    def heading(self, role: Column) -> Column:
        """Return the header before a turn's text. Appended to a context, it is a generation prompt."""
        return concat(lit(self.opening), self.escaped(role), lit(self.divider))

    def write(self, role: Column, text: Column) -> Column:
        """Serialize one complete turn."""
        return concat(self.heading(role), self.escaped(text), lit(self.closing))

    def read(self, written: Column) -> Column:
        """Parse concatenated serialized turns into an array of (``role``, ``text``) structs."""

        def parse_turn(segment: Column) -> Column:
            content = substring_index(segment, self.closing, 1)
            role, text = (
                substring_index(content, self.divider, count) for count in (1, -1)
            )
            return struct(
                self.unescaped(role).alias("role"), self.unescaped(text).alias("text")
            )

        opening_regex = "".join(f"\\x{{{ord(char):x}}}" for char in self.opening)
        return transform(array_remove(split(written, opening_regex), ""), parse_turn)

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.escape, self.opening, self.divider, self.closing


def expand_replies(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = PART_TURNS,
) -> DataFrame:
    """Build one example per assistant row of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``example`` (0-based), ``n_examples``, ``is_split``, ``part``, ``text``,
    ``loss_start`` and ``loss_end``. The text ends with the reply. Only the code points from
    ``loss_start`` up to ``loss_end``, which span the reply's text, should be trained on. So that no
    turn is lost, a conversation that does not end with a reply gets one extra example with all its
    turns and a null loss span.

    A conversation with more than ``part_turns`` turns has ``is_split`` set. Each of its examples is
    the concatenation of several rows ordered by ``part``, with the loss span in the last row. For
    other conversations ``part`` is 0.

    Every row counts as a turn, including duplicates. Turns are ordered by ``turn`` (nulls last),
    then by role and text. A null role or text is treated as empty, texts are never truncated, and
    rows with a null ``conv_id`` form one conversation. Other columns are ignored, and empty input
    produces no examples.
    """
    if part_turns < 1:
        raise ValueError("a part needs room for one turn at least")
    turns = turns.select(
        col("conv_id").cast("bigint"),
        struct(
            isnull("turn").alias("is_unnumbered"),
            col("turn").cast("bigint").alias("turn"),
            sanitize_text("role").alias("role"),
            sanitize_text("text").alias("text"),
        ).alias("turn"),
    )
    key = xxhash64("conv_id")
    long_conv_keys = checkpoint_and_collect_if_small(
        turns.groupBy("conv_id").count().filter(col("count") > part_turns).select(key)
    )
    if long_conv_keys.isEmpty():
        return _build_examples(_unsplit_conversations(turns), template)
    unsplit_df = _unsplit_conversations(
        filter_by_bitmap(turns, key, long_conv_keys, "left_anti")
    )
    split_df = _split_conversations(
        filter_by_bitmap(turns, key, long_conv_keys), part_turns
    )
    return _build_examples(unsplit_df, template).union(
        _build_examples(split_df, template)
    )


def parse_examples(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add the ``turns`` parsed from each row's text and the ``reply`` marked by its loss span."""
    start = col("loss_start")
    end = col("loss_end")
    reply_text = substring("text", (start + 1).cast("int"), (end - start).cast("int"))
    return examples.withColumns(
        {"turns": template.read(col("text")), "reply": template.unescaped(reply_text)}
    )


def _unsplit_conversations(turns: DataFrame) -> DataFrame:
    """Collect each conversation into a single part."""
    return _collect_turns(turns, "conv_id").selectExpr(
        "conv_id",
        "false AS is_split",
        "0L AS part",
        "turns",
        "0L AS replies_before",
        "n_replies + int(is_unanswered) AS n_examples",
        "0L AS first_example",
        "n_replies + int(is_unanswered) - 1 AS last_example",
    )


def _split_conversations(turns: DataFrame, part_turns: int) -> DataFrame:
    """Split long conversations into parts, with one row per part and batch of examples using it."""
    numbered_turns = number_rows(turns, ["conv_id", "turn"], "position")
    # Part boundaries come from the global row number, so a conversation's first part may be short.
    parts = _collect_turns(
        numbered_turns.withColumn("stretch", expr(f"position div {part_turns}")),
        "conv_id",
        "stretch",
    )
    running_window = Window.partitionBy("conv_id").orderBy("stretch")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_replies = F.sum("n_replies")
    is_unanswered = last("is_unanswered").over(full_window)
    part_offsets = parts.select(
        struct("conv_id", "stretch").alias("place"),
        (col("stretch") - first("stretch").over(running_window)).alias("part"),
        (n_replies.over(running_window) - col("n_replies")).alias("replies_before"),
        (n_replies.over(full_window) + is_unanswered.cast("int")).alias("n_examples"),
    )
    batch_starts = f"sequence(replies_before, n_examples - 1, {EXAMPLES_PER_RUN})"
    return (
        parts.select(struct("conv_id", "stretch").alias("place"), "conv_id", "turns")
        .join(part_offsets, "place")
        .selectExpr(
            "*", "true AS is_split", f"explode({batch_starts}) AS first_example"
        )
        .selectExpr(
            "*",
            f"least(first_example + {EXAMPLES_PER_RUN}, n_examples) - 1 last_example",
        )
        .repartition("place", "first_example")
    )


def _collect_turns(turns: DataFrame, *by: str) -> DataFrame:
    """Aggregate each bounded-size group into sorted ``turns``, ``n_replies`` and ``is_unanswered``."""
    return turns.groupBy(*by).agg(
        expr("sort_array(collect_list(turn)) AS turns"),
        expr(f"count_if(turn.role = '{REPLY_ROLE}') AS n_replies"),
        expr(
            "max(struct(turn.is_unnumbered, turn.turn, turn.role)).role"
            f" != '{REPLY_ROLE}' AS is_unanswered"
        ),
    )


def _build_examples(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    """Render each part once per example, ending at the example's reply if the part contains it."""
    reply_positions = f"array_compact(transform(turns, (t, i) -> if(t.role = '{REPLY_ROLE}', i + 1, NULL)))"
    examples = (
        parts.withColumns(
            {
                "written": transform(
                    "turns", lambda t: template.write(t["role"], t["text"])
                ),
                "replies": expr(reply_positions),
            }
        )
        .selectExpr("*", "explode(sequence(first_example, last_example)) AS example")
        .selectExpr("*", "get(replies, int(example - replies_before)) AS reply")
        .selectExpr(
            "*",
            "array_join(slice(written, 1, coalesce(reply, size(written))), '') text",
        )
    )
    reply_end = when(isnotnull("reply"), length("text").cast("bigint"))
    reply_start = reply_end - expr("length(get(written, reply - 1))")
    return examples.select(
        *("conv_id", "example", "n_examples", "is_split", "part", "text"),
        (reply_start + length(template.heading(lit(REPLY_ROLE)))).alias("loss_start"),
        (reply_end - len(template.closing)).alias("loss_end"),
    )
