"""Format conversations into training windows with a loss mask, using only DataFrame operations.

Prefix sums of per-turn token counts select spans of whole turns that fit a token budget. Each subsequent window
of a conversation starts with its system turn and some history; these repeated turns are excluded from the
loss. The window format is::

    <s><|start|>user<|message|>Hello<|end|><|start|>assistant<|message|>Hi<|end|></s>

A control string inside a role or text is escaped by adding a backslash after its first character, even if
backslashes are already there, so markers cannot be injected and escaping is always reversible.

Long conversations are formatted in overlapping segments. A window's end depends only on its start, so each
segment can map every possible entry offset to the entry offset of the next segment (its ``handovers``).
Composing these mappings gives the same windows as a sequential pass over the whole conversation.
"""

import re
import unicodedata
from dataclasses import dataclass
from functools import cache, partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    array_min,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    isnull,
    least,
    lit,
    octet_length,
    regexp_count,
    regexp_replace,
    row_number,
    sequence,
    sha2,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    try_element_at,
    when,
)

from funnelcast.llm.conversations import route_by_length
from funnelcast.llm.documents import to_valid_utf8
from funnelcast.operators.ranking import add_row_index_per_key
from funnelcast.operators.skew import size_aware_join
from funnelcast.runtime import checkpoint

BEGIN, FINISH = "<s>", "</s>"
TURN_START = "<|start|>"
MESSAGE = "<|message|>"
TURN_END = "<|end|>"

# The template's markers, plus two that widely used tokenizers also treat as special tokens.
CONTROL_STRINGS = (BEGIN, FINISH, TURN_START, MESSAGE, TURN_END, "[INST]", "[/INST]")

# Budget one token per marker byte, since the markers may not be in the tokenizer's vocabulary.
TURN_TOKENS = len(TURN_START + MESSAGE + TURN_END)
WINDOW_TOKENS = len(BEGIN + FINISH)

TURN_ORDER = ("unnumbered", "turn", "role", "text", "tokens")

# A slice length large enough to reach the end of any array.
MOST_ELEMENTS = 2**30

# Number of segments whose handovers are composed in a single row.
HANDOVERS_AT_ONCE = 1024


@dataclass(frozen=True)
class WindowSettings:
    """A window repeats at most ``history_turns`` turns and ``history_tokens`` tokens, excluding the system turn.

    ``segment_turns`` limits how much of a conversation is held in one row and does not affect the output.
    """

    budget: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    segment_turns: int = 1024
    target_role: str = "assistant"
    system_role: str = "system"

    def __post_init__(self):
        if min(self.budget, self.history_turns, self.segment_turns - 1) < 0:
            raise ValueError(
                "budget and history_turns must not be negative, and segment_turns must be positive"
            )

    @property
    def reach(self) -> int:
        """Upper bound on the number of turns a window can extend past its first new turn."""
        return self.budget // TURN_TOKENS


DEFAULT_WINDOWS = WindowSettings()


def _control_prefix_pattern() -> str:
    """Return a regex matching the first character of a control string, even when backslashes follow it."""
    return "|".join(
        rf"{re.escape(control[0])}(?=\\*+{re.escape(control[1:])})"
        for control in CONTROL_STRINGS
    )


def escape(text: Column) -> Column:
    """Escape all control strings in ``text``."""
    may_need_escape = reduce(
        or_,
        (
            text.contains(char)
            for char in sorted({control[0] for control in CONTROL_STRINGS})
        ),
    )
    return when(
        may_need_escape, regexp_replace(text, _control_prefix_pattern(), r"$0\\")
    ).otherwise(text)


def unescape(text: Column) -> Column:
    """The inverse of ``escape``."""
    return when(
        text.contains("\\"),
        regexp_replace(text, rf"({_control_prefix_pattern()})\\", "$1"),
    ).otherwise(text)


@cache
def _find_expanding_characters() -> tuple[str, int]:
    """Return a regex for the few characters that grow under NFC and lowercasing, and the maximum growth in bytes."""
    characters = map(chr, [*range(0xD800), *range(0xE000, 0x20000)])
    growth = {
        char: len(unicodedata.normalize("NFC", char).lower().encode())
        - len(char.encode())
        for char in characters
    }
    return (
        rf"(?=[^\x00-\xFF])[{''.join(char for char in growth if growth[char] > 0)}]",
        max(growth.values()),
    )


def token_upper_bound(text: Column) -> Column:
    """Return the maximum token count, assuming at least one byte per token and allowing for NFC and lowercasing."""
    pattern, max_growth = _find_expanding_characters()
    return octet_length(text).cast("long") + max_growth * regexp_count(
        text, lit(pattern)
    )


def _first_system_turn(settings: WindowSettings) -> Column:
    turn = struct("position", "role", "text", "tokens")
    return F.min(when(col("role") == settings.system_role, turn)).alias("system")


def _collect_turns() -> Column:
    """Aggregate turns into a sorted array with exclusive (``before``) and inclusive (``through``) token prefix sums."""
    turn = struct(
        "position",
        "role",
        "text",
        (col("through") - col("tokens")).alias("before"),
        "through",
    )
    return sort_array(collect_list(turn)).alias("turns")


def _plan_unsegmented_windows(turns: DataFrame, settings: WindowSettings) -> DataFrame:
    """Return one row per conversation with its ``turns``, first ``system`` turn and window ``spans``."""
    cumulative = (
        Window.partitionBy("conv_id")
        .orderBy(*TURN_ORDER)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    position = (row_number().over(cumulative) - 1).cast("long")
    return (
        turns.withColumns(
            {"position": position, "through": F.sum("tokens").over(cumulative)}
        )
        .groupBy("conv_id")
        .agg(_collect_turns(), _first_system_turn(settings))
        .withColumn(
            "spans",
            _chain_spans(_candidate_spans(lit(0), F.size("turns"), settings), lit(0)),
        )
    )


def _segmented(turns: DataFrame, settings: WindowSettings) -> DataFrame:
    """Plan the windows that start in each segment. Its ``turns`` include all overlap those windows could need."""
    size = settings.segment_turns
    indexed = add_row_index_per_key(
        turns, "conv_id", TURN_ORDER, "position"
    ).withColumn("key", struct("conv_id"))
    system_turns = checkpoint(indexed.groupBy("key").agg(_first_system_turn(settings)))
    segment_bounds = (
        f"greatest(position + {offset}, 0) div {size}"
        for offset in (-settings.reach, settings.history_turns)
    )
    cumulative = (
        Window.partitionBy("key", "segment")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    overlap = col("lent")
    grouped = (
        indexed.withColumn("segment", explode(sequence(*map(expr, segment_bounds))))
        .withColumn("through", F.sum("tokens").over(cumulative))
        .groupBy("key", "segment")
        .agg(
            _collect_turns(),
            expr(f"int(count_if(position < segment * {size})) AS lent"),
        )
        .filter(F.size("turns") > overlap)
    )
    candidates = _candidate_spans(
        overlap, least(overlap + size, F.size("turns")), settings
    )
    segments = checkpoint(
        size_aware_join(grouped, system_turns, ["key"]).withColumn(
            "possible", candidates
        )
    )

    def compute_next_entry(entry: Column) -> Column:
        def advance(next_start: Column, span: Column) -> Column:
            return when(span.first == next_start, span.last + 1).otherwise(next_start)

        return greatest(
            aggregate("possible", overlap + entry, advance) - overlap - size, lit(0)
        )

    next_entries = transform(
        sequence(lit(0), lit(settings.reach)), compute_next_entry
    ).alias("handovers")
    resolved = segments.join(
        _resolve_segment_entries(segments.select("key", "segment", next_entries)),
        ["key", "segment"],
    )
    return resolved.select(
        "key.*",
        "turns",
        "system",
        _chain_spans(col("possible"), overlap + col("entry")).alias("spans"),
    )


def _resolve_segment_entries(segments: DataFrame) -> DataFrame:
    """Compute each segment's ``entry``, the offset of its first window; ``handovers[entry]`` is the next segment's.

    Runs of consecutive segments are merged recursively until only one remains, whose entry offset is 0.
    """
    segments = checkpoint(segments)
    if segments.filter("segment > 0").isEmpty():
        return segments.select("key", "segment", lit(0).alias("entry"))
    runs = segments.groupBy(
        "key", expr(f"segment div {HANDOVERS_AT_ONCE}").alias("run")
    ).agg(
        sort_array(collect_list(struct("segment", "handovers"))).handovers.alias(
            "steps"
        )
    )
    compose_expr = "transform(steps[0], (unused, entry) -> aggregate(steps, entry, (at, step) -> step[at])) AS handovers"
    run_entries = _resolve_segment_entries(
        runs.selectExpr("key", "run AS segment", compose_expr)
    ).withColumnRenamed("segment", "run")
    scan_expr = "aggregate(steps, array(entry), (so_far, step) -> array_append(so_far, step[element_at(so_far, -1)]))"
    return (
        runs.join(run_entries, ["key", "run"])
        .selectExpr(
            "key",
            "run",
            f"posexplode(slice({scan_expr}, 1, size(steps))) AS (at, entry)",
        )
        .selectExpr("key", f"run * {HANDOVERS_AT_ONCE} + at AS segment", "entry")
    )


def _candidate_spans(start: Column, stop: Column, settings: WindowSettings) -> Column:
    """Return a span for each turn in ``[start, stop)``: history from ``lead``, new turns from ``first`` to ``last``."""
    turns = col("turns")

    def find_history_start(first: Column) -> Column:
        def fits_budget(lead: Column) -> Column:
            history_tokens = turns[first].before - turns[lead].before
            return (history_tokens <= settings.history_tokens) & (
                _window_token_count(lead, first) <= settings.budget
            )

        leads = sequence(greatest(first - settings.history_turns, lit(0)), first)
        return coalesce(array_min(F.filter(leads, fits_budget)), first)

    def build_span(lead: Column, offset: Column) -> Column:
        first = start + offset
        ends = sequence(first, least(first + settings.reach, F.size(turns) - 1))
        last = coalesce(
            array_max(
                F.filter(
                    ends, lambda end: _window_token_count(lead, end) <= settings.budget
                )
            ),
            first,
        )
        return struct(lead.alias("lead"), first.alias("first"), last.alias("last"))

    return transform(
        transform(sequence(start, stop - 1), find_history_start), build_span
    )


def _chain_spans(candidates: Column, start: Column) -> Column:
    """Select consecutive spans from ``candidates``, beginning with the one at ``start``."""

    def append_if_next(selected: Column, span: Column) -> Column:
        next_start = coalesce(try_element_at(selected, lit(-1)).last + 1, start)
        return when(span.first == next_start, array_append(selected, span)).otherwise(
            selected
        )

    return aggregate(
        candidates,
        array().cast("array<struct<lead: int, first: int, last: int>>"),
        append_if_next,
    )


def _repeats_system(lead: Column) -> Column:
    return coalesce(col("system.position") < col("turns")[lead].position, lit(False))


def _window_token_count(lead: Column, last: Column) -> Column:
    """Return the token count of a window covering the turns from ``lead`` to ``last``."""
    system_tokens = when(_repeats_system(lead), col("system.tokens")).otherwise(0)
    return (
        WINDOW_TOKENS
        + system_tokens
        + col("turns")[last].through
        - col("turns")[lead].before
    )


def _build_window(span: Column, settings: WindowSettings) -> Column:
    def render_turn(turn: Column, is_new: Column) -> Column:
        header = concat(lit(TURN_START), escape(turn.role), lit(MESSAGE))
        is_target = is_new & (turn.role == settings.target_role)
        return struct(
            header.alias("head"),
            escape(turn.text).alias("body"),
            is_target.alias("is_target"),
        )

    lead = span["lead"]
    first = span["first"]
    last = span["last"]
    system_count = _repeats_system(lead).cast("int")
    parts = concat(
        array_repeat(render_turn(col("system"), lit(False)), system_count),
        transform(
            F.slice("turns", lead + 1, last - lead + 1),
            lambda turn, i: render_turn(turn, lead + i >= first),
        ),
    )
    return struct(
        col("turns")[first].position.alias("first_turn"),
        (last - first + 1).alias("new_turns"),
        (system_count + first - lead).alias("repeated_turns"),
        _window_token_count(lead, last).alias("n_tokens"),
        parts.alias("parts"),
    )


def _loss_spans(parts: Column) -> Column:
    def add_part(acc: Column, part: Column) -> Column:
        start = acc.chars + F.length(part.head)
        length = F.length(part.body)
        span = struct(start.alias("start"), length.alias("length"))
        spans = when(part.is_target, array_append(acc.spans, span)).otherwise(acc.spans)
        return struct(
            (start + length + len(TURN_END)).alias("chars"), spans.alias("spans")
        )

    empty_spans = array().cast("array<struct<start: int, length: int>>")
    return aggregate(
        parts,
        struct(lit(len(BEGIN)).alias("chars"), empty_spans.alias("spans")),
        add_part,
    ).spans


def format_conversations(
    conversations: DataFrame,
    settings: WindowSettings = DEFAULT_WINDOWS,
    text_tokens: Column | None = None,
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per training window.

    Each window has ``conv_id``, ``text``, ``loss_spans`` (zero-based ``start`` and ``length``, in code points)
    covering each new target text, and ``n_tokens``. It contains ``repeated_turns`` followed by ``new_turns``, the
    first of which is at position ``first_turn`` in the conversation. Every turn is new in exactly one window.
    Tokens are counted with ``token_upper_bound``, so the actual count never exceeds ``n_tokens``. To pack windows
    more tightly, pass the exact token count of each row's escaped text as ``text_tokens``.

    Turns are never split: one that does not fit alongside the system turn gets a window flagged ``over_budget``.
    Null roles and texts are treated as empty, and null ids form one conversation. Null turn numbers sort
    last, ties are broken by role and text, and duplicate rows are kept. Malformed UTF-8 is replaced with U+FFFD
    so it cannot shift the mask. Extra columns are ignored, and empty input produces no windows.
    """
    role = to_valid_utf8("role")
    text = to_valid_utf8("text")
    tokens = (
        token_upper_bound(escape(text))
        if text_tokens is None
        else greatest(text_tokens.cast("long"), lit(0))
    )
    turns = conversations.select(
        "conv_id",
        isnull("turn").alias("unnumbered"),
        "turn",
        role.alias("role"),
        text.alias("text"),
        (TURN_TOKENS + token_upper_bound(escape(role)) + tokens).alias("tokens"),
    )
    plan_short = partial(_plan_unsegmented_windows, settings=settings)
    plan_long = partial(_segmented, settings=settings)
    windows = route_by_length(
        turns, settings.segment_turns, plan_short, plan_long
    ).select(
        "conv_id",
        inline(transform("spans", lambda span: _build_window(span, settings))),
    )
    rendered = array_join(
        transform("parts", lambda part: concat(part.head, part.body, lit(TURN_END))), ""
    )
    return windows.withColumns(
        {
            "over_budget": col("n_tokens") > settings.budget,
            "text": concat(lit(BEGIN), rendered, lit(FINISH)),
            "loss_spans": _loss_spans(col("parts")),
        }
    ).drop("parts")


def parse_turns(text: Column) -> Column:
    """Parse a window's text into an array of structs holding each turn's unescaped ``role`` and ``text``."""

    def parse_turn(turn: Column) -> Column:
        role, message = (
            unescape(substring_index(turn, MESSAGE, side)) for side in (1, -1)
        )
        return struct(role.alias("role"), message.alias("text"))

    chunks = split(text, re.escape(TURN_START))
    return transform(
        F.slice(chunks, 2, MOST_ELEMENTS),
        lambda turn: parse_turn(substring_index(turn, TURN_END, 1)),
    )


def extract_loss_texts(text: Column, spans: Column) -> Column:
    """Return the unescaped texts covered by a window's loss spans."""
    return transform(
        spans, lambda span: unescape(substring(text, span["start"] + 1, span["length"]))
    )


def compute_conversation_digests(windows: DataFrame) -> DataFrame:
    """Audit formatted windows by parsing each conversation's turns and targets back out of the text.

    Returns ``conv_id``, ``n_turns``, the SHA-256 of all turns (each as role, newline, text, newline), the length
    and SHA-256 of all text in the loss spans, ``formatted_chars`` and ``n_windows``. SHA-256 cannot be merged from
    partial results, so unlike formatting, this requires each conversation to fit in a single task.
    """
    new_turns = F.slice(
        parse_turns(col("text")), col("repeated_turns") + 1, MOST_ELEMENTS
    )
    lines = transform(
        new_turns, lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    targets = extract_loss_texts(col("text"), col("loss_spans"))
    parsed_window = struct("first_turn", lines.alias("lines"), targets.alias("targets"))
    grouped = windows.groupBy("conv_id").agg(
        sort_array(collect_list(parsed_window)).alias("read"),
        F.sum(F.length("text")).alias("formatted_chars"),
        count("*").alias("n_windows"),
    )
    all_lines = flatten("read.lines")
    all_targets = array_join(flatten("read.targets"), "")
    return grouped.select(
        "conv_id",
        F.size(all_lines).cast("long").alias("n_turns"),
        sha2(array_join(all_lines, ""), 256).alias("turns_sha256"),
        F.length(all_targets).cast("long").alias("loss_chars"),
        sha2(all_targets, 256).alias("loss_sha256"),
        "formatted_chars",
        "n_windows",
    )
