"""Detect structural faults in conversations and repair them with minimum-cost edits.

Fault detection and edits use built-in functions; only one symbol per row is sent to Python, for the
checkpointed search in ``edit_search``. A typical conversation needs one shuffle and forms a single part.

A long conversation of n rows is split into parts of about sqrt(n) rows, with checkpoints at the boundaries.
Each part's transition cost matrix is computed in parallel. One small task combines the matrices backward into the
checkpoint cost vectors and later propagates the entry states forward. Each part then computes its own edits.
"""

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    expr,
    get,
    greatest,
    isnull,
    left,
    lit,
    posexplode,
    right,
    row_number,
    rtrim,
    sha2,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_subtract,
    upper,
    when,
)

from funnelcast.llm.batches import prepare_text_workers
from funnelcast.llm.conversations import route_by_length
from funnelcast.llm.documents import to_valid_utf8
from funnelcast.llm.edit_search import (
    END,
    MUST_GO,
    ZERO_COSTS,
    START,
    STATES,
    EditCosts,
    find_min_cost_moves,
    terminal_costs,
    transition_cost_matrix,
)
from funnelcast.operators.ranking import add_row_index_per_key
from funnelcast.operators.skew import lookup_join, size_aware_join
from funnelcast.runtime import checkpoint, checkpoint_to_parquet

METRIC_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

WHITESPACE_CHARS = " \t\n\x0b\x0c\r"
SENTENCE_TERMINATORS = (".", "!", "?")
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")

# The difference between corrupt turn numbers can overflow a 64-bit integer.
MAX_GAPS = 2**63 - 1

PLAN_TYPE = pa.struct(
    {
        "audit": pa.string(),
        "cost": pa.int64(),
        "retained": pa.list_(pa.struct({"at": pa.int64(), "role": pa.string()})),
    }
)


@dataclass(frozen=True)
class RepairSettings:
    """Conversations longer than ``part_turns`` rows are split across tasks, which does not affect the result."""

    costs: EditCosts = EditCosts()
    part_turns: int = 1024

    def __post_init__(self):
        if min(*self.costs, self.part_turns) < 1:
            raise ValueError("all costs and part_turns must be positive")


DEFAULT_REPAIR_SETTINGS = RepairSettings()


def repair_conversations(
    conversations: DataFrame, settings: RepairSettings = DEFAULT_REPAIR_SETTINGS
) -> DataFrame:
    """Repair rows of ``conv_id``, ``turn``, ``role`` and ``text``, returning one row per conversation ``part``.

    Only a row's first fault is counted: ``blank``, ``duplicate`` (same role and text as an earlier row), or
    ``truncated`` (no sentence terminator at the end). ``gaps`` counts missing turn numbers, and ``illegal`` counts
    invalid role transitions between adjacent rows, comparing roles by first letter. Blank and duplicate rows are
    always deleted. ``audit`` encodes the minimum-cost edits (Delete, Insert an empty turn, Keep, Rerole), with ties
    broken lexicographically, and ``cost`` is their total cost. ``turns`` lists the resulting ``role``, ``text``
    and ``source_turn``.

    Null roles and texts are treated as empty, and null ids form one conversation. Null turn numbers sort first,
    ties are broken by role and text, and a repeated row counts as a duplicate. Texts of any length are compared in
    full, with malformed UTF-8 replaced by U+FFFD. Extra columns are ignored, and empty input produces no parts.
    """
    prepare_text_workers(conversations.sparkSession)
    turns = conversations.select(
        "conv_id",
        col("turn").cast("long"),
        to_valid_utf8("role").alias("role"),
        to_valid_utf8("text").alias("text"),
    )
    parts = route_by_length(
        turns,
        settings.part_turns,
        _group_as_single_part,
        partial(_split_into_parts, settings=settings),
    )

    @arrow_udf("audit string, cost long, retained array<struct<at long, role string>>")
    def plan_edits(
        symbols: pa.Array, entry_states: pa.Array, cost_vectors: pa.Array
    ) -> pa.Array:
        inputs = list(
            zip(
                symbols.to_pylist(),
                entry_states.to_pylist(),
                map(tuple, cost_vectors.to_pylist()),
            )
        )
        plan_indices = {args: i for i, args in enumerate(dict.fromkeys(inputs))}
        plans = pa.array(
            [_plan_repair(*args, settings.costs) for args in plan_indices], PLAN_TYPE
        )
        return plans.take(pa.array([plan_indices[args] for args in inputs], pa.int64()))

    def apply_edit(edit: Column) -> Column:
        source = get("turns", edit.at.cast("int"))
        role = coalesce(edit.role, source.role)
        text = coalesce(source.text, lit(""))
        return struct(
            role.alias("role"), text.alias("text"), source.turn.alias("source_turn")
        )

    part_symbols = concat_ws(
        "", "turns.symbol", when(col("part") + 1 == col("parts"), END)
    )
    return parts.withColumn("plan", plan_edits(part_symbols, "entry", "ahead")).select(
        "conv_id",
        "part",
        "parts",
        *(count.cast("long").alias(name) for name, count in _fault_counts().items()),
        "plan.cost",
        "plan.audit",
        transform("plan.retained", apply_edit).alias("turns"),
    )


def _plan_repair(
    symbols: str, entry_state: int, ahead: tuple[float, ...], costs: EditCosts
) -> tuple[str, int, list[tuple]]:
    audit, cost, retained = [], 0, []
    for i, move in enumerate(find_min_cost_moves(symbols, entry_state, ahead, costs)):
        audit.append(move.edits)
        cost += move.cost
        retained += [
            (None if edit == "I" else i, role)
            for edit, role in zip(move.edits, move.roles)
            if edit != "D"
        ]
    return "".join(audit), cost, retained


def _collect_turns() -> Column:
    """Aggregate rows into a sorted array, each with its first ``fault`` and its ``symbol`` for the edit search."""
    last_char = right(rtrim("text", lit(WHITESPACE_CHARS)), lit(1))
    initial = left("role", lit(1))
    fault = (
        when(last_char == "", "blank")
        .when(col("seen"), "duplicate")
        .when(~last_char.isin(*SENTENCE_TERMINATORS), "truncated")
    )
    role_code = when(initial.isin("s", "u", "a"), initial).otherwise("o")
    symbol = (
        when(fault.isNull(), role_code)
        .when(fault == "truncated", upper(role_code))
        .otherwise(MUST_GO)
    )
    turn = struct(
        "turn", "role", "text", "seen", fault.alias("fault"), symbol.alias("symbol")
    )
    return sort_array(collect_list(turn)).alias("turns")


def _fault_counts() -> dict[str, Column]:
    """Return fault counts for a part's ``turns``, which follow the ``previous`` row. Counts are additive across parts."""

    def count_adjacent_pairs(condition: Callable[[Column, Column], Column]) -> Column:
        return size(
            F.filter(
                "turns",
                lambda row, i: condition(
                    coalesce(get("turns", i - 1), "previous"), row
                ),
            )
        )

    def is_illegal_transition(prev: Column, row: Column) -> Column:
        return ~concat(left(prev.role, lit(1)), left(row.role, lit(1))).isin(
            *VALID_ROLE_TRANSITIONS
        )

    max_turn = array_max("turns.turn")
    min_turn = coalesce("previous.turn", array_min("turns.turn"))
    gaps = try_subtract(max_turn, min_turn) - count_adjacent_pairs(
        lambda prev, row: prev.turn < row.turn
    )
    return {
        "gaps": when(max_turn.isNull(), 0).otherwise(coalesce(gaps, lit(MAX_GAPS))),
        **{
            name: expr(f"size(filter(turns.fault, fault -> fault = '{name}'))")
            for name in METRIC_COLUMNS[1:4]
        },
        "illegal": count_adjacent_pairs(is_illegal_transition),
    }


def _group_as_single_part(turns: DataFrame) -> DataFrame:
    is_duplicate = (
        row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
        > 1
    )
    grouped = (
        turns.repartition("conv_id")
        .withColumn("seen", is_duplicate)
        .groupBy("conv_id")
        .agg(_collect_turns())
    )
    constants = {"part": 0, "parts": 1, "entry": START, "ahead": list(ZERO_COSTS)}
    return grouped.withColumns(
        {
            "previous": get("turns", -1),
            **{name: lit(constants[name]) for name in constants},
        }
    )


def _split_into_parts(turns: DataFrame, settings: RepairSettings) -> DataFrame:
    indexed = add_row_index_per_key(
        turns, "conv_id", ["turn", "role", "text"], "position"
    )
    indexed = indexed.withColumns(
        {
            "key": struct("conv_id"),
            "content": struct("conv_id", "role", sha2("text", 256)),
        }
    )
    first_positions = checkpoint(
        indexed.groupBy("content").agg(F.min("position").alias("first"))
    )
    part_size = greatest(ceil(sqrt(F.count("*"))), lit(settings.part_turns))
    part_sizes = checkpoint(
        indexed.groupBy("key").agg(
            part_size.alias("size"), ceil(F.count("*") / part_size).alias("parts")
        )
    )
    parts = checkpoint_to_parquet(
        size_aware_join(
            lookup_join(indexed, first_positions, ["content"]), part_sizes, ["key"]
        )
        .withColumn("seen", col("first") < col("position"))
        .groupBy("key", expr("position div size").alias("part"), "parts")
        .agg(_collect_turns())
        .withColumn("symbols", array_join("turns.symbol", ""))
        .withColumn("last", element_at("turns", -1).withField("text", lit(""))),
        "conversation_parts",
    )
    previous = parts.selectExpr("key", "part + 1 AS part", "last AS previous")
    boundaries = _compute_part_boundaries(
        parts.select("key", "part", "symbols"), settings.costs
    ).join(previous, ["key", "part"], "left")
    return parts.join(boundaries, ["key", "part"]).select(
        "key.*", "turns", "previous", "part", "parts", "entry", "ahead"
    )


def _compute_part_boundaries(parts: DataFrame, costs: EditCosts) -> DataFrame:
    """Compute each part's ``entry`` state and ``ahead``, the cost-to-go vector at its end."""

    @arrow_udf("array<array<double>>")
    def compute_transition_costs(symbols: pa.Array) -> pa.Array:
        return pa.array(
            [
                transition_cost_matrix(sequence, costs)
                for sequence in symbols.to_pylist()
            ]
        )

    def propagate_costs_backward(group: pa.Table) -> pa.Table:
        group = group.sort_by([("part", "descending")])
        matrices = np.array(group["passage"].to_pylist())[:-1]
        terminal = np.array(terminal_costs(costs))
        vectors = accumulate(
            matrices,
            lambda ahead, matrix: (ahead[:, None] + matrix).min(axis=0),
            initial=terminal,
        )
        return group.drop_columns("passage").append_column(
            "ahead", pa.array([vector - vector.min() for vector in vectors])
        )

    @arrow_udf("array<long>")
    def compute_exit_states(symbols: pa.Array, cost_vectors: pa.Array) -> pa.Array:
        inputs = zip(symbols.to_pylist(), map(tuple, cost_vectors.to_pylist()))
        paths = (
            [
                list(find_min_cost_moves(sequence, state, ahead, costs))
                for state in STATES
            ]
            for sequence, ahead in inputs
        )
        return pa.array([[moves[-1].state for moves in by_state] for by_state in paths])

    def propagate_states_forward(group: pa.Table) -> pa.Table:
        group = group.sort_by("part")
        states = accumulate(
            group["exits"].to_pylist()[:-1],
            lambda state, exits: exits[state],
            initial=START,
        )
        # The last part gets the END symbol, which already accounts for the terminal costs.
        cost_vectors = [*group["ahead"].to_pylist()[:-1], ZERO_COSTS]
        return pa.table(
            {
                "key": group["key"],
                "part": group["part"],
                "ahead": cost_vectors,
                "entry": list(states),
            }
        )

    schema = f"{parts.select('key', 'part').schema.toDDL()}, ahead array<double>"
    with_costs = parts.select(
        "key", "part", compute_transition_costs("symbols").alias("passage")
    )
    checkpoints = with_costs.groupBy("key").applyInArrow(
        propagate_costs_backward, schema
    )
    with_exits = (
        parts.join(checkpoints, ["key", "part"])
        .withColumn("exits", compute_exit_states("symbols", "ahead"))
        .drop("symbols")
    )
    return with_exits.groupBy("key").applyInArrow(
        propagate_states_forward, f"{schema}, entry long"
    )


def explode_repaired_turns(repairs: DataFrame) -> DataFrame:
    """Explode repairs into rows of ``conv_id``, zero-based ``turn``, ``role``, ``text`` and ``source_turn``."""
    parts = repairs.withColumns({"key": struct("conv_id"), "size": size("turns")})
    offset = F.sum("size").over(Window.partitionBy("key").orderBy("part")) - col("size")
    offsets = checkpoint(
        parts.filter("parts > 1").select("key", "part", offset.alias("before"))
    )
    return (
        size_aware_join(parts, offsets, ["key", "part"])
        .select("conv_id", "before", posexplode("turns").alias("at", "row"))
        .selectExpr("conv_id", "coalesce(before, 0) + at AS turn", "row.*")
    )


def build_repair_report(
    repairs: DataFrame, expected: DataFrame | None = None
) -> DataFrame:
    """Return each conversation's ``METRIC_COLUMNS``, ``audit`` and ``repaired_sha256`` of its ``role:text`` lines.

    A ``conv_id`` in ``expected`` that has no rows gets zero metrics, an empty audit and the empty-string digest.
    Long conversations are hashed incrementally, one part at a time; only the audit is held in memory in full.
    """
    prepare_text_workers(repairs.sparkSession)
    lines = transform("turns", lambda turn: concat(turn.role, lit(":"), turn.text))
    parts = repairs.select(
        "conv_id",
        "part",
        "parts",
        *METRIC_COLUMNS,
        "audit",
        array_join(lines, "\n").alias("text"),
    )
    report = parts.filter("parts = 1").select(
        "conv_id", *METRIC_COLUMNS, "audit", sha2("text", 256).alias("repaired_sha256")
    )
    sorted_parts = (
        parts.filter("parts > 1")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    report = report.unionByName(
        sorted_parts.mapInArrow(_merge_part_reports, report.schema.toNullable())
    )
    if expected is None:
        return report
    defaults = dict.fromkeys(METRIC_COLUMNS, 0) | {
        "audit": "",
        "repaired_sha256": hashlib.sha256().hexdigest(),
    }
    expected_ids = expected.select(col("conv_id").alias("expected_id")).distinct()
    return report.join(
        expected_ids, col("conv_id").eqNullSafe(col("expected_id")), "full"
    ).select(
        coalesce("conv_id", "expected_id").alias("conv_id"),
        *(
            when(isnull("audit"), value).otherwise(col(name)).alias(name)
            for name, value in defaults.items()
        ),
    )


def _merge_part_reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    schema = first_batch.select(["conv_id", *METRIC_COLUMNS, "audit"]).schema.append(
        pa.field("repaired_sha256", pa.string())
    )
    rows = chain.from_iterable(
        batch.to_pylist() for batch in chain([first_batch], batches)
    )
    for conv_id, parts in groupby(rows, itemgetter("conv_id")):
        totals, audit, digest, separator = (
            dict.fromkeys(METRIC_COLUMNS, 0),
            [],
            hashlib.sha256(),
            "",
        )
        for part in parts:
            totals = {name: total + part[name] for name, total in totals.items()}
            audit.append(part["audit"])
            if part["text"]:
                digest.update((separator + part["text"]).encode())
                separator = "\n"
        totals["gaps"] = min(totals["gaps"], MAX_GAPS)
        row = {
            "conv_id": conv_id,
            **totals,
            "audit": "".join(audit),
            "repaired_sha256": digest.hexdigest(),
        }
        yield pa.RecordBatch.from_pylist([row], schema)
