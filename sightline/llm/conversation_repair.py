"""Repair conversation structure with the minimum-cost edits found by ``derivations``.

Spark detects each turn's faults and encodes a conversation as one symbol per turn. Only those symbols are sent to
Python, and Spark applies the returned edits. A typical conversation needs one shuffle.

A long conversation is split into parts. Each part is summarized by its best repair between every pair of grammar
states, the same search merges those spans in a tree aggregation, and the states selected at the root are propagated
back down. The result equals that of a single search over all turns, but no task holds more than one part.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    count_if,
    expr,
    get,
    greatest,
    lag,
    lit,
    posexplode,
    right,
    row_number,
    rtrim,
    sha2,
    struct,
    substring,
    transform,
    upper,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from sightline.llm import derivations
from sightline.llm.derivations import (
    DONE,
    END,
    ROLE_CODES,
    OTHER_ROLE,
    START,
    UNUSABLE,
    EditCosts,
    Span,
)
from sightline.llm.frames import materialize_to_parquet, text_or_empty
from sightline.operators.joins import lookup_join, salted_join
from sightline.operators.ranking import ordered_list
from sightline.operators.running import with_running_sums

TURNS_PER_PART = 256
WHITESPACE = " \t\n\v\f\r"
SENTENCE_TERMINATORS = [".", "!", "?"]
VALID_ROLE_PAIRS = ["su", "ua", "au"]
FAULT_COLUMNS = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULT_COLUMNS, "illegal", "cost")

SORT_COLUMNS = ["turn", "role", "text"]
PART_KEYS = ["conversation", "part"]
SPANS_SCHEMA = "array<struct<audit: string, cost: bigint, entry: int, exit: int>>"
REPAIR_SCHEMA = "struct<cost: bigint, audit: string, plan: array<struct<source: int, role: string>>>"


def repair_conversations(
    turns_df: DataFrame,
    costs: EditCosts = EditCosts(),
    part_turns: int = TURNS_PER_PART,
    *,
    key: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """Return each conversation's repaired ``turns``, its fault counts, and the repair's ``cost`` and ``audit``.

    The output has one row per ``part_turns`` input turns, with ``conv_id``, a zero-based ``part`` and the number of
    ``parts``. To reassemble a conversation, sum the counts and concatenate the audits and turns in part order.

    Turns are sorted by number, then role and text, nulls first. Only a turn's first fault is counted: ``blank`` (null
    or whitespace only), ``duplicate`` (role and text seen before) or ``truncated`` (not ending in ``.``, ``!`` or
    ``?``). ``gaps`` counts missing turn numbers, and ``illegal`` counts invalid role transitions.

    A repaired conversation is either empty, or an optional system turn followed by user/assistant pairs; roles are
    matched by their first letter. Turns are kept (K), reassigned the expected role (R), deleted (D) or inserted with
    empty text and a null number (I). Blank and duplicate turns are always deleted. Cost ties are broken by the
    lexicographically smallest audit. Rows with a null id form one conversation, and a null role is never valid.
    """
    if part_turns < 2 or min(costs) < 0 or min(costs.insert, costs.rerole) < 1:
        raise ValueError(f"can't repair in parts of {part_turns} turns at {costs}")
    columns = (
        struct(col(key).alias("id")),
        col(turn).cast("bigint"),
        col(role).cast("string"),
    )
    df = turns_df.select(*columns, text_or_empty(text)).toDF(
        "conversation", *SORT_COLUMNS
    )
    long_keys_df = materialize_to_parquet(
        df.groupBy("conversation").count().where(col("count") > part_turns)
    )
    if long_keys_df.isEmpty():
        return _repair_short(df, costs)
    joined_df = lookup_join(df, long_keys_df, ["conversation"])
    is_long = col("count").isNotNull()
    short_df, long_df = (
        joined_df.where(condition).drop("count") for condition in (~is_long, is_long)
    )
    return _repair_short(short_df, costs).union(
        _repair_long(long_df, costs, part_turns)
    )


def _repair_short(df: DataFrame, costs: EditCosts) -> DataFrame:
    turn_window = Window.partitionBy("conversation").orderBy(*SORT_COLUMNS)
    numbered_df = df.withColumns(
        {
            "position": row_number().over(turn_window),
            "previous": lag(struct("turn", "role")).over(turn_window),
        }
    )
    first_seen = F.min("position").over(
        Window.partitionBy("conversation", "role", "text")
    )
    parts_df = _parts(
        numbered_df.withColumns(
            {"first_said": first_seen, "part": expr("0L"), "parts": expr("1L")}
        )
    )
    return _repair_parts(
        parts_df.withColumns({"entry": lit(START), "exit": lit(DONE)}), costs
    )


def _repair_long(df: DataFrame, costs: EditCosts, part_turns: int) -> DataFrame:
    """Repair long conversations using joins, since a window would send a whole conversation to one task."""
    counted_df = with_running_sums(
        df, ["conversation"], SORT_COLUMNS, {"turns": lit(1)}
    )
    numbered_df = materialize_to_parquet(
        counted_df.select(
            *df.columns,
            col("turns_before").alias("position"),
            expr(f"turns_before DIV {part_turns}").alias("part"),
            expr(f"1 + (turns_total - 1) DIV {part_turns}").alias("parts"),
            struct("role", sha2("text", 256).alias("text")).alias("said"),
        )
    )
    first_seen_df = numbered_df.groupBy("conversation", "said").agg(
        F.min("position").alias("first_said")
    )
    next_position = (col("position") + 1).alias("position")
    lag_df = numbered_df.select(
        "conversation", next_position, struct("turn", "role").alias("previous")
    )
    joined_df = salted_join(numbered_df, first_seen_df, ["conversation", "said"])
    parts_df = materialize_to_parquet(
        _parts(
            joined_df.join(lag_df.hint("merge"), ["conversation", "position"], "left")
        )
    )
    spans = _apply_udf(
        lambda symbols: derivations.compute_turn_spans(symbols, costs),
        SPANS_SCHEMA,
        col("symbols"),
    )
    states_df = _resolve_boundary_states(
        parts_df.select(*PART_KEYS, "parts", spans.alias("spans")), part_turns
    )
    return _repair_parts(parts_df.join(states_df.hint("merge"), PART_KEYS), costs)


def _parts(df: DataFrame) -> DataFrame:
    """Aggregate to one row per part, with its fault counts, ordered turns and their ``symbols``."""
    last_char = right(rtrim("text", lit(WHITESPACE)), lit(1))
    fault = col("fault")
    initial = col("initial")
    first_fault = (
        when(last_char == "", "blank")
        .when(col("position") > col("first_said"), "duplicate")
        .when(~last_char.isin(SENTENCE_TERMINATORS), "truncated")
    )
    flagged_df = df.withColumns(
        {"fault": first_fault, "initial": substring("role", 1, 1)}
    )
    role_code = when(initial.isin(*ROLE_CODES), initial).otherwise(OTHER_ROLE)
    symbol = (
        when(fault.isNull(), role_code)
        .when(fault == "truncated", upper(role_code))
        .otherwise(UNUSABLE)
    )
    role_pair = concat_ws("", substring("previous.role", 1, 1), initial)
    # Cast to decimal because the difference between two turn numbers can overflow bigint.
    gap_size = greatest(
        col("turn").cast("decimal(20)") - col("previous.turn") - 1, lit(0)
    )
    parts_df = flagged_df.groupBy(*PART_KEYS, "parts").agg(
        F.sum(gap_size).cast("decimal(20)").alias("gaps"),
        *(count_if(fault == name).alias(name) for name in FAULT_COLUMNS),
        count_if(col("previous").isNotNull() & ~role_pair.isin(VALID_ROLE_PAIRS)).alias(
            "illegal"
        ),
        ordered_list(struct(symbol.alias("symbol"), *SORT_COLUMNS), "position").alias(
            "turns"
        ),
    )
    end_marker = when(col("part") == col("parts") - 1, END)
    return parts_df.withColumn("symbols", concat_ws("", "turns.symbol", end_marker))


def _resolve_boundary_states(parts_df: DataFrame, fan_in: int) -> DataFrame:
    """Use the parts' ``spans`` to find each one's ``entry`` and ``exit`` state in its conversation's best repair."""
    group_cols = expr(f"part DIV {fan_in}").alias("group"), expr(
        f"1 + (parts - 1) DIV {fan_in}"
    ).alias("groups")
    collected_df = parts_df.groupBy("conversation", *group_cols).agg(
        ordered_list(col("spans"), "part")
    )
    groups_df = materialize_to_parquet(collected_df.toDF(*PART_KEYS, "parts", "runs"))
    resolved_df = groups_df.where("parts = 1").withColumns(
        {"entry": lit(START), "exit": lit(DONE)}
    )
    non_root_df = groups_df.where("parts > 1")

    def to_spans(runs: list[list[dict]]) -> list[list[Span]]:
        return [[Span(**span) for span in spans] for spans in runs]

    if not non_root_df.isEmpty():
        spans = _apply_udf(
            lambda runs: derivations.merge_run_spans(to_spans(runs)),
            SPANS_SCHEMA,
            col("runs"),
        )
        states_df = _resolve_boundary_states(
            non_root_df.select(*PART_KEYS, "parts", spans.alias("spans")), fan_in
        )
        resolved_df = resolved_df.unionByName(
            non_root_df.join(states_df.hint("merge"), PART_KEYS)
        )
    input_cols = map(col, ("runs", "entry", "exit"))
    best_spans = _apply_udf(
        lambda runs, *states: derivations.select_optimal_spans(to_spans(runs), *states),
        SPANS_SCHEMA,
        *input_cols,
    )
    members_df = resolved_df.select(
        *PART_KEYS, posexplode(best_spans).alias("member", "span")
    )
    return members_df.selectExpr(
        "conversation", f"part * {fan_in} + member AS part", "span.entry", "span.exit"
    )


def _repair_parts(parts_df: DataFrame, costs: EditCosts) -> DataFrame:
    arrow_type = to_arrow_type(DataType.fromDDL(REPAIR_SCHEMA))

    @arrow_udf(REPAIR_SCHEMA)
    def find_best_repair(inputs: pa.Array) -> pa.Array:
        # Most conversations share a few symbol patterns, so solve each distinct input once per batch.
        encoded = inputs.dictionary_encode()
        distinct = (value.split() for value in encoded.dictionary.to_pylist())
        repairs = [
            derivations.repair(symbols, int(entry), int(goal), costs)
            for entry, goal, symbols in distinct
        ]
        return pa.array(repairs, arrow_type).take(encoded.indices)

    def apply_edit(step: Column) -> Column:
        source = get("turns", step["source"])
        role = coalesce(step["role"], source["role"])
        text = coalesce(source["text"], lit(""))
        return struct(
            source["turn"].alias("turn"), role.alias("role"), text.alias("text")
        )

    repairs_df = parts_df.withColumn(
        "repair", find_best_repair(concat_ws(" ", "entry", "exit", "symbols"))
    )
    return repairs_df.select(
        col("conversation.id").alias("conv_id"),
        *(
            "part",
            "parts",
            "gaps",
            *FAULT_COLUMNS,
            "illegal",
            "repair.cost",
            "repair.audit",
        ),
        transform("repair.plan", apply_edit).alias("turns"),
    )


def _apply_udf(func: Callable, result_type: str, *input_cols: Column) -> Column:
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @arrow_udf(result_type)
    def apply_rowwise(*columns: pa.Array) -> pa.Array:
        rows = zip(*columns, strict=True)
        return pa.array(
            [func(*(value.as_py() for value in row)) for row in rows], arrow_type
        )

    return apply_rowwise(*input_cols)
