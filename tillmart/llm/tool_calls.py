"""Normalise chat logs to canonical JSON, linking tool calls to their results in dependency order.

A log has one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``. Two roles contain JSON:

    tool_call   {"id": "c2", "name": "convert", "arguments": {...}, "depends_on": ["c1"]}
    tool        {"call_id": "c2", "content": ...}

Concurrent tools are logged on completion, so both calls and results may be out of order.
Only built-in Spark functions are used, and a conversation does not have to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmart.llm.tool_schemas import Tools, validate_arguments
from tillmart.operators.joins import salted_join, union_all
from tillmart.operators.sequences import with_row_numbers
from tillmart.session import Scratch

CALL, RESULT = "tool_call", "tool"

_CHAT_ROLES = ("system", "user", "assistant")
_MAX_TURN = 2**63 - 1


def link_tool_calls(turns: DataFrame, tools: Tools) -> DataFrame:
    """Return one row per message: ``conv_id``, ``position``, ``role``, ``message``, ``faults``.

    ``position`` is zero-based and follows turn order, except that a call comes after its
    dependencies and each result follows its call. ``message`` is compact JSON with keys sorted at
    every level. Invalid messages are retained: ``faults`` flags malformed, unanswered, duplicate
    and circular calls, orphaned results, and arguments that violate the tool's schema.

    Rows are deduplicated on the four input columns. Ties on ``turn`` are broken by a hash, and null
    turns sort last. Rows with a null ``conv_id`` form one conversation. Null text is treated as
    empty, and a null role is flagged. Other columns are ignored. Empty input gives empty output.
    """
    with Scratch(turns.sparkSession, "tool-calls") as scratch:
        messages = scratch.keep(_parse_turns(turns, tools))
        keyed_messages = messages.filter(F.col("key").isNotNull())
        call_results = scratch.keep(_match_calls_to_results(keyed_messages))
        call_results = call_results.join(
            _resolve_call_order(call_results, scratch), "key", "left"
        )
        linked = salted_join(
            keyed_messages, call_results.hint("shuffle_hash"), "key", "place"
        )
        all_messages = linked.unionByName(messages.filter(F.col("key").isNull()), True)
        ordered = with_row_numbers(
            _serialise_messages(all_messages), ["order"], "number", ["conv_id"]
        )
    position = (F.col("number") - 1).alias("position")
    return ordered.select("conv_id", position, "role", "message", "faults")


def build_transcripts(messages: DataFrame, part_messages: int = 1000) -> DataFrame:
    """Aggregate linked messages into one JSON document per conversation, with counts and errors.

    Conversations longer than ``part_messages`` are split across rows, numbered by ``part``.
    """
    part = F.floor(F.col("position") / part_messages).alias("part")
    ordered = F.array_sort(F.collect_list(F.struct("position", "message")))["message"]
    return messages.groupBy("conv_id", part).agg(
        F.count("*").alias("n_messages"),
        F.count_if(F.col("role") == CALL).alias("n_tool_calls"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("faults")))).alias(
            "faults"
        ),
        F.concat(F.lit('{"messages":['), F.array_join(ordered, ","), F.lit("]}")).alias(
            "json"
        ),
    )


def _call_key(call_id: Column) -> Column:
    """Build a join key that identifies a call across conversations."""
    return F.concat(
        F.coalesce(F.col("conv_id").cast("string"), F.lit("")), F.lit(":"), call_id
    )


def _collect_error_labels(checks: dict[str, Column]) -> Column:
    return F.array_compact(
        F.array(*(F.when(failed, label) for label, failed in checks.items()))
    )


def _parse_turns(turns: DataFrame, tools: Tools) -> DataFrame:
    """Deduplicate and parse turns, adding the log position (``place``) and row-level errors."""
    types = {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"}
    turns = turns.select(
        *(F.col(name).cast(dtype) for name, dtype in types.items())
    ).distinct()
    role = F.col("role")
    is_call = F.col("role") == CALL

    def get_field(name: str, data_type: str = "string") -> Column:
        return F.try_variant_get("body", f"$.{name}", data_type)

    log_position = F.struct(
        F.coalesce("turn", F.lit(_MAX_TURN)), F.xxhash64(F.struct(*types), "role")
    )
    # Some logs store the arguments as a JSON-encoded string; this parses both forms.
    arguments = F.try_parse_json(F.coalesce(get_field("arguments"), F.lit("{}")))
    parsed = turns.withColumn(
        "body", F.when(role.isin(CALL, RESULT), F.try_parse_json("text"))
    )
    parsed = parsed.withColumns(
        {
            "place": log_position.cast("struct<turn:bigint,tie:bigint>"),
            "call_id": F.when(is_call, get_field("id")).otherwise(get_field("call_id")),
            "tool": F.when(is_call, get_field("name")),
            "arguments": F.when(is_call, arguments),
        }
    )
    has_id = F.col("call_id").isNotNull()
    row_checks = {
        "unknown role": ~role.isin(*_CHAT_ROLES, CALL, RESULT) | role.isNull(),
        "malformed call": is_call & ~has_id,
        "malformed result": (role == RESULT) & ~has_id,
    }
    errors = F.when(
        is_call & has_id, validate_arguments(F.col("tool"), F.col("arguments"), tools)
    )
    # Fall back to the raw text when a message cannot be parsed.
    use_raw_text = ~has_id | (is_call & F.col("arguments").isNull())
    content = F.when(use_raw_text, F.coalesce("text", F.lit("")).cast("variant"))
    return parsed.select(
        "conv_id",
        "place",
        "role",
        "call_id",
        "tool",
        _call_key(F.col("call_id")).alias("key"),
        F.when(has_id, F.to_json("arguments")).alias("arguments"),
        F.to_json(content.otherwise(get_field("content", "variant"))).alias("content"),
        F.when(is_call, _sorted_set(get_field("depends_on", "array<string>"))).alias(
            "depends_on"
        ),
        errors.otherwise(_collect_error_labels(row_checks)).alias("faults"),
    )


def _sorted_set(values: Column) -> Column:
    return F.array_sort(F.array_distinct(F.array_compact(values)))


def _match_calls_to_results(messages: DataFrame) -> DataFrame:
    """Return the first call and the position of the first result for each call key."""
    dependencies = F.transform("depends_on", _call_key).alias("needs")
    call = F.when(
        F.col("role") == CALL, F.struct("place", "conv_id", "tool", dependencies)
    )
    result = F.when(F.col("role") == RESULT, F.col("place"))
    return messages.groupBy("key").agg(
        F.min(call).alias("call"), F.min(result).alias("result_place")
    )


def _call_sort_key(log_position: Column | str, depth: Column | int) -> Column:
    """Build a call's sort key: log position, then dependency ``depth`` at that position."""
    return F.named_struct(F.lit("place"), log_position, F.lit("depth"), F.lit(depth))


def _resolve_call_order(call_results: DataFrame, scratch: Scratch) -> DataFrame:
    """Return error flags for each call with dependencies, and a ``rank`` if it may be reordered."""
    calls = call_results.filter(F.col("call").isNotNull()).select("key", "call.*")
    deps = calls.select("key", "conv_id", "place", F.explode("needs").alias("needed"))
    call_positions = calls.select(
        F.col("key").alias("needed"), F.col("place").alias("needed_place")
    )
    deps = scratch.keep(salted_join(deps, call_positions, "needed", "key", "left"))
    missing_flags = deps.groupBy("key").agg(
        F.bool_or(F.isnull("needed_place")).alias("lacks_call")
    )

    # Only the range spanned by forward references needs sorting; log order is valid elsewhere.
    deps = deps.withColumn("conversation", _call_key(F.lit("")))
    reorder_ranges = (
        deps.filter(F.col("needed_place") >= F.col("place"))
        .groupBy("conversation")
        .agg(F.min("place").alias("first"), F.max("needed_place").alias("last"))
    )
    deps_in_range = salted_join(deps, reorder_ranges, "conversation", "key").filter(
        (F.col("needed_place") >= F.col("first")) & (F.col("place") <= F.col("last"))
    )
    edges = deps_in_range.select(
        "key", "place", "needed", _call_sort_key("needed_place", 1).alias("earliest")
    )
    return missing_flags.join(_topological_ranks(edges, scratch), "key", "left")


def _topological_ranks(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Rank calls with Kahn's algorithm, one level per pass, and flag those blocked by a cycle."""
    edges, levels = scratch.keep(edges), []
    while not edges.isEmpty():
        pending = edges.select(
            F.col("key").alias("needed"), F.lit(True).alias("waits")
        ).distinct()
        rank = F.max(F.greatest("earliest", _call_sort_key("place", 0))).alias("rank")
        calls = salted_join(edges, pending, "needed", "key", "left").groupBy("key")
        ready = calls.agg(rank, F.count("waits").alias("waits")).filter(
            F.col("waits") == 0
        )
        ready = scratch.keep(ready.select("key", "rank"))
        if ready.isEmpty():
            break
        levels.append(ready.withColumn("is_circular", F.lit(False)))
        remaining = edges.join(ready, "key", "left_anti")
        remaining = salted_join(
            remaining, ready.toDF("needed", "rank"), "needed", "key", "left"
        )
        next_rank = F.when(
            F.col("rank").isNotNull(),
            _call_sort_key("rank.place", F.col("rank.depth") + 1),
        )
        remaining = remaining.withColumn("earliest", F.coalesce(next_rank, "earliest"))
        edges = scratch.keep(remaining.drop("rank"))
    blocked = edges.select(
        "key",
        _call_sort_key("place", 0).alias("rank"),
        F.lit(True).alias("is_circular"),
    )
    return union_all([*levels, blocked.distinct()])


def _serialise_messages(messages: DataFrame) -> DataFrame:
    """Serialise each message to JSON, adding linking errors and the ``order`` sort key."""
    has_key = F.col("key").isNotNull()
    has_call = F.col("call").isNotNull()
    is_call, is_result = (has_key & (F.col("role") == role) for role in (CALL, RESULT))
    is_first_call = is_call & (F.col("place") == F.col("call.place"))
    link_checks = {
        "repeated call id": is_call & ~is_first_call,
        "call without result": is_first_call & F.col("result_place").isNull(),
        "unknown dependency": is_first_call & F.col("lacks_call"),
        "circular dependency": is_first_call & F.col("is_circular"),
        "result without call": is_result & ~has_call,
        "repeated result": is_result & (F.col("place") != F.col("result_place")),
    }
    sorts_with_call = is_first_call | (is_result & has_call)
    anchor = F.when(sorts_with_call, F.col("call.place")).otherwise(F.col("place"))
    rank = F.coalesce(F.when(sorts_with_call, F.col("rank")), _call_sort_key(anchor, 0))
    fields = {
        "arguments": F.parse_json("arguments"),
        "call_id": F.when(is_result, F.col("call_id")),
        "content": F.parse_json("content"),
        "depends_on": F.when(F.size("depends_on") > 0, F.col("depends_on")),
        "id": F.when(is_call, F.col("call_id")),
        "name": F.when(is_result, F.col("call.tool")).otherwise(F.col("tool")),
        "role": F.col("role"),
    }
    message = F.struct(*(fields[name].alias(name) for name in sorted(fields)))
    return messages.select(
        "conv_id",
        F.struct(rank, anchor, is_result, "place").alias("order"),
        "role",
        F.to_json(message, {"ignoreNullFields": "true"}).alias("message"),
        F.concat("faults", _collect_error_labels(link_checks)).alias("faults"),
    )
