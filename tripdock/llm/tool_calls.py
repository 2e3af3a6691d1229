"""Convert tool-use chats to ordered, validated, canonical JSON using only built-in Spark functions.

A message may have ``tool_calls``, a JSON array of ``{"id", "name", "arguments", "depends_on"}``.
The name and arguments may also be nested under ``"function"``, and the arguments may be a
JSON-encoded string. A message with a ``tool_call_id`` is the result of the call with that ID in
the same conversation.

A call can only depend on calls in earlier turns or in the same message. Topologically sorting each
message's calls therefore orders the whole conversation without having to group its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripdock.cluster import pin
from tripdock.llm.joins import salted_join
from tripdock.llm.json_schema import json_type, parse_json_strict, schema_violations

_FUNCTION_SCHEMA = "name: string, arguments: string"
_TOOL_CALL_SCHEMA = f"id: string, {_FUNCTION_SCHEMA}, function: struct<{_FUNCTION_SCHEMA}>, depends_on: array<string>"
_CALL_JOIN_KEYS = ["conv_id", "call_id"]


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Link tool calls to their results and return one row per message, call and result.

    The output columns are ``conv_id, turn, step, kind, call_id, problems, json``.

    ``messages`` requires ``conv_id, turn, role, text`` and may include ``tool_calls`` and
    ``tool_call_id``; other columns are ignored. ``tools`` has each tool's ``name`` and the JSON
    Schema of its ``parameters``.

    When sorted by turn and step, a message precedes its calls, a call follows its dependencies,
    and a result directly follows its call, regardless of the turn it was logged in. Independent
    calls keep their order. ``json`` is compact, with sorted keys and no top-level null fields; a
    result that is a JSON object or array is embedded as nested JSON. ``problems`` lists:

    - for a message, ``malformed_tool_calls``;
    - for a call, ``missing_id``, ``duplicate_id``, ``missing_result``, ``unknown_tool``,
      ``malformed_arguments``, ``cyclic_dependency`` (these calls sort last), ``unmet_dependency``
      and any violations of the tool's schema;
    - for a result, ``orphan_result`` (it keeps its original turn) and ``duplicate_result``.

    No rows are dropped: duplicate rows produce duplicate events with duplicate IDs, and a result
    is linked to the first call with its ID. Null turns sort first. Calls and results with a null
    ``conv_id`` are never linked.
    """
    missing_columns = {"tool_calls", "tool_call_id"} - set(messages.columns)
    messages = messages.withColumns(
        dict.fromkeys(missing_columns, F.lit(None).cast("string"))
    )
    messages = messages.select(
        "conv_id", "turn", "role", "text", "tool_calls", "tool_call_id"
    )
    messages = messages.withColumn(
        "calls", F.from_json("tool_calls", f"array<struct<{_TOOL_CALL_SCHEMA}>>")
    )
    is_result = F.col("tool_call_id").isNotNull() | F.col("role").eqNullSafe("tool")

    calls = pin(_topologically_sort_calls(messages))
    messages = messages.withColumnRenamed("tool_call_id", "call_id")
    results = pin(
        messages.filter(is_result).select(*_CALL_JOIN_KEYS, "turn", "text", _row_key())
    )
    call_summary = pin(_summarize_call_ids(calls, results))
    is_malformed = (F.trim("tool_calls") != "") & F.col("calls").isNull()
    message_events = _build_events(
        messages.filter(~is_result).withColumn("step", F.lit(0)),
        "message",
        _matching_condition_names({"malformed_tool_calls": is_malformed}),
        role=F.col("role"),
        content=F.col("text"),
    )
    return message_events.union(_build_call_events(calls, call_summary, tools)).union(
        _build_result_events(results, call_summary)
    )


def _row_key() -> Column:
    """Return a salting key that is unique even for duplicate rows. Stable only after ``pin``."""
    return F.monotonically_increasing_id().alias("row_key")


def _topologically_sort_calls(messages: DataFrame) -> DataFrame:
    """Return one row per call, ordered by Kahn's algorithm.

    Calls get odd step numbers so that each result can take the following even step.
    """
    calls = F.col("calls")

    def schedule_ready_calls(state: Column, _: Column) -> Column:
        def is_blocked(call: Column) -> Column:
            return F.arrays_overlap(
                call["depends_on"], state["waiting"]["id"]
            ).eqNullSafe(True)

        ready = F.filter(state["waiting"], lambda call: ~is_blocked(call))
        waiting = F.filter(state["waiting"], is_blocked)
        return F.struct(
            F.concat(state["done"], ready).alias("done"), waiting.alias("waiting")
        )

    initial_state = F.struct(F.slice(calls, 1, 0).alias("done"), calls.alias("waiting"))
    sort_states = messages.filter("tool_calls IS NOT NULL").withColumn(
        "sort", F.aggregate(calls, initial_state, schedule_ready_calls)
    )
    ranked_calls = sort_states.select(
        "*", F.posexplode(F.concat("sort.done", "sort.waiting")).alias("rank", "call")
    )
    return ranked_calls.select(
        "conv_id",
        "turn",
        (2 * F.col("rank") + 1).alias("step"),
        F.col("call.id").alias("call_id"),
        F.coalesce("call.name", "call.function.name").alias("name"),
        F.coalesce("call.arguments", "call.function.arguments", F.lit("{}")).alias(
            "arguments"
        ),
        F.array_sort(F.array_distinct(F.array_compact("call.depends_on"))).alias(
            "depends_on"
        ),
        (F.col("rank") >= F.size("sort.done")).alias("is_cyclic"),
        _row_key(),
    )


def _summarize_call_ids(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Return the first call, call count and result count for each ``(conv_id, call_id)``."""
    call_stats = calls.dropna(subset=_CALL_JOIN_KEYS).groupBy(_CALL_JOIN_KEYS)
    call_stats = call_stats.agg(
        F.min(F.struct("turn", "step", "name")).alias("first"),
        F.count("*").alias("n_calls"),
    )
    result_counts = results.groupBy(_CALL_JOIN_KEYS).agg(
        F.count("*").alias("n_results")
    )
    return call_stats.join(result_counts.hint("shuffle_hash"), _CALL_JOIN_KEYS, "left")


def _build_call_events(
    calls: DataFrame, call_summary: DataFrame, tools: DataFrame
) -> DataFrame:
    deps = calls.select(
        "conv_id", "turn", "row_key", F.explode("depends_on").alias("call_id")
    )
    deps = salted_join(deps, call_summary, _CALL_JOIN_KEYS, "row_key", "left")
    is_forward_ref = F.struct(F.col("first.turn").alias("turn")) > F.struct("turn")
    unmet_counts = (
        deps.filter(F.col("first").isNull() | is_forward_ref).groupBy("row_key").count()
    )
    schemas = tools.groupBy("name").agg(F.max("parameters").alias("parameters"))
    schemas = schemas.withColumn("is_known", F.lit(True))

    calls = salted_join(calls, call_summary, _CALL_JOIN_KEYS, "row_key", "left").join(
        unmet_counts, "row_key", "left"
    )
    calls = salted_join(calls, schemas, ["name"], "row_key", "left")
    calls = calls.withColumns(
        {
            "value": parse_json_strict("arguments"),
            "schema": F.try_parse_json("parameters"),
        }
    )
    error_conditions = {
        "missing_id": F.col("call_id").isNull(),
        "duplicate_id": F.col("n_calls") > 1,
        "missing_result": F.col("n_results").isNull(),
        "unknown_tool": F.col("is_known").isNull(),
        "malformed_arguments": ~json_type(F.col("value")).eqNullSafe("object"),
        "cyclic_dependency": F.col("is_cyclic"),
        "unmet_dependency": F.col("count") > 0,
    }
    return _build_events(
        calls,
        "tool_call",
        F.concat(
            _matching_condition_names(error_conditions),
            schema_violations(F.col("value"), F.col("schema")),
        ),
        id=F.col("call_id"),
        name=F.col("name"),
        arguments=F.coalesce("value", F.col("arguments").cast("variant")),
        depends_on=F.when(F.size("depends_on") > 0, F.col("depends_on")),
    )


def _build_result_events(results: DataFrame, call_summary: DataFrame) -> DataFrame:
    results = salted_join(results, call_summary, _CALL_JOIN_KEYS, "row_key", "left")
    is_orphan = F.col("first").isNull()
    parsed_json = F.when(F.col("text").rlike(r"^\s*[\[{]"), parse_json_strict("text"))
    sort_columns = {
        "turn": F.when(is_orphan, F.col("turn")).otherwise(F.col("first.turn")),
        "step": F.coalesce(F.col("first.step") + 1, F.lit(0)),
    }
    return _build_events(
        results.withColumns(sort_columns),
        "tool_result",
        _matching_condition_names(
            {"orphan_result": is_orphan, "duplicate_result": F.col("n_results") > 1}
        ),
        id=F.col("call_id"),
        name=F.col("first.name"),
        content=F.coalesce(parsed_json, F.col("text").cast("variant")),
    )


def _matching_condition_names(conditions: dict[str, Column]) -> Column:
    """Return an array column with the names of the conditions that evaluate to true."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )


def _build_events(
    df: DataFrame, kind: str, problems: Column, **fields: Column
) -> DataFrame:
    # Variants already keep their keys sorted, so only the top-level fields need sorting.
    fields["type"] = F.lit(kind)
    event = F.struct(*(fields[name].alias(name) for name in sorted(fields)))
    return df.select(
        "conv_id",
        "turn",
        "step",
        F.lit(kind).alias("kind"),
        "call_id",
        problems.alias("problems"),
        F.to_json(event, {"ignoreNullFields": "true"}).alias("json"),
    )
