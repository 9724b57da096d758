"""Serialize conversations with tool calls to canonical JSON, using only DataFrame operations.

A message has conv_id, turn, role and text. A message that calls tools also has ``tool_calls``, an
array of (id, name, arguments), where arguments is a JSON string in which ``${id}`` references the
result of another call. A tool result has the role "tool" and a ``tool_call_id``.

Calls and results are hash-joined on conversation and call id. Each message's calls are sorted
topologically, and their results follow the message in that order. Invalid data is not dropped; it
is reported in ``problems`` as "kind:call id", with one of these kinds:

- unknown_tool, malformed_arguments, invalid_arguments (followed by the violated rule);
- unanswered_call, repeated_call_id, orphan_result, repeated_result, result_before_call;
- unknown_reference, forward_reference, cyclic_reference.

Null text is treated as empty and long text is not truncated. A null role becomes "unknown", null
arguments become {}, and a null turn sorts first. Ties on turn are broken by message content, and
duplicate rows count once. Rows with a null conv_id are dropped, other columns are ignored
regardless of name, and empty input produces an empty result.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthmark.llm.json_schema import schema_violations
from hearthmark.runtime import checkpoint_dataframe

TOOL_CALLS = "array<struct<id: string, name: string, arguments: string>>"

_LINK_KEY = ["conv_id", "call_id"]
_REFERENCE_PATTERN = r"\$\{([^{}]+)\}"


def format_chats(
    messages: DataFrame, tool_schemas: Mapping[str, Mapping], turns_per_part: int = 4096
) -> DataFrame:
    """Return n_messages, n_calls, problems, valid and the ``chat`` JSON per conversation and part.

    ``tool_schemas`` maps each tool name to the JSON Schema of its arguments. The output JSON is
    compact and has sorted keys. Each part covers ``turns_per_part`` turn numbers, so very long
    conversations are distributed across tasks; a typical conversation fits in part 0.
    """
    turns_df = _normalize_messages(messages)
    calls_df = checkpoint_dataframe(_validate_calls(turns_df, tool_schemas))
    links_df = checkpoint_dataframe(_link_calls_to_results(calls_df, turns_df))
    entries_df = (
        _serialize_with_sort_keys(turns_df, links_df)
        .unionByName(_find_problems(calls_df, links_df), allowMissingColumns=True)
        .withColumn("part", F.expr(f"coalesce(turn DIV {turns_per_part}, 0)"))
    )
    chat_json = F.concat(
        F.lit('{"messages":['), F.array_join("messages.json", ","), F.lit("]}")
    )
    return (
        entries_df.groupBy("conv_id", "part")
        .agg(
            F.sort_array(F.collect_set("message")).alias("messages"),
            F.sort_array(F.collect_set("problem")).alias("problems"),
        )
        .select(
            "conv_id",
            "part",
            F.size("messages").alias("n_messages"),
            F.aggregate("messages.calls", F.lit(0), lambda acc, x: acc + x).alias(
                "n_calls"
            ),
            "problems",
            (F.size("problems") == 0).alias("valid"),
            chat_json.alias("chat"),
        )
    )


def _normalize_messages(messages: DataFrame) -> DataFrame:
    """Select the message columns, fill nulls that have a default, and sort the tool calls."""

    def column_or_null(name: str, data_type: str) -> Column:
        return (
            messages[name] if name in messages.columns else F.lit(None).cast(data_type)
        )

    def with_dependencies(call: Column) -> Column:
        arguments = F.coalesce(call["arguments"], F.lit("{}"))
        return F.struct(
            call["id"].alias("call_id"),
            call["name"].alias("name"),
            arguments.alias("arguments"),
            F.regexp_extract_all(arguments, F.lit(_REFERENCE_PATTERN)).alias("needs"),
        )

    tool_calls = F.array_compact(
        F.coalesce(column_or_null("tool_calls", TOOL_CALLS), F.array())
    )
    return messages.filter("conv_id IS NOT NULL").select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        column_or_null("tool_call_id", "string").alias("call_id"),
        # Distinguishes tool-calling messages in the same turn without reading their text.
        F.xxhash64(tool_calls).alias("caller"),
        _topological_sort(F.transform(tool_calls, with_dependencies)).alias("calls"),
    )


def _topological_sort(calls: Column) -> Column:
    """Sort calls with Kahn's algorithm, one layer at a time.

    Calls that are part of a cycle, or depend on one, come last and are flagged ``cyclic``.
    """

    def make_state(
        sorted_calls: Column, pending_calls: Column, made_progress: Column
    ) -> Column:
        return F.struct(
            sorted_calls.alias("placed"),
            pending_calls.alias("waiting"),
            made_progress.alias("moving"),
        )

    def add_next_layer(state: Column, _: Column) -> Column:
        def is_blocked(call: Column) -> Column:
            return F.arrays_overlap(
                call["needs"], state["waiting"]["call_id"]
            ).eqNullSafe(True)

        ready = F.filter(state["waiting"], lambda call: ~is_blocked(call))
        next_state = make_state(
            F.concat(state["placed"], ready),
            F.filter(state["waiting"], is_blocked),
            F.size(ready) > 0,
        )
        return F.when(state["moving"], next_state).otherwise(state)

    def with_cyclic_flag(call_array: Column, cyclic: bool) -> Column:
        return F.transform(
            call_array, lambda call: call.withField("cyclic", F.lit(cyclic))
        )

    return F.aggregate(
        calls,
        make_state(F.slice(calls, 1, 0), calls, F.lit(True)),
        add_next_layer,
        lambda state: F.concat(
            with_cyclic_flag(state["placed"], False),
            with_cyclic_flag(state["waiting"], True),
        ),
    )


def _validate_calls(
    turns_df: DataFrame, tool_schemas: Mapping[str, Mapping]
) -> DataFrame:
    """Return each call with its ``rank`` in its message, dependencies and validation results."""
    # Stays null for unknown tools.
    violations = F.lit(None).cast("array<string>")
    for name, schema in tool_schemas.items():
        tool_violations = schema_violations(F.col("parsed"), schema)
        violations = F.when(F.col("name") == name, tool_violations).otherwise(
            violations
        )
    return (
        turns_df.selectExpr(
            "conv_id", "turn", "caller", "posexplode_outer(calls) AS (rank, call)"
        )
        .filter("rank IS NOT NULL")
        .select("conv_id", "turn", "caller", "rank", "call.*")
        .withColumn("parsed", F.try_parse_json("arguments"))
        .withColumns({"malformed": F.isnull("parsed"), "broken": violations})
        .drop("arguments", "parsed")
    )


def _link_calls_to_results(calls_df: DataFrame, turns_df: DataFrame) -> DataFrame:
    """Return one row per conversation and call id, with its first and last call and result.

    Both sides are aggregated before the join, so duplicate ids cannot cause fan-out.
    """
    call = F.struct("turn", "caller", "rank", "name")
    calls_by_id_df = calls_df.groupBy(*_LINK_KEY).agg(
        F.min(call).alias("call"), F.max(call).alias("last_call")
    )
    results_by_id_df = (
        turns_df.filter("role = 'tool'")
        .groupBy(*_LINK_KEY)
        .agg(
            F.min(_result_struct()).alias("result"),
            F.max(_result_struct()).alias("last_result"),
        )
    )
    return calls_by_id_df.join(results_by_id_df.hint("shuffle_hash"), _LINK_KEY, "full")


def _result_struct() -> Column:
    return F.struct("turn", F.xxhash64("text").alias("content"))


def _serialize_with_sort_keys(turns_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Pair each message's sort key with its JSON. A call's first result uses the call's key."""
    results_df = turns_df.filter("role = 'tool'").join(
        links_df.hint("shuffle_hash"), _LINK_KEY, "left"
    )
    default_sort_key = F.struct("turn", "caller", F.lit(-1).alias("rank"))
    call_sort_key = F.when(
        _result_struct() == F.col("result"), F.col("call").dropFields("name")
    )
    payload = F.struct(
        F.col("text").alias("content"),
        F.col("call.name").alias("name"),
        "role",
        F.col("call_id").alias("tool_call_id"),
        F.when(F.size("calls") > 0, F.transform("calls", _canonical_call)).alias(
            "tool_calls"
        ),
    )
    message = F.struct(
        "place",
        F.to_json(payload, {"ignoreNullFields": "true"}).alias("json"),
        F.size("calls").alias("calls"),
    )
    return (
        turns_df.filter("role != 'tool'")
        .unionByName(results_df, allowMissingColumns=True)
        .withColumn("place", F.coalesce(call_sort_key, default_sort_key))
        .select("conv_id", "place.turn", message.alias("message"))
    )


def _canonical_call(call: Column) -> Column:
    """Build the output struct for a call. Malformed arguments are kept as a JSON string."""
    arguments = F.coalesce(
        F.try_parse_json(call["arguments"]), call["arguments"].cast("variant")
    )
    return F.struct(
        arguments.alias("arguments"),
        call["call_id"].alias("id"),
        call["name"].alias("name"),
    )


def _find_problems(calls_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Return (conv_id, turn, problem) for each failed check on calls, links and references."""

    def format_problem(kind: str, *details: Column) -> Column:
        return F.concat_ws(":", F.lit(kind), F.coalesce("call_id", F.lit("")), *details)

    def run_checks(df: DataFrame, **conditions: str) -> DataFrame:
        labels = F.array(
            [
                F.when(F.expr(condition), format_problem(kind))
                for kind, condition in conditions.items()
            ]
        )
        return df.select(
            "conv_id", "turn", F.explode(F.array_compact(labels)).alias("problem")
        )

    argument_problems_df = calls_df.withColumn("rule", F.explode("broken")).select(
        "conv_id",
        "turn",
        format_problem("invalid_arguments", F.col("rule")).alias("problem"),
    )
    call_problems_df = run_checks(
        calls_df,
        unknown_tool="broken IS NULL",
        malformed_arguments="malformed",
        cyclic_reference="cyclic",
    )
    link_problems_df = run_checks(
        links_df.withColumn("turn", F.expr("if(call IS NULL, result.turn, call.turn)")),
        unanswered_call="result IS NULL",
        repeated_call_id="call != last_call",
        orphan_result="call IS NULL",
        repeated_result="result != last_result",
        result_before_call="result.turn < call.turn",
    )
    call_lookup_df = links_df.selectExpr("conv_id", "call_id AS need", "call").hint(
        "shuffle_hash"
    )
    reference_problems_df = run_checks(
        calls_df.withColumn("need", F.explode("needs")).join(
            call_lookup_df, ["conv_id", "need"], "left"
        ),
        unknown_reference="call IS NULL",
        forward_reference="(call.turn, call.caller) > (turn, caller)",
    )
    return (
        argument_problems_df.union(call_problems_df)
        .union(link_problems_df)
        .union(reference_problems_df)
    )
