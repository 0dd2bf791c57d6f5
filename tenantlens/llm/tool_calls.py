"""Format tool-calling chats: link calls to results, then sort, validate and serialise to JSON.

Each message's calls are sorted and validated within its row. Calls, results and references are then
matched with a hash join on conversation and call id. No step collects a whole conversation, so
conversations can be of any length, and messages that involve no tool are never shuffled.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantlens.functions.columns import coalesce_array, sorted_distinct
from tenantlens.llm.expressions import let
from tenantlens.llm.json_schema import (
    REFERENCE_PATTERN,
    Schema,
    canonical,
    parse_json_strict,
    find_violations,
)
from tenantlens.operators.joins import join_on

MESSAGE_KEY = ("conv_id", "turn", "message_hash")


def format_tool_chats(
    messages: DataFrame, tool_schemas: Mapping[str, Schema]
) -> DataFrame:
    """Return (conv_id, turn, step, logged_turn, role, json, problems) for each message.

    `messages` has conv_id, turn, role, text, `tool_calls` (an array of id, name and arguments as a
    JSON string) and, for the 'tool' role, the `tool_call_id` being answered. `tool_schemas` maps
    each tool to the JSON Schema of its arguments. An argument {"$ref": id} refers to the result of
    that call.

    Sorting by (turn, step) gives a topological order. Within a message, calls are sorted by
    dependency depth and then by logged order; calls in or downstream of a cycle come last. Results
    follow the calling message in the same order, as steps numbered from 1, regardless of where
    they were logged.

    `json` is canonical: sorted keys, no extra whitespace, no null fields. Arguments that are not
    valid JSON are kept as a string. `problems` lists '<id>: <problem>' for schema violations and
    for unknown_tool, malformed_arguments, circular_reference, unknown_reference, forward_reference,
    missing_id, repeated_id, unanswered, orphan_result and repeated_result. A duplicate id resolves
    to its first call and first result. No message is dropped: unlinked messages keep their turn,
    and duplicate rows are preserved. Null conv_ids form one conversation, null turns sort first,
    and other columns are ignored.
    """
    content_columns = ["role", "text", "tool_calls", "tool_call_id"]
    keyed_messages = messages.select(
        "conv_id",
        "turn",
        F.xxhash64(F.to_json(F.struct(*content_columns))).alias("message_hash"),
        "role",
        "text",
        "tool_call_id",
        F.array_compact(coalesce_array("tool_calls")).alias("calls"),
    )
    uses_tools = _is_result() | (F.size("calls") > 0)
    tool_messages = _with_ordered_calls(keyed_messages.where(uses_tools))
    linked_messages = join_on(
        tool_messages, _link_results_to_calls(tool_messages), MESSAGE_KEY, "left"
    )
    non_tool_messages = _with_ordered_calls(keyed_messages.where(~uses_tools))

    call_problems = F.flatten(
        F.transform("calls", lambda call: _validate_call(call, tool_schemas))
    )
    answered_call = F.col("answered")
    return linked_messages.unionByName(
        non_tool_messages, allowMissingColumns=True
    ).select(
        "conv_id",
        F.when(answered_call.isNull(), F.col("turn"))
        .otherwise(answered_call["turn"])
        .alias("turn"),
        F.coalesce(answered_call["step"], F.lit(0)).alias("step"),
        F.col("turn").alias("logged_turn"),
        "role",
        _serialise_message().alias("json"),
        sorted_distinct(F.concat(call_problems, coalesce_array("link_problems"))).alias(
            "problems"
        ),
    )


def _is_result() -> Column:
    return F.col("role").eqNullSafe("tool")


def _with_ordered_calls(messages: DataFrame) -> DataFrame:
    """Topologically sort `calls`, adding canonical arguments and dependency ids (`needs`)."""

    def parse_call(call: Column, position: Column) -> Column:
        def build_call_struct(arguments: Column) -> Column:
            quoted_refs = coalesce_array(
                F.regexp_extract_all(arguments, F.lit(REFERENCE_PATTERN), 1)
            )
            return F.struct(
                position.alias("position"),
                call["id"].alias("id"),
                call["name"].alias("name"),
                call["arguments"].alias("logged"),
                arguments.alias("arguments"),
                F.transform(
                    quoted_refs, lambda ref: F.parse_json(ref).cast("string")
                ).alias("needs"),
            )

        return let(canonical(parse_json_strict(call["arguments"])), build_call_struct)

    def with_sort_key(call: Column, depth: Column) -> Column:
        is_circular = depth >= F.size("calls")
        return F.struct(
            depth.alias("depth"), call.withField("circular", is_circular).alias("call")
        )

    parsed_messages = messages.withColumn("calls", F.transform("calls", parse_call))
    sorted_calls = F.sort_array(
        F.zip_with("calls", _dependency_depths(F.col("calls")), with_sort_key)
    )
    return parsed_messages.withColumn("calls", sorted_calls["call"])


def _dependency_depths(calls: Column) -> Column:
    """Return the length of the longest dependency chain for each call in a message.

    For calls in or downstream of a cycle, this equals the number of calls. Iteration stops as soon
    as the depths converge.
    """

    def build_adjacency_list(ids: Column) -> Column:
        def resolve_dependencies(call: Column) -> Column:
            positions = F.transform(
                call["needs"], lambda ref: F.array_position(ids, ref).cast("int")
            )
            return F.array_remove(positions, 0)

        return F.transform(calls, resolve_dependencies)

    def iterate_to_convergence(adjacency: Column) -> Column:
        def update_depths(state: Column, _: Column) -> Column:
            def get_depth(dependencies: Column) -> Column:
                upstream_depths = F.transform(
                    dependencies, lambda pos: F.element_at(state["depths"], pos)
                )
                return F.coalesce(F.array_max(upstream_depths) + 1, F.lit(0))

            def build_state(depths: Column) -> Column:
                return F.struct(
                    depths.alias("depths"), (depths == state["depths"]).alias("done")
                )

            return F.when(state["done"], state).otherwise(
                let(F.transform(adjacency, get_depth), build_state)
            )

        zeros = F.array_repeat(F.lit(0), F.size(adjacency))
        initial_state = F.struct(zeros.alias("depths"), F.lit(False).alias("done"))
        return F.aggregate(adjacency, initial_state, update_depths)["depths"]

    return let(let(calls["id"], build_adjacency_list), iterate_to_convergence)


def _validate_call(call: Column, tool_schemas: Mapping[str, Schema]) -> Column:
    def validate_arguments(arguments: Column) -> Column:
        argument_problems = F.when(arguments.isNull(), F.lit(["malformed_arguments"]))
        for name, schema in tool_schemas.items():
            violations = find_violations(arguments, schema, F.lit("arguments"))
            argument_problems = argument_problems.when(call["name"] == name, violations)
        return argument_problems.otherwise(F.lit(["unknown_tool"]))

    cycle_problems = F.array_compact(
        F.array(F.when(call["circular"], "circular_reference"))
    )
    problems = F.concat(
        let(F.parse_json(call["arguments"]), validate_arguments), cycle_problems
    )
    return F.transform(problems, lambda problem: F.concat_ws(": ", call["id"], problem))


def _link_results_to_calls(messages: DataFrame) -> DataFrame:
    """Return `link_problems` per message key and, for a result, its matching call (`answered`)."""

    def build_usage(kind: str, call_id: Column, step: Column, name: Column) -> Column:
        location = F.struct(
            "turn", "message_hash", step.alias("step"), name.alias("name")
        )
        return F.struct(
            F.lit(kind).alias("kind"), call_id.alias("id"), location.alias("place")
        )

    def get_call_usages(call: Column, index: Column) -> Column:
        references = F.transform(
            call["needs"],
            lambda ref: build_usage("reference", ref, index + 1, call["name"]),
        )
        return F.array_append(
            references, build_usage("call", call["id"], index + 1, call["name"])
        )

    result = build_usage(
        "result", F.col("tool_call_id"), F.lit(0), F.lit(None).cast("string")
    )
    usage_array = F.array_append(
        F.flatten(F.transform("calls", get_call_usages)), F.when(_is_result(), result)
    )
    usages = messages.select(*MESSAGE_KEY, F.inline(F.array_compact(usage_array)))

    kind = F.col("kind")
    location = F.col("place")
    call = F.col("call")
    first_usages = (
        usages.where(F.col("id").isNotNull())
        .groupBy("conv_id", "id")
        .agg(
            *(
                F.min(F.when(kind == name, location)).alias(name)
                for name in ("call", "result")
            )
        )
    )
    is_call_later = F.struct(call["turn"].alias("turn")) > F.struct("turn")
    problem = (
        F.when(F.col("id").isNull(), "missing_id")
        .when((kind == "call") & (location != call), "repeated_id")
        .when((kind == "call") & F.col("result").isNull(), "unanswered")
        .when((kind == "result") & call.isNull(), "orphan_result")
        .when((kind == "result") & (location != F.col("result")), "repeated_result")
        .when((kind == "reference") & call.isNull(), "unknown_reference")
        .when((kind == "reference") & is_call_later, "forward_reference")
    )
    formatted_problem = F.when(problem.isNotNull(), F.concat_ws(": ", "id", problem))
    return (
        join_on(usages, first_usages.hint("shuffle_hash"), ["conv_id", "id"], "left")
        .groupBy(*MESSAGE_KEY)
        .agg(
            F.collect_set(formatted_problem).alias("link_problems"),
            F.min(F.when((kind == "result") & problem.isNull(), call)).alias(
                "answered"
            ),
        )
    )


def _serialise_message() -> Column:
    def format_call(call: Column) -> Column:
        arguments = F.coalesce(
            F.parse_json(call["arguments"]), call["logged"].cast("variant")
        )
        return F.struct(
            arguments.alias("arguments"),
            call["id"].alias("id"),
            call["name"].alias("name"),
        )

    return F.to_json(
        F.struct(
            F.col("text").alias("content"),
            F.col("answered.name").alias("name"),
            "role",
            F.when(_is_result(), F.col("tool_call_id")).alias("tool_call_id"),
            F.when(F.size("calls") > 0, F.transform("calls", format_call)).alias(
                "tool_calls"
            ),
        ),
        {"ignoreNullFields": "true"},
    )
