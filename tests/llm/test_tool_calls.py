# All chat turns and tool calls in this file are synthetic test data.
import graphlib
import json
import random

import pytest
from pyspark.sql import functions as F

from tenantlens.llm.json_schema import canonical, parse_json_strict, find_violations
from tenantlens.llm.tool_calls import format_tool_chats
from tests.llm.corpus import make_df
from tests.support import collect_dicts, collect_sorted_tuples

MESSAGES_SCHEMA = (
    "conv_id long, turn long, role string, text string, "
    "tool_calls array<struct<id string, name string, arguments string>>, tool_call_id string"
)
TOOLS = {"echo": {"type": "object"}, "add": {"required": ["terms"]}}
TRIP_JSON_SCHEMA = {
    "type": "object",
    "required": ["city"],
    "additionalProperties": False,
    "properties": {
        "city": {"type": "string", "minLength": 2, "pattern": "^[A-Z]"},
        "days": {"type": ["integer", "null"], "minimum": 1, "maximum": 9},
        "mode": {"enum": ["rail", 1]},
        "notes": {"additionalProperties": {"type": "boolean"}},
        "stops": {"maxItems": 2, "items": {"properties": {"km": {"type": "number"}}}},
    },
}


def call(call_id: str | None, *dependencies: str, name: str = "echo") -> dict:
    arguments = json.dumps({"inputs": [{"$ref": dep_id} for dep_id in dependencies]})
    return {"id": call_id, "name": name, "arguments": arguments}


def tool_call_message(turn: int, *calls: dict, conv_id: int = 1) -> tuple:
    return (conv_id, turn, "assistant", None, list(calls), None)


def tool_result_message(turn: int, call_id: str | None, conv_id: int = 1) -> tuple:
    return (conv_id, turn, "tool", f"result {turn}", None, call_id)


def evaluate_on_texts(spark, texts: list[str], build_expr) -> list:
    parsed_df = make_df(spark, list(enumerate(texts))).withColumn(
        "value", parse_json_strict(F.col("text"))
    )
    return [
        result
        for _, result in collect_sorted_tuples(
            parsed_df.select("doc_id", build_expr(F.col("value")))
        )
    ]


def test_canonical_form_and_strict_parsing(spark):
    expected = {
        ' { "b" : [1.50, 2.0, null], "a" : {"z": "\\u00e9\\/", "y": true} } ': (
            '{"a":{"y":true,"z":"é/"},"b":[1.5,2,null]}'
        ),
        **dict.fromkeys(
            ["{}]", "{}}", '{},"a":1', "{},1", "{} x", '{"a":1,"a":2}', "{'a':1}", ""]
        ),
    }
    assert evaluate_on_texts(spark, list(expected), canonical) == list(
        expected.values()
    )


def test_arguments_are_validated_recursively(spark):
    expected = {
        '{"city": "Oslo", "days": 2.0, "mode": 1, "stops": [{"km": 1.5}]}': [],
        '{"city": {"$ref": "c1"}, "days": null, "notes": {"a": true}}': [],
        '{"days": 1.5, "x": 1}': [
            "/city: required",
            "/days: type",
            "/x: additionalProperties",
        ],
        '{"city": "o", "days": 10}': [
            "/city: pattern",
            "/city: minLength",
            "/days: maximum",
        ],
        '{"city": null, "mode": "1"}': ["/city: type", "/mode: enum"],
        '{"city": "Oslo", "notes": {"a": 1}}': ["/notes/a: type"],
        '{"city": "Oslo", "stops": [1, {"km": ""}, {}]}': [
            "/stops: maxItems",
            "/stops/1/km: type",
        ],
        "[]": [": type"],
    }
    actual = evaluate_on_texts(
        spark,
        list(expected),
        lambda value: find_violations(value, TRIP_JSON_SCHEMA, F.lit("")),
    )
    assert actual == list(expected.values())
    with pytest.raises(ValueError, match="oneOf"):
        find_violations(F.col("value"), {"oneOf": []}, F.lit(""))


def test_calls_and_results_are_topologically_sorted(spark):
    rng, messages, graphs = random.Random(1), [], {}
    for conv_id in range(30):
        call_ids = [
            f'call "{i}"' for i in range(200 if conv_id == 0 else rng.randrange(1, 9))
        ]
        graphs[conv_id] = {
            call_id: rng.sample(call_ids[:n], min(n, 2))
            for n, call_id in enumerate(call_ids)
        }
        calls = [
            call(call_id, *graphs[conv_id][call_id])
            for call_id in rng.sample(call_ids, len(call_ids))
        ]
        messages += [
            tool_call_message(5, *calls, conv_id=conv_id),
            (conv_id, 6, "user", "thanks", None, None),
        ]
        messages += [
            tool_result_message(rng.randrange(99), call_id, conv_id)
            for call_id in call_ids
        ]
    rows = collect_dicts(
        format_tool_chats(make_df(spark, messages, MESSAGES_SCHEMA), TOOLS).orderBy(
            "turn", "step"
        )
    )
    assert not any(row["problems"] for row in rows)

    for conv_id, graph in graphs.items():
        first, *results, last = (
            json.loads(r["json"]) for r in rows if r["conv_id"] == conv_id
        )
        order = [tool_call["id"] for tool_call in first["tool_calls"]]
        assert [result["tool_call_id"] for result in results] == order and last[
            "role"
        ] == "user"
        assert sorted(order) == sorted(graphlib.TopologicalSorter(graph).static_order())
        assert all(
            order.index(dep_id) < order.index(call_id)
            for call_id in graph
            for dep_id in graph[call_id]
        )


def test_reports_all_validation_errors_without_dropping_messages(spark):
    messages = [
        tool_call_message(
            1, call("a", "b"), call("b", "a"), call("c", "later"), call("d", "nowhere")
        ),
        *(
            tool_result_message(2 + i, call_id)
            for i, call_id in enumerate(["a", "b", "c", "c", "z", None])
        ),
        tool_call_message(
            8,
            call("later", name="add"),
            call("a", name="sing"),
            call(None) | {"arguments": "{"},
        ),
        tool_result_message(9, "later"),
        tool_result_message(10, "d", conv_id=2),
    ]
    formatted_df = format_tool_chats(make_df(spark, messages, MESSAGES_SCHEMA), TOOLS)
    cycle_errors = ["a: circular_reference", "b: circular_reference"]
    reference_errors = ["later: forward_reference", "nowhere: unknown_reference"]
    call_errors = [
        "a: repeated_id",
        "a: unknown_tool",
        "later: arguments/terms: required",
    ]
    assert collect_sorted_tuples(
        formatted_df, "logged_turn", "turn", "step", "problems"
    ) == [
        (1, 1, 0, [*cycle_errors, "d: unanswered", *reference_errors]),
        (2, 1, 3, []),
        (3, 1, 4, []),
        (4, 1, 1, []),
        (5, 5, 0, ["c: repeated_result"]),
        (6, 6, 0, ["z: orphan_result"]),
        (7, 7, 0, ["missing_id"]),
        (8, 8, 0, [*call_errors, "malformed_arguments", "missing_id"]),
        (9, 8, 1, []),
        (10, 10, 0, ["d: orphan_result"]),
    ]


def test_handles_edge_case_rows_and_column_collisions(spark):
    long_text = "x" * 1_000_000
    unsorted_keys_call = {
        "id": "a",
        "name": "echo",
        "arguments": json.dumps({"z": long_text, "b": None}),
    }
    request = (None, None, "assistant", "", [None, unsorted_keys_call], None)
    messages = [request, request, tool_result_message(None, "a", None), (None,) * 6]
    messages_df = make_df(
        spark, [(*row, 1) for row in messages], f"{MESSAGES_SCHEMA}, calls int"
    )
    expected_call_json = (
        f'{{"arguments":{{"b":null,"z":"{long_text}"}},"id":"a","name":"echo"}}'
    )
    assert collect_sorted_tuples(
        format_tool_chats(messages_df, TOOLS), "step", "json", "problems"
    ) == [
        *[
            (
                0,
                f'{{"content":"","role":"assistant","tool_calls":[{expected_call_json}]}}',
                [],
            )
        ]
        * 2,
        (0, "{}", []),
        (
            1,
            '{"content":"result None","name":"echo","role":"tool","tool_call_id":"a"}',
            [],
        ),
    ]
    assert format_tool_chats(make_df(spark, [], MESSAGES_SCHEMA), {}).isEmpty()
