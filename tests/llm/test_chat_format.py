"""Tests for chat formatting. All messages and tool calls are synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from hearthmark.llm.chat_format import TOOL_CALLS, format_chats
from hearthmark.llm.json_schema import schema_violations
from hearthmark.runtime import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    uses_python_worker,
    with_clashing_columns,
)

BASIC_CHAT_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TOOLS = {"add": {"type": "object", "required": ["a"]}}


def make_message(conv_id, turn, role, text):
    return conv_id, turn, role, text, None, None


def make_tool_call(conv_id, turn, *calls):
    tool_calls = [
        dict(zip(("id", "arguments", "name"), (*call, "add"))) for call in calls
    ]
    return conv_id, turn, "assistant", None, tool_calls, None


def make_tool_response(conv_id, turn, call_id, text="ok"):
    return conv_id, turn, "tool", text, None, call_id


def collect_formatted_chats(spark, rows, **options):
    messages_df = create_small_df(
        spark,
        rows,
        f"{BASIC_CHAT_SCHEMA}, tool_calls {TOOL_CALLS}, tool_call_id string",
    )
    chats_df = format_chats(
        with_clashing_columns(messages_df.repartition(3)), TOOLS, **options
    )
    assert not uses_python_worker(chats_df)
    return sorted(chats_df.collect())


def test_orders_calls_and_results_by_dependency_and_emits_canonical_json(spark):
    (chat,) = collect_formatted_chats(
        spark,
        [
            make_message(1, 5, "assistant", "Six."),
            make_tool_response(1, 2, "z", "6"),
            make_tool_response(1, 4, "x", "1"),
            make_tool_response(1, 3, "y", "3"),
            make_tool_call(
                1,
                1,
                ("z", '{"b": "${x}", "a": "${y}"}'),
                ("y", '{"a": "${x}"}'),
                ("x", '{ "b": {"d": null, "c": [1.50, "\\u00e9"]},\n"a": 1 }'),
            ),
            make_message(1, 0, "user", 'Add "these"'),
        ],
    )
    expected_calls = [
        {
            "id": "x",
            "name": "add",
            "arguments": {"a": 1, "b": {"c": [1.5, "é"], "d": None}},
        },
        {"id": "y", "name": "add", "arguments": {"a": "${x}"}},
        {"id": "z", "name": "add", "arguments": {"a": "${y}", "b": "${x}"}},
    ]
    expected_messages = [
        {"role": "user", "content": 'Add "these"'},
        {"role": "assistant", "content": "", "tool_calls": expected_calls},
        *(
            {"role": "tool", "content": text, "name": "add", "tool_call_id": call_id}
            for call_id, text in zip("xyz", "136")
        ),
        {"role": "assistant", "content": "Six."},
    ]
    json_options = {"sort_keys": True, "separators": (",", ":"), "ensure_ascii": False}
    assert chat == (
        1,
        0,
        6,
        3,
        [],
        True,
        json.dumps({"messages": expected_messages}, **json_options),
    )


def test_reports_every_validation_error_without_dropping_messages(spark):
    valid_call = ("c", '{"a": 1}')
    rows = [
        *(make_tool_call(1, 0, ("c", "{}", "divide")), make_tool_response(1, 1, "c")),
        *(make_tool_call(2, 0, ("c", '{"a":')), make_tool_response(2, 1, "c")),
        *(make_tool_call(3, 0, ("c", None)), make_tool_response(3, 1, "c")),
        *(
            make_tool_call(4, 0, valid_call),
            make_tool_response(4, 1, "d"),
            make_tool_response(4, 2, None),
        ),
        *(
            make_tool_call(5, 0, valid_call),
            make_tool_call(5, 1, valid_call),
            make_tool_response(5, 2, "c"),
            make_tool_response(5, 3, "c"),
        ),
        *(make_tool_response(6, 0, "c"), make_tool_call(6, 1, valid_call)),
        *(
            make_tool_call(7, 0, ("b", '{"a": "${c} ${q}"}')),
            make_tool_call(7, 1, valid_call),
        ),
        *(make_tool_response(7, 2, "b"), make_tool_response(7, 3, "c")),
        make_tool_call(
            8, 0, ("a", '{"a": "${b}"}'), ("b", '{"a": "${a}"}'), valid_call
        ),
        *(
            make_tool_response(8, turn, call_id)
            for turn, call_id in enumerate("abc", 1)
        ),
        make_tool_call(9, 0, (None, '{"a": 1}', None)),
    ]
    chats = collect_formatted_chats(spark, rows)
    assert [chat.problems for chat in chats] == [
        ["unknown_tool:c"],
        ["malformed_arguments:c"],
        ["invalid_arguments:c:$.a required"],
        ["orphan_result:", "orphan_result:d", "unanswered_call:c"],
        ["repeated_call_id:c", "repeated_result:c"],
        ["result_before_call:c"],
        ["forward_reference:b", "unknown_reference:b"],
        ["cyclic_reference:a", "cyclic_reference:b"],
        ["unanswered_call:", "unknown_tool:"],
    ]
    assert not any(chat.valid for chat in chats)
    assert sum(len(json.loads(chat.chat)["messages"]) for chat in chats) == len(rows)
    assert (
        json.loads(chats[1].chat)["messages"][0]["tool_calls"][0]["arguments"]
        == '{"a":'
    )


def test_formats_edge_case_messages(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 100_000)]
    rows = [make_message(1, turn, "user", text) for turn, text in enumerate(texts)]
    rows += [
        make_message(2, 0, "user", "b"),
        make_message(2, 0, "user", "a"),
        make_message(2, None, None, "first"),
    ]
    rows += [
        make_tool_call(3, 0, ("c", '{"a": 1}')),
        make_tool_response(3, 1, "c"),
        make_message(None, 0, "user", "no id"),
    ]
    first, second, third = collect_formatted_chats(spark, rows * 2)
    assert [message["content"] for message in json.loads(first.chat)["messages"]] == [
        "",
        *texts[1:],
    ]
    assert [
        tuple(message.values()) for message in json.loads(second.chat)["messages"]
    ] == [
        ("first", "unknown"),
        ("a", "user"),
        ("b", "user"),
    ]
    assert third[:6] == (3, 0, 2, 1, [], True)


def test_splits_long_conversations_without_separating_calls_from_results(spark):
    rows = [
        make_message(1, turn, "user", "hi") for turn in range(25) if turn not in (9, 10)
    ]
    rows += [make_tool_call(1, 9, ("c", '{"a": 1}')), make_tool_response(1, 10, "c")]
    chats = collect_formatted_chats(spark, rows, turns_per_part=10)
    assert [chat[1:4] for chat in chats] == [(0, 11, 1), (1, 9, 0), (2, 5, 0)]


def test_handles_missing_tool_columns_and_empty_input(spark):
    chats_df = format_chats(
        create_small_df(spark, [(1, 0, "user", "hi")], BASIC_CHAT_SCHEMA), {}
    )
    assert chats_df.first().chat == '{"messages":[{"content":"hi","role":"user"}]}'
    assert collect_formatted_chats(spark, []) == []


def test_reports_json_schema_violations(spark):
    schema = {
        "type": "object",
        "properties": {
            "n": {"type": "integer", "minimum": 1, "maximum": 5},
            "s": {
                "type": ["string", "null"],
                "minLength": 2,
                "maxLength": 3,
                "pattern": "^a",
            },
            "e": {"enum": ["x", 1]},
            "l": {
                "type": "array",
                "minItems": 1,
                "maxItems": 2,
                "items": {"type": "boolean"},
            },
            "o": {"additionalProperties": {"const": 0}},
        },
        "additionalProperties": False,
    }
    expected = {
        '{"n": 2.0, "s": null, "e": 1, "l": [true], "o": {"k": 0}}': [],
        '{"n": "2", "s": "ab", "e": "1"}': ["$.n type", "$.e enum"],
        '{"n": 0.5, "s": "b"}': [
            "$.n type",
            "$.n minimum",
            "$.s minLength",
            "$.s pattern",
        ],
        '{"n": 6, "s": "abcd", "l": []}': [
            "$.n maximum",
            "$.s maxLength",
            "$.l minItems",
        ],
        '{"n": null, "l": [true, null, false]}': [
            "$.n type",
            "$.l maxItems",
            "$.l[] type",
        ],
        '{"N": 1, "o": {"k": 1}}': ["$.o.* const", "$ additionalProperties"],
        "[1]": ["$ type"],
    }
    json_df = create_small_df(spark, [(text,) for text in expected], "text string")
    violations_df = json_df.select(
        "text", schema_violations(F.parse_json("text"), schema)
    )
    assert dict(violations_df.collect()) == expected
    with pytest.raises(ValueError, match="oneOf"):
        schema_violations(F.parse_json("text"), {"oneOf": []})
