"""Linking, ordering and checking tool calls. All chat turns here are made up for the tests."""

from __future__ import annotations

import json
import random
from collections import defaultdict

from pyspark.sql import functions as F

from tillmart.llm.tool_calls import CALL, RESULT, link_tool_calls, build_transcripts
from tillmart.llm.tool_schemas import validate_arguments
from tillmart.session import create_small_dataframe

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TOOLS = {
    "any": {},
    "book": {
        "type": "object",
        "properties": {
            "city": {"type": "string", "minLength": 2, "maxLength": 9},
            "nights": {"type": "integer", "minimum": 1, "maximum": 30},
            "board": {"enum": ["half", "full", 0]},
            "note": {"type": ["string", "null"]},
            "guests": {
                "type": "array",
                "items": {"type": "object", "required": ["name"]},
            },
        },
        "required": ["city"],
        "additionalProperties": False,
    },
}


def make_tool_call(call_id, *depends_on, **overrides):
    return CALL, json.dumps(
        {"name": "any", "id": call_id, "depends_on": depends_on, **overrides}
    )


def result(call_id, content="done"):
    return RESULT, json.dumps({"content": content, "call_id": call_id})


def make_turns_df(spark, *conversations):
    rows = [
        (c, n, *turn)
        for c, turns in enumerate(conversations)
        for n, turn in enumerate(turns)
    ]
    return create_small_dataframe(spark, rows, TURNS_SCHEMA)


def collect_linked_messages(turns_df):
    """Return (message, faults) pairs by conversation, asserting consecutive positions and canonical JSON."""
    messages_by_conv = defaultdict(list)
    for row in sorted(
        link_tool_calls(turns_df, TOOLS).collect(), key=lambda row: row.position
    ):
        message = json.loads(row.message)
        canonical = json.dumps(
            message, sort_keys=True, separators=(",", ":"), ensure_ascii=False
        )
        assert (row.position, row.message) == (
            len(messages_by_conv[row.conv_id]),
            canonical,
        )
        messages_by_conv[row.conv_id].append((message, row.faults))
    return messages_by_conv


def summarize_messages(messages):
    return [
        (m.get("id") or f"={m.get('call_id', '')}", *errors) for m, errors in messages
    ]


def test_arguments_are_validated_recursively(spark):
    cases = {
        '{"city":"Ulm","nights":2.0,"board":0,"note":null,"guests":[{"name":1}]}': [],
        "{}": ["$.city: missing"],
        "[]": ["$: wrong type"],
        '{"city":7,"nights":"2"}': ["$.city: wrong type", "$.nights: wrong type"],
        '{"city":null,"nights":1.5}': ["$.city: wrong type", "$.nights: wrong type"],
        '{"city":"é","nights":0}': ["$.city: too short", "$.nights: too small"],
        '{"city":"Northwick!","nights":31}': [
            "$.city: too long",
            "$.nights: too large",
        ],
        '{"city":"Ulm","board":"0","pet":1}': [
            "$.board: not a listed value",
            "$.pet: not allowed",
        ],
        '{"city":"Ulm","guests":[{},3]}': [
            "$.guests[0].name: missing",
            "$.guests[1]: wrong type",
        ],
        '{"city":': ["malformed arguments"],
    }
    df = create_small_dataframe(spark, [(text,) for text in cases], "text string")
    errors = validate_arguments(F.lit("book"), F.try_parse_json("text"), TOOLS)
    assert dict(df.select("text", errors).collect()) == cases
    for tools in (TOOLS, {}):
        unknown_tool_errors = validate_arguments(
            F.lit("other"), F.try_parse_json("text"), tools
        )
        assert df.select(unknown_tool_errors).first()[0] == ["unknown tool"]


def test_conversation_serializes_to_canonical_json(spark, without_python):
    turns = [
        ("user", 'Book "Ulm"\n'),
        result("b", {"z": [1.50, {"y": 1, "x": None}], "a": "é"}),
        make_tool_call(
            "b",
            "a",
            "a",
            name="book",
            arguments='{ "nights": 2,\n"city": "\\u0055lm" }',
        ),
        make_tool_call("a"),
        ("assistant", "Booked."),
        result("a"),
    ]
    row = build_transcripts(link_tool_calls(make_turns_df(spark, turns), TOOLS)).first()
    assert (row.n_messages, row.n_tool_calls, row.faults) == (6, 2, [])
    assert row.json == (
        '{"messages":[{"content":"Book \\"Ulm\\"\\n","role":"user"},'
        '{"arguments":{},"id":"a","name":"any","role":"tool_call"},'
        '{"call_id":"a","content":"done","name":"any","role":"tool"},'
        '{"arguments":{"city":"Ulm","nights":2},"depends_on":["a"],"id":"b","name":"book",'
        '"role":"tool_call"},'
        '{"call_id":"b","content":{"a":"é","z":[1.5,{"x":null,"y":1}]},"name":"book",'
        '"role":"tool"},{"content":"Booked.","role":"assistant"}]}'
    )


def test_reports_errors_without_dropping_messages(spark):
    actual = collect_linked_messages(
        make_turns_df(
            spark,
            [
                make_tool_call("a", "b"),
                make_tool_call("b", "a"),
                make_tool_call("c", "c"),
                *map(result, "abc"),
            ],
            [
                make_tool_call("a", "gone"),
                make_tool_call("a"),
                result("x"),
                make_tool_call("b"),
                result("b"),
                result("b", 2),
            ],
            [
                (CALL, "{broken"),
                (RESULT, "[]"),
                ("judge", "hm"),
                make_tool_call("a", arguments="{"),
            ],
        )
    )
    expected_circular = [
        [(call_id, "circular dependency"), (f"={call_id}",)] for call_id in "abc"
    ]
    assert summarize_messages(actual[0]) == sum(expected_circular, [])
    assert summarize_messages(actual[1]) == [
        ("a", "call without result", "unknown dependency"),
        ("a", "repeated call id"),
        ("=x", "result without call"),
        ("b",),
        ("=b",),
        ("=b", "repeated result"),
    ]
    assert summarize_messages(actual[2]) == [
        ("=", "malformed call"),
        ("=", "malformed result"),
        ("=", "unknown role"),
        ("a", "malformed arguments", "call without result"),
    ]
    assert actual[2][0][0] == {"content": "{broken", "role": CALL}


def test_shuffled_calls_are_topologically_sorted(spark, as_if_large):
    rng, conversations = random.Random(9), []
    for _ in range(20):
        deps = {str(n): map(str, rng.sample(range(n), min(n, 2))) for n in range(5)}
        turns = [
            turn
            for call_id in deps
            for turn in (make_tool_call(call_id, *deps[call_id]), result(call_id))
        ]
        conversations.append(rng.sample(turns, len(turns)))
    # One conversation holds most turns; its long chain is already ordered and needs no sorting passes.
    chain = [
        t
        for n in range(300)
        for t in (make_tool_call(f"{n}", *[f"{n - 1}"][:n]), result(f"{n}"))
    ]
    turns = make_turns_df(spark, *conversations, chain)
    actual = collect_linked_messages(turns)
    assert [len(actual[n]) for n in range(21)] == [10] * 20 + [600]
    for messages in actual.values():
        completed_ids = set()
        for (call, errors), (response, _) in zip(
            messages[0::2], messages[1::2], strict=True
        ):
            assert completed_ids >= set(call.get("depends_on", ())) and not errors
            assert response["call_id"] == call["id"]
            completed_ids.add(call["id"])


def test_handles_edge_case_rows(spark):
    long_text = "long " * 200_000
    rows = [
        (1, 0, "user", None),
        (1, None, "user", "last"),
        (1, 1, None, ""),
        (1, 2, "user", long_text),
    ]
    rows += [
        (None, 0, *make_tool_call("a")),
        (None, 0, *make_tool_call("a")),
        (None, 0, *result("a")),
    ]
    turns_df = create_small_dataframe(spark, rows, TURNS_SCHEMA).withColumns(
        {"place": F.lit(1), "faults": F.lit(2)}
    )
    actual = collect_linked_messages(turns_df)
    assert [message["content"] for message, _ in actual[1]] == [
        "",
        "",
        long_text,
        "last",
    ]
    assert summarize_messages(actual[None]) == [("a",), ("=a",)]

    parts_df = build_transcripts(
        link_tool_calls(turns_df, TOOLS), part_messages=3
    ).filter("conv_id = 1")
    counts = sorted(
        (row.part, row.n_messages, row.faults) for row in parts_df.collect()
    )
    assert counts == [(0, 3, ["unknown role"]), (1, 1, [])]
    assert build_transcripts(link_tool_calls(turns_df.limit(0), TOOLS)).isEmpty()
