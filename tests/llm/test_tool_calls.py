"""Tests for tool call linking. All chat turns, tools and results are synthetic."""

import graphlib
import json
import random
import re

import pytest
from pyspark.sql import functions as F

from tests.helpers import get_executed_plan, collect_sorted_rows
from tests.llm.helpers import EDGE_CASE_TEXTS, with_conflicting_columns
from tripdock.llm import link_tool_calls
from tripdock.llm.json_schema import schema_violations

MESSAGES_SCHEMA = "conv_id int, turn int, role string, text string, tool_calls string, tool_call_id string"
STOP_SCHEMA = {
    "type": "object",
    "required": ["zone"],
    "properties": {"zone": {"type": "integer"}},
}
ROUTE_SCHEMA = {
    "type": "object",
    "required": ["city"],
    "additionalProperties": False,
    "properties": {
        "city": {"type": "string", "minLength": 2, "maxLength": 5},
        "seats": {"type": ["integer", "null"], "minimum": 1, "maximum": 8},
        "mode": {"enum": ["car", 2, True]},
        "stops": {"type": "array", "items": STOP_SCHEMA, "minItems": 1, "maxItems": 2},
    },
}


def make_tool_call(call_id, *depends_on, name="free", arguments=None):
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments or {},
        "depends_on": depends_on,
    }


def make_assistant_message(conv_id, turn, *calls):
    return conv_id, turn, "assistant", None, json.dumps(calls), None


def make_tool_message(conv_id, turn, call_id, text="done"):
    return conv_id, turn, "tool", text, None, call_id


@pytest.fixture
def link(spark):
    tools = [
        ("route", json.dumps(ROUTE_SCHEMA)),
        ("free", None),
        ("free", None),
        (None, "{}"),
    ]

    def link_messages(rows):
        messages_df = with_conflicting_columns(
            spark.createDataFrame(rows, MESSAGES_SCHEMA), "step", "calls"
        )
        return link_tool_calls(
            messages_df, spark.createDataFrame(tools, "name string, parameters string")
        )

    return link_messages


def test_converts_chat_to_ordered_canonical_json_without_python_udfs(link):
    function_call = {
        "name": "route",
        "arguments": '{ "stops": [{"zone": 4, "at": 1.50}],\n"city": "\\u00c9vry"}',
    }
    events_df = link(
        [
            make_tool_message(1, 3, "a", '{"z": null, "km": 3}'),
            (1, 4, "assistant", "Booked.", None, None),
            make_tool_message(1, 2, "b"),
            make_assistant_message(
                1, 1, make_tool_call("b", "a"), {"id": "a", "function": function_call}
            ),
            (1, 0, "user", 'A "cab"\n', None, None),
        ]
    )
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|collect_", get_executed_plan(events_df)
    )
    rows = events_df.orderBy("turn", "step").collect()
    assert [row.json for row in rows] == [
        '{"content":"A \\"cab\\"\\n","role":"user","type":"message"}',
        '{"role":"assistant","type":"message"}',
        '{"arguments":{"city":"Évry","stops":[{"at":1.5,"zone":4}]},'
        '"id":"a","name":"route","type":"tool_call"}',
        '{"content":{"km":3,"z":null},"id":"a","name":"route","type":"tool_result"}',
        '{"arguments":{},"depends_on":["a"],"id":"b","name":"free","type":"tool_call"}',
        '{"content":"done","id":"b","name":"free","type":"tool_result"}',
        '{"content":"Booked.","role":"assistant","type":"message"}',
    ]
    assert not any(row.problems for row in rows)


def test_call_order_matches_graphlib_topological_sort(link):
    rng, rows, expected = random.Random(0), [], []
    for conv_id in range(30):
        graph = {
            str(n): [str(m) for m in range(n) if rng.random() < 0.3] for n in range(9)
        }
        shuffled_ids = rng.sample(list(graph), 9)
        rows.append(
            make_assistant_message(
                conv_id,
                0,
                *(make_tool_call(call_id, *graph[call_id]) for call_id in shuffled_ids),
            )
        )
        sorter = graphlib.TopologicalSorter(graph)
        sorter.prepare()
        while ready := sorted(sorter.get_ready(), key=shuffled_ids.index):
            expected += ready
            sorter.done(*ready)
    calls_df = link(rows).filter("kind = 'tool_call'").orderBy("conv_id", "step")
    assert [row.call_id for row in calls_df.collect()] == expected


def test_reports_every_error_type_without_dropping_rows(link):
    error_cases = {
        "cycle": (make_tool_call("cycle", "cycle"), ["cyclic_dependency"]),
        "early": (make_tool_call("early", "late"), ["unmet_dependency"]),
        "lost": (make_tool_call("lost", "nowhere"), ["unmet_dependency"]),
        "unknown": (make_tool_call("unknown", name="fly"), ["unknown_tool"]),
        "garbled": (
            make_tool_call("garbled", arguments='{"a": '),
            ["malformed_arguments"],
        ),
        "invalid": (make_tool_call("invalid", name="route"), ["$.city: required"]),
    }
    rows = [
        make_assistant_message(1, 1, *(call for call, _ in error_cases.values())),
        *(make_tool_message(1, 2, call_id) for call_id in error_cases),
        make_assistant_message(
            1, 3, make_tool_call("late", "unknown"), make_tool_call(None)
        ),
        make_tool_message(2, 0, "late"),
        *[
            make_assistant_message(3, None, make_tool_call("twice")),
            make_tool_message(3, None, "twice"),
        ]
        * 2,
        make_assistant_message(None, 0, make_tool_call("homeless")),
        make_tool_message(None, 1, "homeless"),
        (4, 0, "assistant", "", "not json", None),
        *((5, None, None, text, None, None) for text in EDGE_CASE_TEXTS),
    ]
    events = link(rows).collect()
    assert len(events) == len(rows) + len(error_cases) + 5
    assert {(e.kind, e.call_id): e.problems for e in events if e.problems} == {
        **{
            ("tool_call", call_id): problems
            for call_id, (_, problems) in error_cases.items()
        },
        ("tool_call", "late"): ["missing_result"],
        ("tool_call", None): ["missing_id", "missing_result"],
        ("tool_result", "late"): ["orphan_result"],
        ("tool_call", "twice"): ["duplicate_id"],
        ("tool_result", "twice"): ["duplicate_result"],
        ("tool_call", "homeless"): ["missing_result"],
        ("tool_result", "homeless"): ["orphan_result"],
        ("message", None): ["malformed_tool_calls"],
    }
    assert {json.loads(e.json).get("content") for e in events if e.conv_id == 5} == set(
        EDGE_CASE_TEXTS
    )


def test_text_with_json_prefix_is_not_truncated(link):
    texts = ["3 apples", "007", "[1] See above", '{"a": 1}, {"b": 2}', "[1]] and so on"]
    events_df = link(
        [
            make_assistant_message(1, 0, make_tool_call("a", arguments="{} x")),
            *(make_tool_message(1, 1, "a", t) for t in texts),
        ]
    )
    parsed_events = [
        json.loads(row.json) for row in events_df.filter("call_id = 'a'").collect()
    ]
    assert {event.get("content") or event["arguments"] for event in parsed_events} == {
        *texts,
        "{} x",
    }


def test_handles_missing_tool_columns_and_empty_inputs(spark, link):
    messages_df = spark.sql(
        "SELECT 1 AS conv_id, 0 AS turn, 'user' AS role, 'Hi' AS text"
    )
    empty_tools_df = spark.createDataFrame([], "name string, parameters string")
    assert collect_sorted_rows(
        link_tool_calls(messages_df, empty_tools_df), "kind", "problems"
    ) == [("message", [])]
    assert link([]).isEmpty()


def test_validates_nested_arguments_against_schema(spark):
    cases = [
        (
            {
                "city": "Oslo",
                "seats": 2.0,
                "mode": True,
                "stops": [{"zone": 1, "x": []}],
            },
            [],
        ),
        ({"city": "Oslo", "seats": None, "mode": 2}, []),
        ([], ["$: type"]),
        ({"City": "Oslo"}, ["$.City: not allowed", "$.city: required"]),
        (
            {"city": 12, "seats": "3", "mode": "2"},
            ["$.city: type", "$.mode: enum", "$.seats: type"],
        ),
        (
            {"city": "é", "seats": 0.5},
            ["$.city: minLength", "$.seats: minimum", "$.seats: type"],
        ),
        (
            {"city": "Bergen", "seats": 9, "stops": []},
            ["$.city: maxLength", "$.seats: maximum", "$.stops: minItems"],
        ),
        (
            {"city": "Oslo", "stops": [{}, {"zone": True}, None]},
            [
                "$.stops: maxItems",
                "$.stops[0].zone: required",
                "$.stops[1].zone: type",
                "$.stops[2]: type",
            ],
        ),
    ]
    values_df = spark.createDataFrame(
        [(json.dumps(value),) for value, _ in cases], "value string"
    )
    violations = schema_violations(
        F.parse_json("value"), F.parse_json(F.lit(json.dumps(ROUTE_SCHEMA)))
    )
    assert [row[0] for row in values_df.select(violations).collect()] == [
        expected for _, expected in cases
    ]
