"""Tests for linking, ordering, validating and serializing tool calls. All chat turns are synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from hazecast.llm.chat import (
    MESSAGES_PER_TASK,
    TOOL_CALLS,
    TOOL_SCHEMA,
    assemble_transcripts,
    format_messages,
)
from hazecast.llm.json_schema import schema_violations
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    get_physical_plan,
    uses_python_workers,
    table,
    with_clashes,
)

PLAIN_LOG_SCHEMA = "conv_id long, turn long, role string, text string"
LOG_SCHEMA = f"{PLAIN_LOG_SCHEMA}, tool_calls {TOOL_CALLS}, tool_call_id string"
ROUTE_JSON_SCHEMA = {
    "type": "object",
    "required": ["stops"],
    "additionalProperties": False,
    "properties": {
        "stops": {
            "type": "array",
            "items": {"required": ["city"], "properties": {"city": {"type": "string"}}},
        },
        "days": {"type": ["integer", "null"], "minimum": 1, "maximum": 9},
        "mode": {"enum": ["rail", 7, None]},
    },
}


def make_tool_call(call_id, *depends_on, name="any", arguments=None):
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(depends_on) or None,
    }


def make_assistant_turn(conv_id, turn, *calls):
    return conv_id, turn, "assistant", None, list(calls), None


def make_tool_turn(conv_id, turn, call_id, text="ok"):
    return conv_id, turn, "tool", text, None, call_id


@pytest.fixture(scope="module")
def tools(spark):
    return table(
        spark,
        [
            ("route", json.dumps(ROUTE_JSON_SCHEMA)),
            ("any", None),
            ("any", None),
            (None, "{}"),
        ],
        TOOL_SCHEMA,
    )


@pytest.fixture(
    scope="module", params=[MESSAGES_PER_TASK, 1], ids=["whole", "in pieces"]
)
def conversations(request, spark, tools):
    route_call = make_tool_call(
        "r",
        name="route",
        arguments=' { "stops": [{"z": 1.50, "city": "Köln"}], "days": 0 } ',
    )
    rows = [
        (1, 0, "user", "Plan it.", None, None),
        (
            1,
            1,
            "assistant",
            "Looking.",
            [
                make_tool_call("d", "b", "c"),
                make_tool_call("c", "a"),
                make_tool_call("b", "a"),
                None,
                make_tool_call("a"),
            ],
            None,
        ),
        (1, 2, "assistant", "Done.", None, None),
        *(
            make_tool_turn(1, turn, call_id)
            for turn, call_id in zip([9, 0, None, 5], "abcd")
        ),
        *[make_assistant_turn(2, 0, route_call), make_tool_turn(2, 1, "r", '{"km": 3}')]
        * 2,
        make_assistant_turn(
            3,
            0,
            make_tool_call("a", "b"),
            make_tool_call("b", "a"),
            make_tool_call("c", "later"),
            make_tool_call("d", "nowhere"),
        ),
        make_assistant_turn(
            3,
            1,
            make_tool_call("later", "c"),
            make_tool_call("e", name="lost"),
            make_tool_call("f", arguments="{oops"),
            make_tool_call(None),
        ),
        *(
            make_tool_turn(3, 2, call_id)
            for call_id in ["a", "b", "c", "d", "later", "e", "f"]
        ),
        *(
            make_assistant_turn(4, 0, make_tool_call("a")),
            make_assistant_turn(4, 1, make_tool_call("a")),
            make_tool_turn(4, 2, "a"),
            make_tool_turn(4, 3, "a"),
            make_tool_turn(4, 4, None),
        ),
        *(
            make_assistant_turn(None, 0, make_tool_call("a")),
            make_tool_turn(None, 1, "a"),
            make_tool_turn(5, 0, "a"),
        ),
    ]
    formatted_df = format_messages(
        with_clashes(table(spark, rows, LOG_SCHEMA)), tools, request.param
    )
    assert not uses_python_workers(formatted_df)
    messages_by_conv_id = {}
    for row in formatted_df.orderBy("position").collect():
        assert row.position == len(messages_by_conv_id.setdefault(row.conv_id, []))
        messages_by_conv_id[row.conv_id].append(row)
    return messages_by_conv_id


def subject(row):
    message = json.loads(row.json)
    return (
        message["tool_calls"][0].get("id")
        if row.kind == "call"
        else message.get("tool_call_id", message["content"])
    )


def test_orders_calls_after_dependencies_and_results_after_calls(conversations):
    assert list(map(subject, conversations[1])) == [
        "Plan it.",
        "Looking.",
        *"aaccbbdd",
        "Done.",
    ]
    assert [row.kind for row in conversations[1][2:4]] == ["call", "result"]
    assert not any(row.problems for row in conversations[1] + conversations[None])


def test_emits_canonical_json_and_deduplicates_rows(conversations):
    arguments = '{"days":0,"stops":[{"city":"Köln","z":1.5}]}'
    assert [row.json for row in conversations[2]] == [
        f'{{"role":"assistant","tool_calls":[{{"arguments":{arguments},"id":"r","name":"route"}}]}}',
        r'{"content":"{\"km\": 3}","name":"route","role":"tool","tool_call_id":"r"}',
    ]
    assert conversations[2][0].problems == ["$.days: out of range"]


def test_reports_validation_errors_without_dropping_messages(conversations):
    assert {
        subject(row): row.problems for row in conversations[3] if row.kind == "call"
    } == {
        "a": ["circular dependency"],
        "b": ["circular dependency"],
        "c": ["unmet dependency"],
        "d": ["unmet dependency"],
        "later": [],
        "e": ["unknown tool"],
        "f": ["malformed arguments"],
        None: ["no result"],
    }
    duplicate_errors = ["repeated id", "several results"]
    assert [row.problems for row in conversations[4]] == [
        duplicate_errors,
        [],
        [],
        duplicate_errors,
        ["without call"],
    ]
    assert [row.problems for row in conversations[5]] == [["without call"]]


def test_validates_json_schema_keywords_at_every_depth(spark):
    expected = {
        '{"stops": [], "days": 2.0, "mode": 7}': [],
        '{"stops": [{"city": "x", "more": 1}, 4], "days": null, "mode": null}': [],
        '{"stops": [], "days": -2}': ["$.days: out of range"],
        '{"stops": [], "days": 1e300}': ["$.days: out of range"],
        "[]": ["$: wrong type"],
        "null": ["$: wrong type"],
        '{"days": 1.5}': ["$.stops: missing", "$.days: wrong type"],
        '{"stops": "[]", "days": "3"}': ["$.days: wrong type", "$.stops: wrong type"],
        '{"stops": [], "days": 10, "mode": "7"}': [
            "$.days: out of range",
            "$.mode: not a listed value",
        ],
        '{"stops": [{}, {"city": 1}], "x": 1}': [
            "$.x: not allowed",
            "$.stops[0].city: missing",
            "$.stops[1].city: wrong type",
        ],
    }
    json_df = table(spark, [(text,) for text in expected], "text string")
    violations_df = json_df.select(
        "text",
        schema_violations(F.parse_json("text"), F.lit(json.dumps(ROUTE_JSON_SCHEMA))),
    )
    assert dict(violations_df.collect()) == expected


def test_long_conversation_is_numbered_in_chunks_and_split_into_parts(spark, tools):
    texts = [*EDGE_CASE_TEXTS, '"quoted" \\', *map(str, range(3000))]
    rows = [(1, turn * 3, "user", text) for turn, text in enumerate(texts)] + [
        (1, None, None, "end"),
        (2, 0, "x", ""),
    ]
    log_df = table(spark, rows + [rows[-3]] * 2000, PLAIN_LOG_SCHEMA)
    transcripts_df = assemble_transcripts(
        format_messages(log_df, tools, messages_per_task=100), 1000
    )
    parts = transcripts_df.filter("conv_id = 1").orderBy("part").collect()
    assert [part.n_messages for part in parts] == [
        1000,
        1000,
        1000,
        len(texts) + 1 - 3000,
    ]
    messages = [
        message for part in parts for message in json.loads(part.transcript)["messages"]
    ]
    assert [message.get("content") for message in messages] == [*texts, "end"]


def test_empty_input(spark):
    assert (
        assemble_transcripts(
            format_messages(table(spark, [], LOG_SCHEMA), table(spark, [], TOOL_SCHEMA))
        ).collect()
        == []
    )


def test_numbering_and_assembling_share_one_shuffle(spark, tools, tmp_path):
    table(
        spark,
        [make_assistant_turn(1, 0, make_tool_call("a")), make_tool_turn(1, 1, "a")],
        LOG_SCHEMA,
    ).write.parquet(str(tmp_path / "log"))
    transcripts_df = assemble_transcripts(
        format_messages(spark.read.parquet(str(tmp_path / "log")), tools)
    )
    assert get_physical_plan(transcripts_df).count("Exchange") == 1
