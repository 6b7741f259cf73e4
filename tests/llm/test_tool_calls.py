"""Tool calls: links, order, schema checks and canonical JSON.  All chats here are made up for the test."""

from __future__ import annotations

import json

from incident_lake.llm.tool_calls import format_tool_chats

TOOLS = {"find": {"properties": {"q": {"type": "string"}, "n": {"type": "integer"}, "x": {"type": "number"}}, "required": ["q"]},
         "now": {}}
SCHEMA = ("conv_id long, turn long, role string, text string, tool_calls array<struct<id:string,name:string,arguments:string>>, "
          "tool_call_id string, status string")


def call(id_, name, arguments):
    return {"id": id_, "name": name, "arguments": arguments}


def formatted(spark, rows):
    df = format_tool_chats(spark.createDataFrame([(*r, "own") for r in rows], SCHEMA), TOOLS)
    return df.orderBy("conv_id", "after_turn", "after_call", "after_result").collect()


def test_results_follow_their_calls(spark):
    rows = [(1, 0, "user", "hi", None, None), (1, 1, "tool", "second", None, "b"), (1, 3, "assistant", None, [
        call("a", "find", '{"q": "x",  "n": 2}'), call("b", "now", "{}")], None), (1, 4, "user", "and?", None, None),
        (1, 9, "tool", "first", None, "a"), (2, 0, "tool", "other chat", None, "a"), (2, 1, "tool", "no id", None, None),
        (1, 10, "tool", "first again", None, "a")]
    got = formatted(spark, rows)
    assert [(r.conv_id, r.turn, r.status) for r in got] == [
        (1, 0, "plain"), (1, 3, "linked"), (1, 9, "linked"), (1, 10, "linked"), (1, 1, "linked"), (1, 4, "plain"),
        (2, 0, "orphan"), (2, 1, "orphan")]
    assert got[1].message == ('{"content":"","role":"assistant","tool_calls":[{"function":{"arguments":"{\\"n\\":2,\\"q\\":\\"x\\"}",'
                              '"name":"find"},"id":"a","type":"function"},{"function":{"arguments":"{}","name":"now"},"id":"b",'
                              '"type":"function"}]}')


def test_arguments_are_checked(spark):
    cases = {'{"q": "x", "x": 1}': [], '{"q": "x", "x": 1.5}': [], '{"q": 1}': ["q: not of type string"],
             '{"n": 1.5, "z": 0}': ["n: not of type integer", "q: missing", "z: unknown"], "[1]": ["arguments are not a JSON object"],
             "{broken": ["arguments are not a JSON object"], None: ["arguments are not a JSON object"]}
    rows = [(i, 0, "assistant", "", [call("a", "find", text)], None) for i, text in enumerate(cases)]
    rows += [(50, 0, "assistant", "", [call("a", "none", "{}")], None), (51, 0, None, None, [], None), (52, 0, "assistant", "", [call(None, "now", "{}")], None)]
    got = {r.conv_id: r for r in formatted(spark, rows)}
    for i, problems in enumerate(cases.values()):
        assert got[i].problems == problems and got[i].status == ("invalid" if problems else "unanswered")
        json.loads(got[i].message)
    assert (got[50].problems, got[51].status) == (["unknown tool"], "plain")


def test_calls_that_no_result_can_name_are_unanswered(spark):
    """Null identifiers, and identifiers that an earlier call or the same message already used."""
    now = lambda id_: call(id_, "now", "{}")
    rows = [(1, 0, "assistant", "", [now("a")], None), (1, 1, "tool", "12:00", None, "a"), (1, 2, "assistant", "", [now("a")], None),
            (2, 0, "assistant", "", [now(None)], None), (3, 0, "assistant", "", [now("a"), now("a")], None), (3, 1, "tool", "12:00", None, "a"),
            (4, 0, "assistant", "", [now("a"), now(None)], None), (4, 1, "tool", "12:00", None, "a")]
    got = {(r.conv_id, r.turn): r.status for r in formatted(spark, rows) if r.turn != 1}
    assert got == {(1, 0): "linked", (1, 2): "unanswered", (2, 0): "unanswered", (3, 0): "unanswered", (4, 0): "unanswered"}


def test_no_messages(spark):
    assert formatted(spark, []) == []
