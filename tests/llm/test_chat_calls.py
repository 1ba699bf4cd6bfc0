import json

from linewise.llm.chat_calls import link_calls

# Made-up conversations for the tests.
SCHEMAS = {"add": {"type": "object", "properties": {"a": {"type": "integer"}, "b": {"type": "integer"}}, "required": ["a", "b"]}}
MESSAGES = "conv_id long, turn int, role string, text string, calls array<struct<id: string, name: string, arguments: string>>, call_id string, step int"


def call(i, arguments, name="add"):
    return (i, name, json.dumps(arguments) if isinstance(arguments, dict) else arguments)


def test_calls_are_linked_ordered_checked_and_serialised(spark):
    rows = [
        (1, 0, "tool", "3", None, "x", 0),
        (1, 1, "assistant", None, [call("z", {"b": {"$result": "y"}, "a": 1}), call("y", {"b": {"$result": "x"}, "a": 2}), call("x", {"b": 2, "a": 1})], None, 0),
        (1, 2, "tool", "é", None, "y", 0),
        (1, 2, "tool", "é", None, "y", 0),
        (1, 3, "tool", "later", None, "y", 0),
        (2, 0, "assistant", "", [call("x", {"a": True}), call("q", "{broken"), call("r", {}, "none"), call("x", {"a": 9, "b": 9})], None, 0),
        (3, 0, "assistant", "", [call("m", {"a": {"$result": "n"}, "b": 1}), call("n", {"a": {"$result": "m"}, "b": 1}), call("o", {"a": {"$result": "gone"}, "b": 1})], None, 0),
        (None, 0, "assistant", "", [call("x", {})], None, 0),
        (4, None, None, None, None, None, None),
        (4, 0, "tool", "orphan", None, "w", 0),
    ]
    found = {(r["conv_id"], r["call_id"]): r for r in link_calls(spark.createDataFrame(rows, MESSAGES), SCHEMAS).collect()}
    assert sorted(found) == [(1, "x"), (1, "y"), (1, "z"), (2, "q"), (2, "r"), (2, "x"), (3, "m"), (3, "n"), (3, "o")]
    assert [found[1, i]["step"] for i in "xyz"] == [0, 1, 2]
    assert found[1, "y"]["json"] == '{"arguments":{"a":2,"b":{"$result":"x"}},"id":"y","name":"add","result":"é"}'
    assert found[1, "y"]["errors"] == [] and found[1, "z"]["errors"] == ["result: missing"]
    assert found[2, "q"]["errors"][0] == "arguments: not JSON" and found[2, "r"]["errors"][0] == "name: unknown tool"
    assert "arguments.b: missing" in found[2, "x"]["errors"] or json.loads(found[2, "x"]["json"])["arguments"]["a"] == 9
    assert found[3, "m"]["step"] is None and "uses: in a cycle" in found[3, "n"]["errors"] and found[3, "o"]["step"] == 0


def test_an_identifier_used_again_names_a_new_call(spark):
    rows = []
    for i in range(3):
        arguments = {"a": {"$result": "call_0"} if i else 0, "b": i}
        rows += [(1, 2 * i, "assistant", None, [call("call_0", arguments)], None, 0)] * 2
        rows.append((1, 2 * i + 1, "tool", f"sum {i}", None, "call_0", 0))
    found = sorted(link_calls(spark.createDataFrame(rows, MESSAGES), SCHEMAS).collect(), key=lambda r: r["turn"])
    assert [(r["turn"], r["step"], r["errors"]) for r in found] == [(0, 0, []), (2, 1, []), (4, 2, [])]
    assert [json.loads(r["json"])["result"] for r in found] == ["sum 0", "sum 1", "sum 2"]


def test_empty_table(spark):
    assert link_calls(spark.createDataFrame([], MESSAGES), SCHEMAS).collect() == []
