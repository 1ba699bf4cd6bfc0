"""Link tool calls in conversations with their results, put them in order and serialise them.

Calls and results are joined by conversation and identifier. A call may use the result of
another one, written ``{"$result": "<identifier>"}`` anywhere in its arguments; its step is
then higher than the other's. Arguments are checked against the tool's schema.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linewise.llm.similar_sets import stored

_TYPES = {
    "string": str,
    "integer": int,
    "number": (int, float),
    "boolean": bool,
    "array": list,
    "object": dict,
    "null": type(None),
}


def canonical(value: object) -> str:
    """JSON with sorted keys, no spaces and unescaped letters: equal values give equal text."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def _references(value: object) -> Iterator[str]:
    if isinstance(value, dict):
        if set(value) == {"$result"} and isinstance(value["$result"], str):
            yield value["$result"]
        else:
            for inner in value.values():
                yield from _references(inner)
    elif isinstance(value, list):
        for inner in value:
            yield from _references(inner)


def schema_errors(value: object, schema: dict, at: str = "arguments") -> list[str]:
    """Departures from a schema of types, properties, required names, enums and item schemas.

    A reference to another result stands for a value of any type."""
    if isinstance(value, dict) and set(value) == {"$result"}:
        return []
    kind = schema.get("type")
    if kind and (not isinstance(value, _TYPES[kind]) or isinstance(value, bool) and kind in ("integer", "number")):
        return [f"{at}: not of type {kind}"]
    errors = [f"{at}: not an allowed value"] if "enum" in schema and value not in schema["enum"] else []
    if isinstance(value, dict):
        known = schema.get("properties", {})
        errors += [f"{at}.{name}: missing" for name in schema.get("required", ()) if name not in value]
        for name in sorted(value):
            if name in known:
                errors += schema_errors(value[name], known[name], f"{at}.{name}")
            elif schema.get("additionalProperties") is False:
                errors.append(f"{at}.{name}: unknown")
    if isinstance(value, list) and "items" in schema:
        for i, inner in enumerate(value):
            errors += schema_errors(inner, schema["items"], f"{at}[{i}]")
    return errors


def _read(arguments: str | None, name: str | None, schemas: dict[str, dict]) -> dict:
    try:
        value = json.loads(arguments or "")
    except ValueError:
        return {"arguments": None, "uses": [], "errors": ["arguments: not JSON"]}
    errors = schema_errors(value, schemas[name]) if name in schemas else ["name: unknown tool"]
    return {"arguments": canonical(value), "uses": sorted(set(_references(value))), "errors": errors}


def _latest_call(rows: DataFrame, calls: DataFrame) -> DataFrame:
    """``rows`` (conv_id, call_id, at and others) with ``place``: that of the latest call with this
    identifier in the conversation at or before ``at``, or null.

    One pass over the sorted rows and calls finds it, however often an identifier is used."""
    others = [c for c in rows.columns if c not in ("conv_id", "call_id", "at")]
    marks = calls.select("conv_id", "call_id", F.col("place").alias("at"), F.col("place").alias("called"))
    both = rows.withColumn("asks", F.lit(1)).unionByName(marks.withColumn("asks", F.lit(0)), allowMissingColumns=True)
    so_far = Window.partitionBy("conv_id", "call_id").orderBy("at", "asks").rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("place", F.last("called", ignorenulls=True).over(so_far))
    return found.where("asks = 1").select("conv_id", "call_id", *others, "place")


def _place(turn: Column, at: Column, content: Column) -> Column:
    """Where a call stands in its conversation; calls that differ have different places."""
    return F.struct(F.coalesce(turn.cast("long"), F.lit(-1)).alias("turn"), at.cast("long").alias("at"), content.alias("content"))


_LAST = (1 << 63) - 1


def _uses(calls: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id`` and ``place`` of every call that uses another one's result, with
    ``used`` and ``used_place`` of that call.

    An identifier means its latest call up to the end of the user's turn, or before the user
    itself if both have the same identifier; where there is none, its first call."""
    user = F.struct("call_id", "place").alias("user")
    wanted = calls.select("conv_id", user, F.explode("uses").alias("call_id"))
    same = F.col("call_id") == F.col("user.call_id")
    turn, last = F.col("user.place.turn"), F.lit(_LAST)
    before = _place(turn, F.when(same, F.col("user.place.at")).otherwise(last), F.when(same, F.lit(-_LAST - 1)).otherwise(last))
    firsts = calls.groupBy("conv_id", "call_id").agg(F.min("place").alias("first_place"))
    return (
        _latest_call(wanted.withColumn("at", before), calls)
        .join(firsts, ["conv_id", "call_id"])
        .select(
            "conv_id",
            "user.call_id",
            "user.place",
            F.col("call_id").alias("used"),
            F.coalesce("place", "first_place").alias("used_place"),
        )
    )


def _steps(calls: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id``, ``place`` and ``step``: 0 for calls that use no other call of the
    conversation, else one more than the highest step used. Calls in a cycle have no row.

    Every round settles the calls whose uses are all settled, so there are as many rounds as
    the longest chain has calls."""
    call = ["conv_id", "call_id", "place"]
    uses = stored(_uses(calls), "call-uses")
    steps = calls.select(*call).join(uses, call, "left_anti").withColumn("step", F.lit(0))
    settled = stored(steps, "call-steps")
    while True:
        done = settled.select("conv_id", F.col("call_id").alias("used"), F.col("place").alias("used_place"), "step")
        ready = (
            uses.join(settled, call, "left_anti")
            .join(done, ["conv_id", "used", "used_place"], "left")
            .groupBy(*call)
            .agg((F.max("step") + 1).alias("step"), F.count_if(F.col("step").isNull()).alias("open"))
            .where("open = 0")
            .drop("open")
        )
        ready = stored(ready, "call-steps")
        if ready.isEmpty():
            return settled
        settled = settled.unionByName(ready)


def link_calls(messages: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per tool call, with ``step``, ``errors`` and ``json``.

    ``messages`` has conv_id, turn, role, text, ``calls`` (array of id, name, arguments) and, for
    results, ``call_id``. ``json`` is the canonical form of id, name, arguments and result. Errors
    name each departure from the schema, unreadable arguments, a missing result and a cycle.
    Calls that are equal in turn, name and arguments count once. An identifier may be used again:
    a result belongs to the latest call with its identifier up to its own turn, and the earliest
    result of a call counts. Calls without a conversation or identifier cannot be linked and are
    left out; results without a call too.
    """
    calls = (
        messages.select("conv_id", "turn", F.posexplode("calls").alias("at", "call"))
        .select("conv_id", "turn", "at", F.col("call.id").alias("call_id"), "call.name", "call.arguments")
        .where("conv_id is not null and call_id is not null")
        .groupBy("conv_id", "call_id", "turn", "name", "arguments")
        .agg(F.min("at").alias("at"))
        .withColumn("place", _place(F.col("turn"), F.col("at"), F.xxhash64("name", "arguments")))
    )
    read_type = pa.struct([("arguments", pa.string()), ("uses", pa.list_(pa.string())), ("errors", pa.list_(pa.string()))])

    @F.arrow_udf("struct<arguments: string, uses: array<string>, errors: array<string>>")
    def read(arguments: pa.Array, names: pa.Array) -> pa.Array:
        return pa.array([_read(a.as_py(), n.as_py(), schemas) for a, n in zip(arguments, names)], type=read_type)

    @F.arrow_udf("string")
    def serialised(call_id: pa.Array, name: pa.Array, arguments: pa.Array, result: pa.Array) -> pa.Array:
        rows = zip(call_id.to_pylist(), name.to_pylist(), arguments.to_pylist(), result.to_pylist())
        return pa.array(
            [canonical({"id": i, "name": n, "arguments": json.loads(a or "null"), "result": r}) for i, n, a, r in rows],
            type=pa.string(),
        )

    checked = stored(
        calls.select("conv_id", "turn", "call_id", "place", "name", read("arguments", "name").alias("read")).select(
            "conv_id", "turn", "call_id", "place", "name", "read.*"
        ),
        "tool-calls",
    )
    answers = messages.where("role = 'tool' and conv_id is not null and call_id is not null").select(
        "conv_id", "call_id", _place(F.col("turn"), F.lit(_LAST), F.lit(_LAST)).alias("at"), F.struct("turn", "text").alias("answer")
    )
    results = (
        _latest_call(answers, checked)
        .where("place is not null")
        .groupBy("conv_id", "call_id", "place")
        .agg(F.min("answer").alias("result"), F.lit(True).alias("answered"))
    )
    unanswered = F.when(F.col("answered").isNull(), F.array(F.lit("result: missing"))).otherwise(F.array().cast("array<string>"))
    circular = F.when(F.col("step").isNull(), F.array(F.lit("uses: in a cycle"))).otherwise(F.array().cast("array<string>"))
    return (
        checked.join(results, ["conv_id", "call_id", "place"], "left")
        .join(_steps(checked), ["conv_id", "call_id", "place"], "left")
        .select(
            "conv_id",
            "turn",
            "call_id",
            "step",
            F.concat("errors", unanswered, circular).alias("errors"),
            serialised("call_id", "name", "arguments", "result.text").alias("json"),
        )
    )
