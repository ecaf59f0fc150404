"""Linking tool calls with their results in chat logs.

An assistant message may carry calls as JSON, ``{"tool_calls": [{"id", "name",
"arguments"}]}``; a message of role ``tool`` answers one of them,
``{"tool_call_id", "content"}``. Calls and results meet in a hash join on
conversation and identifier. An argument "$ID" uses the result of call ID, which
orders the calls: ``depth`` counts the calls that must come before.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import checkpoint_root

CALLS = "tool_calls array<struct<id:string,name:string,arguments:string>>"
RESULT = "tool_call_id string, content string"
KINDS = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict}
# {tool: {argument: (type, whether it must be given)}}
Schemas = dict[str, dict[str, tuple[str, bool]]]


def faults(arguments: object, schema: dict[str, tuple[str, bool]] | None) -> list[str]:
    """What is wrong with a call's arguments; a reference to a result fits every type."""
    if schema is None:
        return ["unknown tool"]
    if not isinstance(arguments, dict):
        return ["arguments are not an object"]
    found = [f"missing {k}" for k, (_, needed) in sorted(schema.items()) if needed and k not in arguments]
    for name, value in sorted(arguments.items()):
        if name not in schema:
            found.append(f"unexpected {name}")
        elif not (isinstance(value, str) and value.startswith("$")):
            kind = schema[name][0]
            if not isinstance(value, KINDS[kind]) or (isinstance(value, bool) and kind != "boolean"):
                found.append(f"{name} is not {kind}")
    return found


def canonical(value: object) -> str:
    """JSON with sorted keys, no spaces and plain Unicode."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def parsed(text: str | None) -> object:
    """The value of JSON text, or the text itself where it has none that can be written again.

    That holds for broken JSON, numbers that are not finite, halves of surrogate
    pairs and nesting beyond what can be parsed.
    """
    try:
        value = json.loads(text or "")
        canonical(value).encode()
        return value
    except (ValueError, RecursionError):
        return text


def _serialise(batches: Iterator[pa.RecordBatch], schemas: Schemas) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        wrong, out = [], []
        for r in batch.select(["call_id", "name", "arguments", "content"]).to_pylist():
            arguments = parsed(r["arguments"])
            wrong.append(faults(arguments, schemas.get(r["name"])))
            out.append(canonical({"arguments": arguments, "id": r["call_id"], "name": r["name"], "result": r["content"]}))
        kept = batch.drop_columns(["arguments", "content"])
        yield pa.RecordBatch.from_arrays(
            [*kept.columns, pa.array(wrong, pa.list_(pa.string())), pa.array(out, pa.string())], names=[*kept.schema.names, "faults", "json"])


def chain_depths(uses: dict[str, set[str]]) -> dict[str, int]:
    """The longest chain of used results before each call, given the calls that each one uses.

    Calls on a cycle, and those after one, are left out.
    """
    users: dict[str, list[str]] = {}
    for call, used in uses.items():
        for other in used:
            users.setdefault(other, []).append(call)
    open_uses = {call: len(used) for call, used in uses.items()}
    depth = {call: 0 for call, n in open_uses.items() if not n}
    ready = list(depth)
    for call in ready:
        for user in users.get(call, ()):
            open_uses[user] -= 1
            if not open_uses[user]:
                depth[user] = depth[call] + 1
                ready.append(user)
    return depth


def _order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row, ids, depths = [], [], []
        for i, calls in enumerate(batch.column(1).to_pylist()):
            known = {c["call_id"] for c in calls}
            for call, depth in chain_depths({c["call_id"]: known.intersection(c["used"]) for c in calls}).items():
                row.append(i)
                ids.append(call)
                depths.append(depth)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(row, pa.int64())), pa.array(ids, pa.string()), pa.array(depths, pa.int32())], names=["conv_id", "call_id", "depth"])


def _depths(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, depth) of all calls that are not on or after a cycle.

    A conversation's identifiers, not its texts, come together in one row, so
    the length of its chains costs no further joins.
    """
    used = F.expr(r"regexp_extract_all(arguments, '\"\\$([^\"]+)\"', 1)")
    return (calls.select("conv_id", F.struct("call_id", F.coalesce(used, F.array().cast("array<string>")).alias("used")).alias("call"))
            .groupBy("conv_id").agg(F.collect_list("call").alias("calls"))
            .mapInArrow(_order, f"conv_id {calls.schema['conv_id'].dataType.simpleString()}, call_id string, depth int"))


def link_tool_calls(messages: DataFrame, schemas: Schemas) -> DataFrame:
    """(conv_id, turn, place, call_id, name, result_turn, depth, faults, json), a row per call.

    Sorting a conversation by (depth, turn, place) runs every call after those
    whose results it uses; ``depth`` is null on a cycle. ``result_turn`` is null
    without a result. Of calls or results that repeat an id in a conversation
    the first counts. Messages with a null conversation, turn or text, and
    texts that are not such JSON, hold no calls. Arguments that cannot be read,
    or hold what JSON cannot express, are kept as text and reported as a fault.
    Other columns are ignored.
    """
    checkpoint_root(messages.sparkSession)
    sound = messages.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text").dropna()
    key = ["conv_id", "call_id"]
    calls = (sound.filter("role = 'assistant'").select("conv_id", "turn", F.posexplode(F.from_json("text", CALLS)["tool_calls"]).alias("place", "call"))
             .select("conv_id", F.col("call.id").alias("call_id"), "turn", "place", "call.name", "call.arguments").filter("call_id is not null")
             .groupBy(*key).agg(F.min(F.struct("turn", "place", "name", "arguments")).alias("c")).select(*key, "c.*").checkpoint())
    results = (sound.filter("role = 'tool'").select("conv_id", "turn", F.from_json("text", RESULT).alias("r")).filter("r.tool_call_id is not null")
               .groupBy("conv_id", F.col("r.tool_call_id").alias("call_id"))
               .agg(F.min(F.struct(F.col("turn").alias("result_turn"), F.col("r.content").alias("content"))).alias("r")).select(*key, "r.*"))
    linked = calls.join(results.hint("shuffle_hash"), key, "left").join(_depths(calls), key, "left")
    kind = calls.schema["conv_id"].dataType.simpleString()
    return linked.select("conv_id", "turn", "place", "call_id", "name", "result_turn", "depth", "arguments", "content").mapInArrow(
        partial(_serialise, schemas=schemas),
        f"conv_id {kind}, turn long, place int, call_id string, name string, result_turn long, depth int, faults array<string>, json string")
