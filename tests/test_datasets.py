"""Reasoning fit, cache marks, transcripts, payload edits and conversions on built
requests; all bodies and events are made up for the tests."""

import base64
import datetime as dt
import json

import pyarrow as pa

from switchyard.operators import conversion, prompts, reasoning, schemas
from switchyard.operators import conversations as conv
from tests.test_conversations import frame, req
from tests.test_streams import SCHEMA as CHUNKS, chunks

CATALOG = "id string, type string, owned_by string, created bigint, user_defined boolean, thinking struct<min:int,max:int,zero_allowed:boolean,dynamic_allowed:boolean,levels:array<string>>"


def test_conform_reasoning_vectors(spark):
    catalog = spark.createDataFrame(
        [
            ("lv", "codex", "o", 1, False, (None, None, False, False, ["low", "high"])),
            ("bg", "gemini", "o", 1, False, (128, 20000, True, True, None)),
            ("plain", "qwen", "o", 1, False, None),
        ],
        CATALOG,
    )
    rows = [
        req("cross", "claude", {"thinking": {"budget_tokens": 8192}, "messages": []}, model="lv"),
        req("same", "openai", {"reasoning_effort": "medium", "messages": []}, model="lv"),
        req("clamp", "openai", {"messages": []}, model="bg(64000)"),
        req("strip", "openai", {"reasoning_effort": "high", "messages": []}, model="plain"),
    ]
    out = {r["request_id"]: r for r in reasoning.conform_reasoning(frame(spark, rows), catalog).collect()}
    assert (out["cross"]["action"], out["cross"]["out_level"]) == ("convert", "low")
    assert (out["same"]["action"], out["same"]["error"]) == ("error", "level_not_supported")
    assert (out["clamp"]["action"], out["clamp"]["out_budget"]) == ("clamp", 20000)
    assert out["strip"]["action"] == "strip"


def test_cache_marks_limit_and_downgrade(spark):

    def cc(ttl):
        return {"type": "ephemeral", "ttl": ttl}

    body = {
        "tools": [{"name": "a"}, {"name": "b", "defer_loading": True}],
        "system": [{"type": "text", "text": "s1", "cache_control": cc("5m")}, {"type": "text", "text": "s2", "cache_control": cc("5m")}],
        "messages": [
            {"role": "user", "content": [{"type": "text", "text": "u1", "cache_control": cc("1h")}]},
            {"role": "assistant", "content": "a"},
            {"role": "user", "content": [{"type": "text", "text": "u2", "cache_control": cc("1h")}]},
            {"role": "user", "content": [{"type": "text", "text": "u3", "cache_control": cc("1h")}]},
        ],
    }
    out = prompts.mark_cache_breakpoints(frame(spark, [req("c", "claude", body)])).collect()
    kept = [(r["section"], r["position"], r["msg_idx"], r["ttl"], r["origin"]) for r in out if r["kept"]]
    assert len(kept) == 4
    assert ("tools", 0, None, "5m", "added") in kept
    assert [(r["section"], r["position"], r["msg_idx"]) for r in out if not r["kept"]] == [("system", 0, None), ("messages", 0, 0)]
    assert all(r["ttl"] == "5m" for r in out if r["kept"] and r["section"] == "messages")


def test_schema_lowering_and_rules():
    schema = {"type": "object", "$schema": "x", "properties": {"a": {"anyOf": [{"type": "string"}, {"type": "object", "properties": {"b": {"const": 1}}}]}, "n": {"type": "integer", "minimum": 1, "exclusiveMaximum": 9}, "l": {"type": "array", "uniqueItems": True}}}
    low = json.loads(schemas.lower_schema(json.dumps(schema), "gemini"))
    assert "$schema" not in low and low["properties"]["a"]["type"] == "object"
    assert low["properties"]["a"]["properties"]["b"]["enum"] == [1]
    assert low["properties"]["n"] == {"type": "integer", "minimum": 1, "description": "(exclusiveMaximum: 9)"}
    assert low["properties"]["l"] == {"type": "array", "description": "(uniqueItems: true)"}
    rules = [{"models": "m*", "defaults": {"a.b": 1, "x": 1}}, {"models": "*", "defaults": {"a.b": 2}, "overrides": {"y": 3}, "delete": ["z"]}]
    new, applied = schemas.apply_rules('{"x": 0, "z": 9}', "M1", "openai", {}, rules)
    assert applied == [0, 1] and json.loads(new) == {"x": 0, "a": {"b": 1}, "y": 3}


def test_payload_rules_job(spark):
    rules = [{"models": "orion-*", "protocol": "openai", "overrides": {"store": False}}]
    rows = [req("a", "openai", {"messages": []}, model="orion-5"), req("b", "openai", {"messages": []}, model="kite")]
    out = {r["request_id"]: r for r in schemas.apply_payload_rules(frame(spark, rows), rules).collect()}
    assert json.loads(out["a"]["payload"])["store"] is False and out["a"]["rules"] == [0]
    assert out["b"]["changed"] is False


def test_payload_conditions_and_header_patterns():
    body = '{"n": 2, "list": [{"k": "v"}], "none": null}'
    holds = lambda **rule: schemas.apply_rules(body, "m", "openai", {"User-Agent": ["cli/1.4"]}, [{"overrides": {"x": 1}, **rule}])[1] == [0]
    assert holds(match={"list.0.k": "v", "n": 2}) and not holds(match={"n": 3})
    assert holds(not_match={"n": 3}) and not holds(not_match={"n": 2})
    assert holds(exist=["list.0"]) and not holds(exist=["none"]) and holds(not_exist=["none", "list.4"])
    assert holds(headers={"user-agent": "cli/*"}) and not holds(headers={"user-agent": "cli"})


def test_token_counts_merge_by_rank_and_keep_repeats_apart(spark):
    tokens = [bytes([i]) for i in range(256)] + [b"ab", b"abab", b" ab"]
    ranks = spark.createDataFrame([(i, base64.b64encode(t).decode()) for i, t in enumerate(tokens)], "rank long, token string")
    row = req("t", "openai", {"messages": [{"role": "user", "content": "abab ab"}]}, model="m")
    out = prompts.count_prompt_tokens(frame(spark, [row, row]), ranks).collect()
    # "user" is four bytes, the line break one; "abab" and " ab" are merged.
    assert [(r["text_chars"], r["tokens"]) for r in out] == [(12, 7), (12, 7)]


def test_request_conversion_routes(spark):
    body = {"model": "m", "temperature": 0.2, "top_p": 0.9, "max_tokens": 50, "stop": "END", "tool_choice": "required",
            "tools": [{"type": "function", "function": {"name": "f", "parameters": {"type": "object"}}}],
            "messages": [
                {"role": "system", "content": "sys"},
                {"role": "user", "content": "q"},
                {"role": "assistant", "content": "", "tool_calls": [{"id": "c1", "function": {"name": "f", "arguments": "{\"a\": 1}"}}]},
                {"role": "tool", "tool_call_id": "c1", "content": "r"},
            ]}
    out = {r["target_format"]: json.loads(r["payload"]) for r in conversion.convert_requests_to_many(frame(spark, [req("x", "openai", body)])).collect()}
    c = out["claude"]
    assert c["system"] == "sys" and c["max_tokens"] == 50 and c["tool_choice"]["type"] == "any" and "temperature" not in c and c["top_p"] == 0.9
    assert c["messages"][1]["content"][0] == {"type": "tool_use", "id": "c1", "name": "f", "input": {"a": 1}}
    assert c["messages"][2]["role"] == "user" and c["messages"][2]["content"][0]["type"] == "tool_result"
    g = out["gemini"]
    assert g["systemInstruction"]["parts"][0]["text"] == "sys"
    assert g["contents"][2]["parts"][0]["functionResponse"]["name"] == "f"
    assert g["generationConfig"]["stopSequences"] == ["END"]
    x = out["codex"]
    assert x["stream"] is True and x["store"] is False and "max_output_tokens" not in x
    assert [i["type"] for i in x["input"]] == ["message", "function_call", "function_call_output"]
    back = json.loads(conversion.convert_requests(frame(spark, [req("y", "claude", c)]), "openai").collect()[0]["payload"])
    assert back["messages"][0]["role"] == "system" and back["messages"][2]["tool_calls"][0]["function"]["name"] == "f"
    assert back["messages"][3] == {"role": "tool", "content": [{"type": "text", "text": "r"}], "tool_call_id": "c1"}


def test_response_conversion(spark):
    from tests.test_streams import claude_events

    rows = chunks("a1", "claude", claude_events("Hi there.", 3, with_tool=True), request="q1")
    rows += chunks("a2", "openai-response", [
        ("response.output_item.done", {"type": "response.output_item.done", "output_index": 0, "item": {"type": "function_call", "call_id": "c9", "name": "g", "arguments": "{\"x\":2}"}}),
        ("response.completed", {"type": "response.completed", "response": {"output": [], "usage": {"input_tokens": 4, "output_tokens": 2}}}),
    ], request="q2")
    df = spark.createDataFrame(rows, CHUNKS)
    requests = frame(spark, [req("q1", "claude", {"messages": []}, model="lyra"), req("q2", "codex", {"input": []}, model="orion")])
    out = {(r["attempt_id"], r["target_format"]): json.loads(r["payload"]) for r in conversion.convert_responses(df, requests).collect()}
    o = out[("a1", "openai")]
    assert o["choices"][0]["message"]["content"] == "Hi there." and o["choices"][0]["finish_reason"] == "tool_calls"
    assert o["usage"]["prompt_tokens"] == 2 + 44225 + 831 and o["model"] == "lyra"
    c = out[("a2", "claude")]
    assert c["stop_reason"] == "tool_use" and c["content"][-1] == {"type": "tool_use", "id": "c9", "name": "g", "input": {"x": 2}}
    g = out[("a1", "gemini")]
    assert g["candidates"][0]["finishReason"] == "STOP" and g["usageMetadata"]["promptTokenCount"] == 2 + 44225 + 831
    same = out[("a1", "claude")]["usage"]
    assert same == {"input_tokens": 2, "output_tokens": 244, "cache_read_input_tokens": 44225, "cache_creation_input_tokens": 831}


def test_rules_hold_few_bodies_at_a_time():
    n = 3 * schemas.EDITED_AT_ONCE + 1
    columns = {"request_id": [f"r{i}" for i in range(n)], "format": ["openai"] * n, "model": ["m", "other"] * (n // 2) + ["m"], "payload": ["{}"] * n, "headers": [[("A", ["b"])]] * n}
    batch = pa.RecordBatch.from_pydict(columns, pa.schema([*((c, pa.string()) for c in list(columns)[:4]), ("headers", pa.map_(pa.string(), pa.list_(pa.string())))]))
    out = list(schemas.edit_bodies(iter([batch]), [{"models": "m", "headers": {"a": "b"}, "overrides": {"x": 1}}]))
    assert [len(b) for b in out] == [schemas.EDITED_AT_ONCE] * 3 + [1]
    rows = [r for b in out for r in b.to_pylist()]
    assert [r["request_id"] for r in rows] == columns["request_id"]
    assert [(r["payload"], r["rules"]) for r in rows] == [('{"x":1}', [0]) if m == "m" else ("{}", []) for m in columns["model"]]
