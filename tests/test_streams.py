"""Stream reassembly and usage extraction on built event logs (made up for the tests)."""

import datetime as dt
import json
import random

from switchyard.operators import streams

SCHEMA = "request_id string, attempt_id string, seq bigint, ts timestamp, format string, event string, data string"
T0 = dt.datetime(2026, 11, 1)


def chunks(attempt, fmt, events, request="r"):
    return [(request, attempt, i, T0 + dt.timedelta(seconds=i), fmt, e, d if isinstance(d, str) else json.dumps(d)) for i, (e, d) in enumerate(events)]


def claude_events(text, pieces, with_tool=False):
    ev = [("message_start", {"type": "message_start", "message": {"usage": {"input_tokens": 2, "output_tokens": 1, "cache_read_input_tokens": 44225, "cache_creation_input_tokens": 831}}})]
    ev.append(("content_block_start", {"type": "content_block_start", "index": 0, "content_block": {"type": "text", "text": ""}}))
    step = max(1, len(text) // pieces)
    for i in range(0, len(text), step):
        ev.append(("content_block_delta", {"type": "content_block_delta", "index": 0, "delta": {"type": "text_delta", "text": text[i:i + step]}}))
    ev.append(("content_block_stop", {"type": "content_block_stop", "index": 0}))
    if with_tool:
        ev.append(("content_block_start", {"type": "content_block_start", "index": 1, "content_block": {"type": "tool_use", "id": "t", "name": "f"}}))
        ev.append(("content_block_delta", {"type": "content_block_delta", "index": 1, "delta": {"type": "input_json_delta", "partial_json": '{"a":'}}))
        ev.append(("content_block_delta", {"type": "content_block_delta", "index": 1, "delta": {"type": "input_json_delta", "partial_json": "1}"}}))
        ev.append(("content_block_stop", {"type": "content_block_stop", "index": 1}))
    ev.append(("message_delta", {"type": "message_delta", "delta": {"stop_reason": "max_tokens"}, "usage": {"output_tokens": 244}}))
    ev.append(("message_stop", {"type": "message_stop"}))
    return ev


def test_claude_assembly_does_not_depend_on_chunking_or_order(spark):
    text = "The quick brown fox jumps over the lazy dog, twice over."
    rows = chunks("a1", "claude", claude_events(text, 3)) + chunks("a2", "claude", claude_events(text, 17, with_tool=True))
    # Some chunks are logged twice.
    rows = rows + rows[:4]
    random.Random(7).shuffle(rows)
    out = {r["attempt_id"]: r for r in streams.assemble_claude_responses(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert out["a1"]["text"] == out["a2"]["text"] == text
    assert out["a1"]["finish_reason"] == "length" and out["a2"]["finish_reason"] == "tool_calls"
    assert out["a2"]["tool_calls"][0]["arguments"] == '{"a":1}'
    audit = {r["attempt_id"]: r["whole"] for r in streams.audit_streams(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert audit == {"a1": True, "a2": True}


def test_claude_usage_vector(spark):
    rows = chunks("a", "claude", claude_events("x", 1))
    per_chunk = {r["seq"]: r for r in streams.extract_claude_usage(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert per_chunk[0]["total_tokens"] == 2 + 1 + 44225 + 831 and per_chunk[0]["cached_tokens"] == 44225
    final = streams.final_stream_usage(spark.createDataFrame(rows, SCHEMA)).collect()[0]
    assert (final["input_tokens"], final["output_tokens"], final["cached_tokens"]) == (2, 244, 44225)


def test_final_usage_is_never_a_sum(spark):
    openai = chunks("o", "openai", [
        (None, {"choices": [{"delta": {"content": "a"}}]}),
        (None, {"choices": [], "usage": {"prompt_tokens": 5, "completion_tokens": 1}}),
        (None, {"choices": [], "usage": {"prompt_tokens": 5, "completion_tokens": 9, "prompt_tokens_details": {"cached_tokens": 2}, "completion_tokens_details": {"reasoning_tokens": 7}}}),
        (None, "[DONE]"),
    ])
    gemini = chunks("g", "gemini", [
        (None, {"candidates": [{"content": {"parts": [{"text": "a"}]}}], "usageMetadata": {"promptTokenCount": 1}}),
        (None, {"candidates": [{"content": {"parts": [{"text": "b"}]}, "finishReason": "STOP"}]}),
        (None, {"candidates": [{"content": {"parts": []}}], "usageMetadata": {"promptTokenCount": 7, "candidatesTokenCount": 3, "thoughtsTokenCount": 1}}),
    ])
    out = {r["attempt_id"]: r for r in streams.final_stream_usage(spark.createDataFrame(openai + gemini, SCHEMA)).collect()}
    assert (out["o"]["input_tokens"], out["o"]["output_tokens"], out["o"]["reasoning_tokens"], out["o"]["cached_tokens"]) == (5, 9, 7, 2)
    assert (out["g"]["input_tokens"], out["g"]["output_tokens"], out["g"]["reasoning_tokens"]) == (7, 3, 1)


def test_gemini_parts_merge(spark):
    rows = chunks("g", "gemini", [
        (None, {"candidates": [{"content": {"parts": [{"text": "Hel"}]}}]}),
        (None, {"candidates": [{"content": {"parts": [{"text": "lo"}, {"thought": True, "text": "t1"}]}}]}),
        (None, {"candidates": [{"content": {"parts": [{"thought": True, "text": "t2"}, {"functionCall": {"name": "f", "args": {}}}]}}]}),
        (None, {"candidates": [{"content": {"parts": [{"text": ""}]}, "finishReason": "STOP"}]}),
    ])
    out = streams.assemble_gemini_responses(spark.createDataFrame(rows, SCHEMA)).orderBy("part_idx").collect()
    assert [(r["kind"], r["text"], r["name"]) for r in out] == [("text", "Hello", None), ("thought", "t1t2", None), ("function_call", None, "f")]
    assert out[0]["finish_reason"] == "STOP"


def test_stream_failures_and_dropped_items(spark):
    rows = chunks("f", "openai-response", [
        ("response.output_item.done", {"type": "response.output_item.done", "output_index": 0, "item": {"type": "reasoning"}}),
        ("response.output_text.delta", {"type": "response.output_text.delta", "output_index": 1, "delta": "x"}),
        ("response.failed", {"type": "response.failed", "response": {"error": {"code": "rate_limit_exceeded", "message": "slow"}}}),
        ("error", {"type": "error", "error": {"type": "invalid_request_error", "status": 200}}),
    ])
    df = spark.createDataFrame(rows, SCHEMA)
    fails = {r["seq"]: (r["status"], r["message"]) for r in streams.stream_failures(df).collect()}
    assert fails == {2: (429, "slow"), 3: (400, "invalid_request_error")}
    kept = {r["seq"]: r["output_index"] for r in streams.drop_output_items(df).collect()}
    assert kept == {1: 0, 2: None, 3: None}


def test_tool_usage_split_and_citations(spark):
    done = {"type": "response.completed", "response": {"model": "orion-5", "usage": {"input_tokens": 10, "output_tokens": 5},
            "tools": [{"type": "function", "model": "x"}, {"type": "image_generation", "model": " sketch-2 "}],
            "tool_usage": {"image_gen": {"input_tokens": 3, "output_tokens": 7}}}}
    zero = {"type": "response.completed", "response": {"usage": {"input_tokens": 1, "output_tokens": 1}, "tool_usage": {"image_gen": {"input_tokens": 0}}}}
    rows = chunks("t1", "openai-response", [("response.completed", done)]) + chunks("t2", "openai-response", [("response.completed", zero)])
    out = sorted((r["attempt_id"], r["model"], r["total_tokens"]) for r in streams.split_tool_usage(spark.createDataFrame(rows, SCHEMA)).collect())
    assert out == [("t1", "orion-5", 15), ("t1", "sketch-2", 10), ("t2", None, 2)]
    text = "Café is open. Tea is hot."
    meta = {"groundingChunks": [{"web": {"uri": "u1", "title": "A"}}, {"web": {"uri": "u2", "title": "B"}}],
            "groundingSupports": [{"segment": {"startIndex": 0, "endIndex": 14}, "groundingChunkIndices": [0]},
                                  {"segment": {"startIndex": 10, "endIndex": 20}, "groundingChunkIndices": [1]}]}
    g = chunks("g", "gemini", [(None, {"candidates": [{"content": {"parts": [{"text": text}]}, "finishReason": "STOP", "groundingMetadata": meta}]})])
    spans = streams.citations(spark.createDataFrame(g, SCHEMA)).orderBy("span_idx").collect()
    assert [(s["start_byte"], s["end_byte"], s["cited"], s["source_url"]) for s in spans] == [(0, 14, True, "u1"), (14, 20, True, "u2"), (20, 26, False, None)]
    assert "".join(s["text"] for s in spans) == text
