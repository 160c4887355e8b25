"""Conversation parts, repairs, sessions and fingerprints on small built requests.

All request bodies here are made up for the tests.
"""

import datetime as dt
import hashlib
import json

from pyspark.sql import functions as F

from switchyard.functions.text import mask_secret, mask_stored_key
from switchyard.operators import conversations as conv

SCHEMA = (
    "request_id string, ts timestamp, format string, provider string, model string, caller_scope string, "
    "headers map<string,array<string>>, payload string"
)
T0 = dt.datetime(2026, 11, 1, 12, 0, 0)


def req(rid, fmt, body, minutes=0, headers=None, model="m", provider="p", scope="key-1"):
    payload = body if isinstance(body, str) else json.dumps(body)
    return (rid, T0 + dt.timedelta(minutes=minutes), fmt, provider, model, scope, headers or {}, payload)


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_parts_of_each_format(spark):
    rows = [
        req("o", "openai", {"messages": [
            {"role": "developer", "content": "be brief"},
            {"role": "user", "content": [{"type": "text", "text": "hi"}, {"type": "image_url", "image_url": {"url": "data:image/png;base64,AAAA"}}]},
            {"role": "assistant", "content": "", "tool_calls": [{"id": "c1", "function": {"name": "f", "arguments": "{\"a\":1}"}}]},
            {"role": "tool", "tool_call_id": "c1", "content": "ok"},
        ]}),
        req("c", "claude", {"system": "sys", "messages": [{"role": "assistant", "content": [
            {"type": "thinking", "thinking": "hmm"}, {"type": "tool_use", "id": "t1", "name": "g", "input": {"b": 2}}]}]}),
        req("g", "gemini", {"systemInstruction": {"parts": [{"text": "s"}]}, "contents": [{"role": "model", "parts": [{"functionCall": {"name": "h", "args": {}}}]}]}),
        req("r", "openai-response", {"instructions": "inst", "input": "just text"}),
        req("bad", "openai", "{not json"),
    ]
    got = {(r["request_id"], r["msg_idx"], r["part_idx"]): r for r in conv.conversation_parts(frame(spark, rows)).collect()}
    assert got[("o", 0, 0)]["role"] == "system" and got[("o", 0, 0)]["text"] == "be brief"
    assert got[("o", 1, 1)]["kind"] == "image"
    assert got[("o", 2, 0)]["kind"] == "text" and got[("o", 2, 0)]["text"] == ""
    assert got[("o", 2, 1)]["kind"] == "tool_call" and got[("o", 2, 1)]["arguments"] == "{\"a\":1}"
    assert got[("o", 3, 0)]["kind"] == "tool_result" and got[("o", 3, 0)]["call_id"] == "c1"
    assert got[("c", 0, 0)]["role"] == "system"
    assert got[("c", 1, 0)]["kind"] == "thinking" and got[("c", 1, 1)]["call_id"] == "t1"
    assert json.loads(got[("c", 1, 1)]["arguments"]) == {"b": 2}
    assert got[("g", 1, 0)]["role"] == "assistant" and got[("g", 1, 0)]["call_id"] is None
    assert got[("r", 1, 0)]["role"] == "user" and got[("r", 1, 0)]["text"] == "just text"
    assert not any(k[0] == "bad" for k in got)


def test_merge_turns_moves_tool_calls_last(spark):
    body = {"messages": [
        {"role": "user", "content": "q"},
        {"role": "assistant", "content": [{"type": "tool_use", "id": "1", "name": "a", "input": {}}]},
        {"role": "assistant", "content": [{"type": "thinking", "thinking": "x"}, {"type": "text", "text": "y"}]},
        {"role": "system", "content": "ignored"},
        {"role": "assistant", "content": [{"type": "tool_use", "id": "2", "name": "b", "input": {}}]},
    ]}
    out = conv.merge_turns(frame(spark, [req("a", "claude", body)])).orderBy("msg_idx").collect()
    assert [(r["role"], r["kinds"]) for r in out] == [
        ("user", ["text"]),
        ("assistant", ["thinking", "text", "tool_use", "tool_use"]),
    ]


def test_repair_roles_vector(spark):
    body = {"contents": [{"role": "", "parts": []}, {"role": "", "parts": []}, {"role": "user", "parts": []}, {"role": "tool", "parts": []}]}
    out = conv.repair_roles(frame(spark, [req("g", "gemini", body)])).orderBy("msg_idx").collect()
    assert [r["repaired_role"] for r in out] == ["user", "model", "user", "model"]


def test_root_id_is_stable_as_the_conversation_grows(spark):
    first = {"messages": [{"role": "system", "content": "S" * 80}, {"role": "user", "content": "hello"}]}
    later = {"messages": first["messages"] + [{"role": "assistant", "content": "hi"}, {"role": "user", "content": "more"}]}
    other = {"messages": [{"role": "system", "content": "S" * 80}, {"role": "user", "content": "hello!"}]}
    none = {"messages": [{"role": "system", "content": "only"}]}
    rows = [req("a", "openai", first), req("b", "openai", later), req("c", "openai", other), req("d", "openai", none)]
    ids = {r["request_id"]: r["root_id"] for r in conv.conversation_roots(frame(spark, rows)).collect()}
    assert ids["a"] == ids["b"] and ids["a"] != ids["c"] and ids["d"] is None


def test_session_precedence_and_sessionize(spark):
    body = {"messages": [{"role": "user", "content": "x"}], "metadata": {"user_id": "u_session_abc"}}
    rows = [
        req("h", "claude", body, headers={"x-claude-code-session-id": ["S1"]}),
        req("m", "claude", body),
        req("bad", "claude", {"messages": [{"role": "user", "content": "y"}], "session_id": "a\u0001b"}),
    ]
    got = {r["request_id"]: (r["source"], r["session_id"]) for r in conv.assign_sessions(frame(spark, rows)).collect()}
    assert got["h"] == ("X-Claude-Code-Session-Id", "S1")
    assert got["m"] == ("metadata.user_id", "abc")
    assert got["bad"][0] == "root"
    timeline = [req(f"r{i}", "openai", {"session_id": "s", "messages": [{"role": "user", "content": "x"}]}, minutes=m) for i, m in enumerate([0, 30, 90, 150])]
    sessions = conv.sessionize(conv.assign_session_columns(frame(spark, timeline))).orderBy("ts").collect()
    assert [r["session_index"] for r in sessions] == [0, 0, 1, 2]


def test_sessions_keep_rows_that_differ_only_in_their_body(spark):
    body = lambda text: {"session_id": "s", "messages": [{"role": "user", "content": text}]}
    rows = [req("r", "openai", body("x")), req("r", "openai", body("y")), req("r", "openai", body("y"))]
    assert conv.sessionize(conv.assign_session_columns(frame(spark, rows))).count() == 2


def test_link_sessions_components(spark):
    rows = [
        req("a", "openai", {"session_id": "A", "prompt_cache_key": "B", "messages": []}),
        req("b", "openai", {"session_id": "B", "conversation_id": "C", "messages": []}),
        req("c", "openai", {"session_id": "D", "messages": []}),
    ]
    out = {r["identifier"]: r["component"] for r in conv.link_sessions(conv.assign_session_columns(frame(spark, rows))).collect()}
    assert out["A"] == out["B"] == out["C"] == "A"
    assert out["D"] == "D"


def test_prefix_fingerprints_follow_equal_prefixes(spark):
    a = {"input": [{"type": "message", "role": "user", "content": "x"}, {"b": 1, "a": 2}, {"z": 0}]}
    b = {"input": [{"role": "user", "type": "message", "content": "x"}, {"a": 2, "b": 1}, {"y": 0}]}
    c = {"input": [{"type": "message", "role": "user", "content": "other"}]}
    rows = [req("a", "codex", a), req("b", "codex", b), req("c", "codex", c)]
    fp = {(r["request_id"], r["position"]): r["fingerprint"] for r in conv.prefix_fingerprints(frame(spark, rows)).collect()}
    assert fp[("a", 0)] == fp[("b", 0)] == fp[("c", 0)]
    assert fp[("a", 1)] == fp[("b", 1)] and fp[("a", 2)] == fp[("b", 2)]
    assert fp[("a", 1)] != fp[("a", 2)]


def test_dedupe_items(spark):
    items = [
        {"type": "function_call", "id": "fc1", "call_id": "k"},
        {"type": "function_call", "id": "fc2", "call_id": "k"},
        {"type": "message", "id": "m", "call_id": None},
        {"type": "message", "id": "m"},
        {"type": "function_call_output", "call_id": "k"},
        {"type": "message"},
    ]
    out = conv.dedupe_items(frame(spark, [req("d", "openai-response", {"input": items})])).orderBy("position").collect()
    assert [(r["type"], r["id"]) for r in out] == [
        ("function_call", "fc1"), ("message", "m"), ("function_call_output", None), ("message", None),
    ]


def test_link_tool_messages(spark):
    body = {"messages": [
        {"role": "assistant", "content": "", "reasoning_content": "think"},
        {"role": "assistant", "content": None, "tool_calls": [{"id": "c1", "function": {"name": "f", "arguments": "{}"}}]},
        {"role": "tool", "content": "r"},
    ]}
    out = conv.link_tool_messages(frame(spark, [req("l", "openai", body)])).orderBy("msg_idx").collect()
    assert [(r["role"], r["reasoning"], r["tool_call_id"]) for r in out] == [("assistant", "think", None), ("tool", None, "c1")]


def test_label_reasoning_suffix_beats_body(spark):
    rows = [
        req("s", "openai", {"reasoning_effort": "low", "messages": []}, model="m(high)"),
        req("b", "claude", {"thinking": {"budget_tokens": 2000}, "messages": []}),
        req("n", "openai", {"messages": []}, model="m(8192)"),
    ]
    out = {r["request_id"]: (r["source"], r["level"], r["budget"]) for r in conv.label_reasoning(frame(spark, rows)).collect()}
    assert out == {"s": ("suffix", "high", 24576), "b": ("body", "medium", 2000), "n": ("suffix", "medium", 8192)}


def test_tool_names_stay_distinct(spark):
    long = "x" * 70
    tools = [{"type": "function", "function": {"name": n, "parameters": {}}} for n in (long, long + "y", "a b", "a_b")]
    out = conv.normalize_tool_names(frame(spark, [req("t", "openai", {"tools": tools, "messages": []})])).collect()
    for target in ("gemini", "codex"):
        names = [r["new_name"] for r in out if r["target"] == target]
        assert len(names) == len(set(names)) == 4
        assert all(len(n.encode()) <= 64 for n in names)


def test_repair_tool_arguments(spark):
    parts = spark.createDataFrame(
        [("r", 0, 0, "tool_call", '{"a": 1}'), ("r", 0, 1, "tool_call", "{'a': 'b'}"), ("r", 0, 2, "tool_call", "city=Paris, days: 3"), ("r", 0, 3, "tool_call", "???"), ("r", 0, 4, "tool_call", '{"a": 1} {"b": 2}')],
        "request_id string, msg_idx int, part_idx int, kind string, arguments string",
    )
    out = {r["part_idx"]: (r["repair"], json.loads(r["fixed_arguments"])) for r in conv.repair_tool_arguments(parts).collect()}
    assert out.pop(4)[0] != "valid"
    assert out == {0: ("valid", {"a": 1}), 1: ("quotes", {"a": "b"}), 2: ("salvage", {"city": "Paris", "days": "3"}), 3: ("empty", {})}


def test_media_sizes(spark):
    body = {"messages": [{"role": "user", "content": [
        {"type": "image_url", "image_url": {"url": "data:image/png;base64,AAAA"}},
        {"type": "image_url", "image_url": {"url": "https://example.com/a.jpg"}},
        {"type": "image_url", "image_url": {"url": "data:image/gif;base64,AAA"}},
    ]}]}
    out = {r["part_idx"]: (r["mime"], r["bytes"]) for r in conv.media_table(frame(spark, [req("m", "openai", body)])).collect()}
    assert out == {0: ("image/png", 3), 1: ("image/jpeg", None), 2: ("image/gif", None)}


def test_whole_tables_parse(spark, odd_tables):
    reqs = spark.read.parquet(f"{odd_tables}/api_requests.parquet")
    assert conv.conversation_parts(reqs).filter(F.col("msg_idx") < 0).count() == 0
    assert conv.assign_sessions(reqs).count() == reqs.count()


def _sessions_by_hand(rows, gap=3600):
    out = {}
    by_key = {}
    for r in sorted(set(rows), key=lambda r: (r[1], r[0])):
        by_key.setdefault(r[2], []).append(r)
    for k, rs in by_key.items():
        idx, start, prev = -1, None, None
        for rid, ts, _ in rs:
            if prev is None or (ts - prev).total_seconds() >= gap:
                idx, start = idx + 1, ts
            out[rid] = (idx, start)
            prev = ts
    return out


def test_sessionize_across_buckets_matches_a_direct_pass(spark):
    import random

    rnd = random.Random(3)
    rows = []
    t = T0
    for i in range(300):
        t = t + dt.timedelta(minutes=rnd.choice([5, 20, 59, 60, 61, 200, 1500]))
        key = rnd.choice(["a", "a", "a", "b"])
        rows.append((f"r{i}", t, key))
    frame_rows = spark.createDataFrame(
        [(rid, "p", key, "m", ts) for rid, ts, key in rows], "request_id string, provider string, session_id string, model string, ts timestamp"
    )
    got = {r["request_id"]: (r["session_index"], r["session_start"]) for r in conv.sessionize(frame_rows, bucket="hour").collect()}
    assert got == _sessions_by_hand(rows)


def test_calls_after_untyped_messages_stay(spark):
    items = [{"role": "user", "content": "hi"}, {"type": "function_call", "call_id": "c1", "id": "f1"}]
    out = conv.dedupe_items(frame(spark, [req("d", "openai-response", {"input": items})])).orderBy("position").collect()
    assert [(r.type, r.call_id) for r in out] == [(None, None), ("function_call", "c1")]


def test_tool_pairs_of_repeated_requests_stay_apart(spark):
    first = [{"type": "function_call", "call_id": "c1"}, {"type": "function_call_output", "call_id": "c1"}]
    later = [{"role": "user", "content": "go on"}, {"type": "function_call_output", "call_id": "c1"}, {"type": "function_call", "call_id": "c9"}]
    session = {"prompt_cache_key": "s-1"}
    rows = [req("a", "openai-response", {"input": first, **session})] + 2 * [req("b", "openai-response", {"input": later, **session}, minutes=5)]
    out = conv.repair_tool_pairs(conv.assign_session_columns(frame(spark, rows))).filter("request_id = 'b'").collect()
    expected = [(0, None, None, "kept"), (1, "function_call", "c1", "restored"), (2, "function_call_output", "c1", "kept")]
    got = sorted(((r.position, r.type, r.call_id, r.action) for r in out), key=lambda r: r[0])
    assert got == sorted(2 * expected, key=lambda r: r[0])


def cut_characters():
    """Requests without a user turn, whose hundredth byte stands inside a character."""
    body = lambda reply: {"messages": [{"role": "system", "content": "a" + "é" * 60}, {"role": "assistant", "content": reply}]}
    replies = ["€" * 40, "€" * 33 + "€", "€" * 33 + "é"]
    return [req(f"cut{i}", "claude", body(reply), minutes=i) for i, reply in enumerate(replies)]


def test_session_of_texts_cut_inside_a_character(spark):
    got = {r.request_id: (r.source, r.session_id) for r in conv.assign_sessions(frame(spark, cut_characters())).collect()}
    texts = ["a" + "é" * 60, "", "€" * 40]
    digest = hashlib.sha256(b"\0".join(t.encode()[:100] for t in texts)).hexdigest()
    assert got["cut0"] == got["cut1"] == ("fallback", digest)
    assert got["cut2"][0] == "fallback" and got["cut2"][1] != digest


def test_masks_and_names_cut_inside_a_character(spark):
    row = spark.createDataFrame([("aéé" + "é" * 40,)], "s string").select(mask_stored_key(F.col("s")), mask_secret(F.col("s"))).first()
    assert tuple(row) == ("aé�****éé", "aé�...éé")
    tools = [{"type": "function", "function": {"name": "a" * n + "😀é", "parameters": {}}} for n in (60, 61, 62, 63)]
    out = conv.normalize_tool_names(frame(spark, [req("t", "openai", {"tools": tools, "messages": []})]), targets=("codex",)).collect()
    assert {r.new_name for r in out} == {"a" * 60 + "😀", "a" * 61, "a" * 62, "a" * 63}


def test_sessionize_texts_cut_inside_a_character(spark):
    got = conv.sessionize(conv.assign_session_columns(frame(spark, cut_characters()))).collect()
    assert {r.request_id: (r.session_start, r.session_index) for r in got} == {"cut0": (T0, 0), "cut1": (T0, 0), "cut2": (T0 + dt.timedelta(minutes=2), 0)}


def test_session_usage_of_texts_cut_inside_a_character(spark):
    usage = spark.createDataFrame([("cut0", False, 5), ("cut1", True, 7)], "request_id string, failed boolean, n long")
    usage = usage.select("request_id", "failed", F.struct(F.when(F.col("failed"), 500).otherwise(200).alias("status_code")).alias("fail"), F.struct(F.col("n").alias("total_tokens")).alias("tokens"))
    got = conv.session_usage(conv.sessionize(conv.assign_session_columns(frame(spark, cut_characters()))), usage).collect()
    assert sorted((r.requests, r.attempts, r.failures, r.tokens) for r in got) == [(1, 0, 0, 0), (2, 2, 1, 12)]
