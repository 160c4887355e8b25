"""Request trees and prompt-cache losses against plain loops over all requests.

All request bodies here are made up for the tests.
"""

import datetime as dt
import json
import random

from switchyard.operators import histories

from tests.test_conversations import T0, cut_characters, frame, req


def _conversations(rng, n):
    """Requests that grow, branch, repeat and change earlier turns."""
    lists, rows = [[("user", "hi")]], []
    for i in range(n):
        old = rng.choice(lists)
        turns = old[: rng.choice([len(old)] * 4 + [1])] + [(rng.choice(["user", "assistant"]), rng.choice("abc")) for _ in range(rng.choice([0, 1, 1, 2]))]
        lists.append(turns)
        body = {"messages": [{"role": r, "content": t} for r, t in turns], "session_id": rng.choice("xy")}
        rows.append((req(f"r{rng.randrange(n)}", rng.choice(["openai", "openai", "claude"]), body, minutes=rng.randrange(0, n * 4, 7), scope=rng.choice("AAB")), turns))
    rows += [rows[3], rows[5]]
    rows.append((req("bad", "openai", "{cut off"), None))
    rows.append((req("none", "openai", {"messages": []}), []))
    return rows


def test_tree_equals_a_search_over_all_earlier_requests(spark):
    rows = _conversations(random.Random(4), 150)
    tree = histories.request_tree(frame(spark, [r for r, _ in rows])).cache()
    got = sorted((tuple(r) for r in histories.describe_tree(tree).collect()), key=repr)

    different = sorted({(r[1], r[0], r[7], r[2], r[5], tuple(t)) for r, t in rows if t})
    parents, depth, root = [], [], []
    for i, (ts, rid, payload, fmt, scope, turns) in enumerate(different):
        fits = [(len(d[5]), j) for j, d in enumerate(different[:i]) if d[3:5] == (fmt, scope) and turns[: len(d[5])] == d[5]]
        parent = max(fits)[1] if fits else None
        parents.append(parent)
        depth.append(0 if parent is None else depth[parent] + 1)
        root.append(rid if parent is None else root[parent])
    want = []
    for i, (ts, rid, _, _, _, turns) in enumerate(different):
        parent = parents[i]
        above = 0 if parent is None else len(different[parent][5])
        want.append((rid, ts, None if parent is None else different[parent][1], root[i], depth[i], len(turns), len(turns) - above, parents.count(i)))
    assert got == sorted(want, key=repr)
    assert max(depth) > 3 and parents.count(None) > 3

    lists = {}
    for r in histories.full_histories(tree).collect():
        lists.setdefault(bytes(r.key), {})[r.position] = (r.role, r.p.text)
    sizes = {bytes(r.key): r.parts for r in tree.collect()}
    assert {k: len(v) for k, v in lists.items()} == sizes
    assert {tuple(v[i] for i in range(len(v))) for v in lists.values()} == {d[5] for d in different}


def test_parts_compare_by_json_value_and_image(spark):
    call = lambda arguments: {"role": "assistant", "tool_calls": [{"id": "c", "function": {"name": "f", "arguments": arguments}}]}
    image = lambda data: {"role": "user", "content": [{"type": "image_url", "image_url": {"url": data}}]}
    bodies = [[call('{"a": 1, "b": 2}')], [call('{"b":2,"a":1}'), image("http://x/1.png")], [call('{"b":2,"a":1}'), image("http://x/2.png")], [call("{oops")]]
    rows = [req(f"r{i}", "openai", {"messages": m}, minutes=i) for i, m in enumerate(bodies)]
    got = {r.request_id: r.parent_request_id for r in histories.describe_tree(histories.request_tree(frame(spark, rows)).cache()).collect()}
    assert got == {"r0": None, "r1": "r0", "r2": "r0", "r3": None}


def test_cache_losses_equal_a_plain_loop(spark):
    rng = random.Random(9)
    rows = _conversations(rng, 120)
    usage = [
        (f"r{rng.randrange(120)}", f"t{i}", T0 + dt.timedelta(minutes=rng.randrange(5)), rng.choice(["a1", "a2"]), (rng.randrange(99), rng.randrange(9), 100 + i))
        for i in range(150)
    ]
    feed = spark.createDataFrame(
        usage, "request_id string, attempt_id string, received_at timestamp, auth_index string, tokens struct<input_tokens:long,cached_tokens:long,total_tokens:long>"
    )
    got = sorted((tuple(r) for r in histories.cache_losses(frame(spark, [r for r, _ in rows]), feed).collect()), key=repr)

    latest = {}
    for rid, attempt, at, account, tokens in usage:
        latest[rid] = max(latest.get(rid, ((dt.datetime.min,),)), ((at, attempt), account, tokens))
    different = sorted({(r[1], r[0], r[7], r[2], r[5], tuple(t)) for r, t in rows if t is not None})
    want, last = [], {}
    for ts, rid, payload, *_, turns in different:
        session = json.loads(payload).get("session_id", rid)
        before = last.get(session)
        last[session] = (ts, rid, turns)
        if not before or ts - before[0] >= dt.timedelta(hours=1):
            continue
        shared = next((i for i, pair in enumerate(zip(before[2], turns)) if pair[0] != pair[1]), min(len(before[2]), len(turns)))
        new, old = latest.get(rid), latest.get(before[1])
        changed = new[1] != old[1] if new and old else None
        want.append((rid, before[1], ts, len(before[2]), shared, shared < len(before[2]), (ts - before[0]).total_seconds(), changed, *((new[2][:2]) if new else (None, None))))
    assert got == sorted(want, key=repr) and len(want) > 30


def test_tool_use_counts_added_calls_and_finds_their_answers(spark):
    call = lambda name, arguments, i: {"id": i, "function": {"name": name, "arguments": arguments}}
    result = lambda i, text: {"role": "tool", "tool_call_id": i, "content": text}
    first = [{"role": "user", "content": "go"}, {"role": "assistant", "tool_calls": [call("f", "{}", "1"), call("f", "[1]", "2"), call("g", " ", "3")]}]
    later = first + [result("2", "été"), {"role": "assistant", "tool_calls": [call("f", "{cut", "2")]}, result("2", "ok"), result("2", "again")]
    ask = lambda name: {"functionCall": {"name": name, "args": {}}}
    reply = lambda name, text: {"functionResponse": {"name": name, "response": {"result": text}}}
    gemini = {"contents": [{"role": "model", "parts": [ask("h"), {"text": "x"}, ask("h"), ask("h")]}, {"role": "user", "parts": [reply("h", "a"), reply("h", "b")]}]}
    rows = [req("a", "openai", {"messages": first}), req("b", "openai", {"messages": later}, minutes=1), req("c", "openai", {"messages": later}, minutes=2), req("d", "gemini", gemini)]
    got = {(r.format, r.tool_name): tuple(r)[2:6] for r in histories.tool_use(histories.request_tree(frame(spark, rows))).collect()}
    # A later request adds only its own call; answers are looked for in the request that adds the call.
    assert got == {("openai", "f"): (3, 2, 2, 2), ("openai", "g"): (1, 1, 0, 1), ("gemini", "h"): (3, 1, 0, 1)}


def test_cache_losses_of_texts_cut_inside_a_character(spark):
    feed = spark.createDataFrame([], "request_id string, attempt_id string, received_at timestamp, auth_index string, tokens struct<input_tokens:long,cached_tokens:long,total_tokens:long>")
    got = histories.cache_losses(frame(spark, cut_characters()), feed).collect()
    assert [(r.request_id, r.previous_request_id, r.previous_parts, r.shared_parts) for r in got] == [("cut1", "cut0", 2, 1)]
