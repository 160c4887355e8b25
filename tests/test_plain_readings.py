"""Reports, state changes and tool results against plain readings of the same tables, one row at a time."""

import datetime as dt
import json
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from switchyard.plans import conversations, health, usage_reports

UTC = dt.timezone.utc


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def rows(folder, table, *columns):
    return pq.read_table(f"{folder}/{table}.parquet", columns=list(columns) or None).to_pylist()


def instant(text):
    try:
        return dt.datetime.fromisoformat(text).astimezone(UTC)
    except (TypeError, ValueError):
        return None


def plain(value):
    return value.astimezone(UTC) if isinstance(value, dt.datetime) else value


def collected(df):
    return [tuple(plain(v) for v in r) for r in df.collect()]


def test_newest_records(spark, folder):
    end = dt.datetime(2026, 12, 1, tzinfo=UTC)
    found = []
    for r in rows(folder, "usage_feed"):
        at = instant(r["timestamp"])
        if at and end - dt.timedelta(days=30) <= at <= end:
            order = tuple((v is not None, v) for v in (at, r["attempt_id"], r["received_at"]))
            copied = tuple(r[c] for c in ("attempt_id", "api_key", "model", "source", "auth_index", "failed", "latency_ms"))
            found.append((order, (at, *copied, (r["tokens"] or {}).get("total_tokens"))))
    newest = [row for _, row in sorted(found, key=lambda f: f[0], reverse=True)[:1000]]
    assert Counter(map(repr, collected(usage_reports.recent_details(spark, folder)))) == Counter(map(repr, newest))


def test_days_in_a_range_are_ordered(spark, folder):
    first, last = dt.date(2026, 11, 10), dt.date(2026, 11, 20)
    whole = [r[:8] for r in collected(usage_reports.daily_stats(spark, folder)) if first <= r[0] <= last]
    got = collected(usage_reports.daily_stats_between(spark, folder))
    assert Counter(got) == Counter(whole) != Counter()
    assert [(r[0], r[7]) for r in got] == sorted(((r[0], r[7]) for r in got), reverse=True)


def test_changes_between_two_snapshots(spark, folder):
    def snapshot(at):
        valid = [s for s in rows(folder, "model_states") if s["valid_from"] and s["valid_from"] <= at and (s["valid_to"] is None or at < s["valid_to"])]
        latest = sorted(valid, key=lambda s: [(s[c] is not None, s[c]) for c in ("updated_at", "valid_from", "status")])
        return {(s["auth_id"], s["model"]): [s[c] for c in ("status", "status_message", "unavailable", "next_retry_after", "quota")] for s in latest}

    old, new = (snapshot(dt.datetime(2026, 11, day, tzinfo=UTC)) for day in (15, 16))
    expected = {(*k, "add" if k not in old else "delete" if k not in new else "modify") for k in old | new if old.get(k) != new.get(k)}
    got = collected(health.diff_state_snapshots(spark, folder))
    assert set(got) == expected and len(got) == len(expected)


def test_tool_results_take_the_names_of_the_calls(spark, folder):
    expected = Counter()
    for r in rows(folder, "api_requests", "request_id", "format", "payload"):
        if r["format"] not in ("gemini", "antigravity"):
            continue
        try:
            body = json.loads(r["payload"])
        except (TypeError, ValueError):
            continue
        calls = []
        for i, turn in enumerate((body.get("request") or {} if r["format"] == "antigravity" else body).get("contents") or []):
            parts, n = turn.get("parts") or [], 0
            for j, part in enumerate(parts):
                if "functionResponse" in part:
                    name = part["functionResponse"].get("name")
                    expected[r["request_id"], i, j, name, calls[n] if n < len(calls) else name] += 1
                    n += 1
            calls = [p["functionCall"].get("name") for p in parts if "functionCall" in p] or calls
    assert Counter(collected(conversations.pair_tool_results(spark, folder))) == expected
