"""Failure classes, advertised waits, cooldown folds and state merges."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from switchyard.operators import health

ERROR = T.StructType(
    [
        T.StructField("code", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("retryable", T.BooleanType()),
        T.StructField("http_status", T.IntegerType()),
    ]
)
RESULTS = T.StructType(
    [
        T.StructField("auth_id", T.StringType()),
        T.StructField("provider", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("seq", T.LongType()),
        T.StructField("success", T.BooleanType()),
        T.StructField("retry_after_ms", T.LongType()),
        T.StructField("error", ERROR),
    ]
)
T0 = dt.datetime(2026, 11, 1, 0, 0, 0)


def outcome(seq, seconds, success, status=None, message="", auth="a1", model="m(high)", retry_after=None):
    err = None if success else ("", message, True, status)
    return (auth, "p", model, T0 + dt.timedelta(seconds=seconds), seq, success, retry_after, err)


def test_backoff_vector(spark):
    rows = [outcome(1, 0, False, 429), outcome(2, 0.5, False, 429), outcome(3, 2, False, 429), outcome(4, 5, True)]
    out = {r["seq"]: r for r in health.cooldown_timeline(spark.createDataFrame(rows, RESULTS)).collect()}
    secs = {k: (v["blocked_until"] - T0).total_seconds() if v["blocked_until"] else None for k, v in out.items()}
    assert secs == {1: 1.0, 2: 1.0, 3: 4.0, 4: None}
    assert [out[k]["backoff_level"] for k in (1, 2, 3, 4)] == [1, 1, 2, 0]
    assert out[1]["base_model"] == "m"


def test_advertised_delay_and_other_rules(spark):
    retry_info = '{"error":{"code":429,"details":[{"@type":"type.x/RetryInfo","retryDelay":"1.5s"}]}}'
    rows = [
        outcome(1, 0, False, 429, retry_info, auth="b"),
        outcome(2, 10, False, 401, "bad key", auth="b"),
        outcome(3, 20, False, 400, "bad request", auth="b"),
        outcome(4, 30, False, 500, "boom", auth="b"),
        outcome(5, 40, False, 404, "missing", auth="b"),
    ]
    df = spark.createDataFrame(rows, RESULTS)
    out = {r["seq"]: r for r in health.cooldown_timeline(df).collect()}
    def delta(s):
        return (out[s]["blocked_until"] - T0).total_seconds()

    assert delta(1) == 1.5
    assert delta(2) == 10 + 1800
    assert delta(3) == delta(2)
    assert delta(4) == 30 + 60
    assert delta(5) == 40 + 12 * 3600
    delays = {r["seq"]: (r["retry_ms"], r["source"]) for r in health.retry_delays(df).collect()}
    assert delays == {1: (1500, "retry_info")}


def test_failure_classes(spark):
    rows = [
        outcome(1, 0, True),
        outcome(2, 0, False, None, "read tcp: unexpected EOF"),
        outcome(3, 0, False, 403, "<html>cloudflare</html>"),
        outcome(4, 0, False, 400, '{"error":"invalid_grant"}'),
        outcome(5, 0, False, 400, "The requested model is not supported."),
        outcome(6, 0, False, 413, "too large"),
        outcome(7, 0, False, 429, "slow down"),
        outcome(8, 0, False, None, "weird"),
    ]
    out = {r["seq"]: r["class"] for r in health.classify_failures(spark.createDataFrame(rows, RESULTS)).collect()}
    assert out == {
        1: "success", 2: "connection", 3: "challenge", 4: "invalid_grant",
        5: "unsupported_model", 6: "request_fault", 7: "status_429", 8: "unknown",
    }


def test_recent_buckets_without_outcomes_are_zero(spark):
    accounts = spark.createDataFrame([("a1",)], "auth_id string")
    empty = spark.createDataFrame([], RESULTS)
    rows = health.recent_buckets(accounts, empty, "2026-11-30 18:05:00").orderBy("idx").collect()
    assert len(rows) == 20 and all(r["successes"] == 0 and r["failures"] == 0 for r in rows)
    assert rows[-1]["label"] == "18:00-18:10" and rows[0]["label"] == "14:50-15:00"


def _merge_by_hand(writes):
    stored = {}
    for w in sorted(writes, key=lambda w: w["write_id"]):
        key = (w["auth_id"], w["model"])
        cur = stored.get(key)
        if w["op"].lower() == "delete":
            if cur is None or (w["seen_updated_at"] is not None and cur["updated_at"] <= w["seen_updated_at"]):
                stored[key] = {"updated_at": w["updated_at"], "tomb": True, "row": None}
        elif cur is None or not cur["updated_at"] > w["updated_at"]:
            stored[key] = {"updated_at": w["updated_at"], "tomb": False, "row": w["write_id"]}
    return {k: v["row"] for k, v in stored.items() if not v["tomb"]}


def test_state_merge_matches_a_direct_fold(spark, odd_tables, small_tables):
    for tables in (small_tables, odd_tables):
        writes = spark.read.parquet(f"{tables}/state_writes.parquet")
        expected = _merge_by_hand([r.asDict() for r in writes.collect()])
        got = {(r["auth_id"], r["model"]): r["write_id"] for r in health.merge_state_changes(writes).collect()}
        assert got == expected


def test_availability_interval_join(spark):
    results = spark.createDataFrame([outcome(1, 30, False, 500, auth="a", model="m"), outcome(2, 500, False, 500, auth="a", model="m")], RESULTS)
    states = spark.createDataFrame(
        [("a", "m", "error", True, T0 + dt.timedelta(seconds=100), T0, T0 + dt.timedelta(seconds=200))],
        "auth_id string, model string, status string, unavailable boolean, next_retry_after timestamp, valid_from timestamp, valid_to timestamp",
    )
    out = {r["seq"]: r for r in health.availability_at(results, states).collect()}
    assert out[1]["blocked"] and out[1]["reason"] == "cooldown"
    assert not out[2]["blocked"] and out[2]["reason"] is None
