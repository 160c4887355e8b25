"""Request timelines on small built rows; all ids and lines are made up for the tests."""

import datetime as dt

from switchyard.operators.traces import request_traces


def test_timeline_orders_all_sources_and_shares_short_ids(spark):
    at = lambda minute: dt.datetime(2026, 11, 1, 12, minute)
    requests = spark.createDataFrame([("aaaabbbb1", at(0), {"x": ["1"], "y": ["2"]}), ("aaaabbbb1", at(0), {"y": ["2"], "x": ["1"]}), (" ", at(0), None)], "request_id string, ts timestamp, headers map<string,array<string>>")
    usage = spark.createDataFrame([("aaaabbbb1", "t1", "2026-11-01T13:02:00+01:00", at(9)), ("aaaabbbb2", "t2", "soon", at(3))], "request_id string, attempt_id string, timestamp string, received_at timestamp")
    chunks = spark.createDataFrame([("aaaabbbb1", "t1", at(5)), ("aaaabbbb1", "t1", at(2)), ("stranger", "t9", at(1))], "request_id string, attempt_id string, ts timestamp")
    lines = spark.createDataFrame([("h", "f", 7, "[2026-11-01 12:01:00] [aaaabbbb] [info ] hi"), ("h", "f", 8, "[2026-11-01 12:01:00] [--------] [info ] hi"), ("h", "f", 9, "tail")], "host string, file string, line_no long, text string")
    files = spark.createDataFrame([("h", "/l/v1-2026-aaaabbbb.log", at(8)), ("h", "/l/other.log", at(8))], "host string, path string, modified_at timestamp")
    out = request_traces(requests, usage, chunks, lines, files).orderBy("request_id", "position").collect()
    log, file = ("log", "h:f:7"), ("file", "h:/l/v1-2026-aaaabbbb.log")
    assert [(r["position"], r["source"], r["ref"]) for r in out if r["request_id"] == "aaaabbbb1"] == [
        (0, "request", "aaaabbbb1"), (1, *log), (2, "attempt", "t1"), (3, "stream", "t1"), (4, *file)
    ]
    assert [(r["source"], r["ref"]) for r in out if r["request_id"] == "aaaabbbb2"] == [log, ("attempt", "t2"), file]
    assert len(out) == 8
