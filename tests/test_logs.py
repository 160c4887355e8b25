"""Application and request log parsing on built lines and files (made up for the tests)."""

import datetime as dt

from switchyard.plans import logs
from switchyard.sources import app_logs

LINES = "host string, file string, line_no bigint, text string"


def test_rotation_order_and_fields(spark):
    rows = [
        ("h", "/l/main.log", 0, "[2026-11-03 00:00:00] [--------] [info ] [a.go:1] now k=v"),
        ("h", "/l/main.log.1", 0, "[2026-11-02 00:00:00] [abcd1234] [warn ] late message   x=1 y_2=z"),
        ("h", "/l/main.log.2", 0, "[2026-11-01 00:00:00] [abcd1234] [error] [b.go:7] first"),
        ("h", "/l/main.log.2", 1, "\tcontinuation"),
        ("h", "/l/main-2026-11-02T10-00-00.log.gz", 0, "[2026-11-02 10:00:00] [--------] [debug] mid"),
    ]
    df = spark.createDataFrame(rows, LINES)
    out = {(r["file"], r["line_no"]): r for r in app_logs.read_app_logs(df).collect()}
    assert [out[(f, 0)]["file_order"] for f in ("/l/main.log.2", "/l/main.log.1", "/l/main-2026-11-02T10-00-00.log.gz", "/l/main.log")] == [0, 1, 2, 3]
    r = out[("/l/main.log.1", 0)]
    assert (r["request_id"], r["level"], r["caller"], r["message"], r["fields"]) == ("abcd1234", "warn", None, "late message", {"x": "1", "y_2": "z"})
    assert out[("/l/main.log", 0)]["request_id"] is None and out[("/l/main.log", 0)]["caller"] == "a.go:1"
    cont = out[("/l/main.log.2", 1)]
    assert cont["ts"] is None and cont["message"] == "\tcontinuation" and cont["fields"] == {}
    since = {r["host"]: (r["kept_lines"], r["latest_ts"]) for r in app_logs.logs_since(df, "2026-11-01 00:00:00").collect()}
    assert since == {"h": (3, dt.datetime(2026, 11, 3))}
    tail = app_logs.tail_logs(df, 2).orderBy("position").collect()
    assert [(t["file"], t["position"]) for t in tail] == [("/l/main-2026-11-02T10-00-00.log.gz", 1), ("/l/main.log", 2)]


def test_untimed_line_inherits_across_files(spark):
    rows = [("h", "/l/main.log.1", 0, "[2026-11-05 00:00:00] [--------] [info ] a"), ("h", "/l/main.log", 0, "no time here")]
    found = app_logs.search_app_logs(spark.createDataFrame(rows, LINES), "2026-11-04 00:00:00").collect()
    assert sorted((r["file"], r["ts"]) for r in found) == [("/l/main.log", dt.datetime(2026, 11, 5)), ("/l/main.log.1", dt.datetime(2026, 11, 5))]


def test_access_lines(spark):
    rows = [
        ("h", "f", 0, '[2026-11-05 01:02:03] [abcd] [info ] [gin_logger.go:98] 200 |      1m5s |  10.0.0.1 | POST    "/v1/x?a=1" [credits] | Error #01: boom'),
        ("h", "f", 1, '[2026-11-05 01:02:03] [abcd] [info ] [gin_logger.go:98] 404 |     812µs |  10.0.0.2 | GET     "/y"'),
        ("h", "f", 2, "[2026-11-05 01:02:03] [abcd] [info ] plain message"),
    ]
    out = {r["line_no"]: r for r in app_logs.access_log(spark.createDataFrame(rows, LINES)).collect()}
    assert (out[0]["status"], out[0]["latency_ms"], out[0]["path"], out[0]["credits"], out[0]["error"]) == (200, 65000, "/v1/x?a=1", True, "Error #01: boom")
    assert (out[1]["latency_ms"], out[1]["client_ip"], out[1]["method"], out[1]["error"]) == (0, "10.0.0.2", "GET", None)
    assert 2 not in out


FILE = """=== REQUEST INFO ===
URL: /v1/messages?key=abcdefghijkl
Method: POST
Timestamp: 2026-11-24T02:35:54.965256000Z

=== HEADERS ===
Authorization: Bearer sk-0123456789
X-Api-Key: short
Accept: */*
Accept: text/plain

=== REQUEST BODY ===
{"a": 1}

=== API REQUEST 1 ===
Timestamp: 2026-11-24T02:35:55Z
Upstream URL: https://up/v1
Auth: provider=x

Body:
{"a": 1}

=== API RESPONSE 1 ===
Timestamp: 2026-11-24T02:35:56Z
Status: 200
Headers:
Content-Type: text/event-stream

Body:
event: message_start
data: {"type":"message_start"}

data: line one
data: line two

data: [DONE]


=== RESPONSE ===
Status: 200
Content-Type: application/json

{"ok": true}
"""


def test_log_files_read_back_to_their_rows(spark, small_tables):
    import gzip
    import os
    import tempfile

    rows_all = spark.read.parquet(f"{small_tables}/app_log_lines.parquet").collect()
    # A text file cannot hold a line break inside a line, so files with such rows are left out.
    broken = {(r["host"], r["file"]) for r in rows_all if "\n" in r["text"]}
    lines = [r for r in rows_all if (r["host"], r["file"]) not in broken]
    root = tempfile.mkdtemp(prefix="logs-")
    files = {}
    for r in lines:
        files.setdefault((r["host"], os.path.basename(r["file"])), []).append((r["line_no"], r["text"]))
    for (host, name), rows in files.items():
        os.makedirs(os.path.join(root, host), exist_ok=True)
        body = "\n".join(t for _, t in sorted(rows)) + "\n"
        path = os.path.join(root, host, name)
        if name.endswith(".gz"):
            with gzip.open(path, "wt", encoding="utf-8") as fh:
                fh.write(body)
        else:
            with open(path, "w", encoding="utf-8") as fh:
                fh.write(body)
    back = app_logs.read_app_log_files(spark, [os.path.join(root, h, n) for h, n in files])
    got = sorted((r["host"], os.path.basename(r["file"]), r["line_no"], r["text"]) for r in back.collect())
    want = sorted((r["host"], os.path.basename(r["file"]), r["line_no"], r["text"]) for r in lines)
    assert got == want
