"""Merges by record identity, snapshot round trips and feed ingestion."""

import json
import tempfile
from switchyard.sources import feeds


def test_feed_lines_are_classified(spark):
    # Queue lines made up for the test: control messages, a cut-off line and a string latency.
    lines = [
        (0, '{"refresh":true}'),
        (1, '{"timestamp":"2026-11-01T00:00:00Z","provider":"  ","model":"m","latency_ms":5,"tokens":{"input_tokens":3}}'),
        (2, '{"timestamp":"2026-11-01T00:00:00Z","latency_ms":"5"}'),
        (3, '{"timestamp":"2026-11-01T00:00'),
        (4, '{"model":"m"}'),
        (5, '{"timestamp":"2026-11-01T00:00:00+08:00","failed":true}'),
    ]
    df = spark.createDataFrame([(n, None, p) for n, p in lines], "line_no bigint, received_at timestamp, payload string")
    classified = feeds.classify_feed_lines(df)
    ok = {r["line_no"]: r for r in feeds.accepted_usage(classified).collect()}
    rejects = {r["line_no"]: r["reason"] for r in feeds.rejected_lines(classified).collect()}
    assert set(ok) == {1, 5}
    assert ok[1]["provider"] == "unknown" and ok[1]["input_tokens"] == 3 and ok[1]["total_tokens"] == 0
    assert (ok[5]["failed"], ok[5]["status_code"]) == (True, 500)
    assert rejects == {2: "bad_latency", 3: "not_json", 4: "bad_timestamp"}
