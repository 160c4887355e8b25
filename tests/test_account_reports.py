"""Blocked time and colliding key masks on small built rows; all keys are made up for the tests."""

import datetime as dt

from switchyard.operators import health


def at(day, hour, minute=0):
    return dt.datetime(2026, 11, day, hour, minute)


def test_blocked_time_is_cut_at_outcomes_and_at_midnight(spark):
    rows = [
        (1, "a", "m", at(1, 10), at(1, 12), 1),  # cut short by the next outcome, which is blocked
        (2, "a", "m", at(1, 11), None, 0),
        (3, "a", "m", at(1, 23), at(3, 1), 2),  # runs over two midnights
        (4, "b", "m", at(1, 22), at(2, 0), 1),  # ends at midnight sharp
    ]
    schema = "seq long, auth_id string, base_model string, ts timestamp, blocked_until timestamp, backoff_level int"
    out = {(r["auth_id"], r["day"].day): tuple(r)[3:] for r in health.backoff_report(spark.createDataFrame(rows, schema)).collect()}
    assert out == {
        ("a", 1): (3, 1, 1 / 3, 7200.0),
        ("a", 2): (0, 0, None, 86400.0),
        ("a", 3): (0, 0, None, 3600.0),
        ("b", 1): (1, 0, 0.0, 7200.0),
    }
