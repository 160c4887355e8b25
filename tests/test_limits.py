"""Usage before quota hits against a plain loop over all records."""

import datetime as dt
import random

from switchyard.operators.limits import usage_before_limit

T0 = dt.datetime(2026, 11, 10)
EVENTS = "timestamp string, auth_index string, auth_status struct<quota:struct<exceeded:boolean,next_recover_at:string>>"
USAGE = (
    "attempt_id string, auth_index string, timestamp string, headers map<string,array<string>>, "
    "tokens struct<input_tokens:long,output_tokens:long,reasoning_tokens:long,cached_tokens:long,total_tokens:long>"
)
text = lambda at: at.isoformat() + "Z"


def test_counts_equal_a_plain_loop(spark):
    rng = random.Random(1)
    at = lambda: T0 + dt.timedelta(minutes=rng.randrange(0, 9 * 1440, 10))
    events = [(at(), rng.choice("aab"), rng.choice([True, True, False]), rng.choice([None, at(), at()])) for _ in range(60)]
    usage = [(f"t{i}", rng.choice("aab"), at(), rng.randrange(50)) for i in range(600)]
    usage += [(f"e{i}", e[1], e[0] - dt.timedelta(hours=h), 1) for i, e in enumerate(events) for h in (0, 5, 168)]
    usage += usage[:20]
    got = usage_before_limit(
        spark.createDataFrame([(text(t), a, ((x, r and text(r)),)) for t, a, x, r in events] + [("soon", "a", ((True, None),)), (text(T0), " ", ((True, None),))], EVENTS),
        spark.createDataFrame([(i, a, text(t), {"h": [i]}, (n, 0, 0, 0, 0)) for i, a, t, n in usage] + [("x", "a", "", None, (9, 0, 0, 0, 0))], USAGE),
    )
    over = {}
    for t, a, exceeded, recover in events:
        if exceeded:
            over.setdefault((a, t), []).append(recover)
    until = {k: max((r for r in v if r), default=None) for k, v in over.items()}
    want = set()
    for (a, t), recover in until.items():
        if any(b == a and s < t and r and r > t for (b, s), r in until.items()):
            continue
        row = [a, t, recover]
        for span in (dt.timedelta(hours=5), dt.timedelta(days=7)):
            served = [n for _, b, s, n in set(usage) if b == a and t - span < s <= t]
            row += [len(served), sum(served)]
        want.add(tuple(row))
    assert {tuple(r) for r in got.collect()} == want and len(want) > 5
