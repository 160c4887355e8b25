"""Jobs whose busiest key holds most rows, against plain loops."""

import datetime as dt
import random

from switchyard.operators import health

T0 = dt.datetime(2026, 11, 1)
WRITES = (
    "write_id long, auth_id string, model string, op string, updated_at timestamp, seen_updated_at timestamp, "
    "status string, unavailable boolean, next_retry_after timestamp, backoff_level int"
)


def _merged(writes):
    stored = {}
    for w in sorted(writes):
        key, old = w[1:3], stored.get(w[1:3])
        if w[3].lower() == "delete":
            applies = old is None or (w[5] is not None and old[4] <= w[5])
        else:
            applies = old is None or old[4] <= w[4]
        if applies:
            stored[key] = w
    return {(w[1], w[2], w[0], w[4], *w[6:]) for w in stored.values() if w[3].lower() != "delete"}


def test_state_writes_merge_in_blocks_as_one_by_one(spark, monkeypatch):
    monkeypatch.setattr(health, "WRITES_PER_BLOCK", 7)
    rng = random.Random(2)
    at = lambda: T0 + dt.timedelta(seconds=rng.randrange(40))
    for keys in (["a"] * 8 + ["b", "c"], [f"k{i}" for i in range(60)]):
        writes = []
        for i in range(400):
            op = rng.choice(["upsert", "upsert", "delete", "DELETE"])
            seen = rng.choice([None, at(), at()]) if op != "upsert" else None
            writes.append((i, rng.choice(keys), rng.choice("mn"), op, at(), seen, f"s{i}" if op == "upsert" else None, None, None, i))
        got = health.merge_state_changes(spark.createDataFrame(writes, WRITES).repartition(5)).collect()
        assert {tuple(r) for r in got} == _merged(writes) and len(got) == len(_merged(writes))


def test_availability_of_a_busy_account_equals_a_direct_search(spark):
    rng = random.Random(3)
    at = lambda days=12: T0 + dt.timedelta(minutes=rng.randrange(days * 1440))
    results = [(i, rng.choice("aaab"), "m", at(8)) for i in range(300)]
    states = []
    for i in range(150):
        begin = at(8) - dt.timedelta(days=2)
        end = None if i == 0 else rng.choice([begin, begin + dt.timedelta(minutes=rng.randrange(900))])
        states.append((rng.choice("ab"), "m", rng.choice(["active", "error", "error", "disabled"] if i else ["active"]), rng.choice([True, False]) and i > 0, rng.choice([None, at(), at()]), begin, end))
    got = health.availability_at(
        spark.createDataFrame(results, "seq long, auth_id string, model string, ts timestamp"),
        spark.createDataFrame(states, "auth_id string, model string, status string, unavailable boolean, next_retry_after timestamp, valid_from timestamp, valid_to timestamp"),
    )
    want = set()
    for seq, account, _, ts in results:
        valid = [s for s in states if s[0] == account and s[5] <= ts and (s[6] is None or ts < s[6])]
        until = max((s[4] for s in valid if s[3] and s[4] and s[4] > ts), default=None)
        forever = any(s[3] and s[4] is None for s in valid)
        reason = "disabled" if any(s[2] == "disabled" for s in valid) else "cooldown" if until else "indefinite" if forever else None
        want.add((seq, reason is not None, reason, until if reason == "cooldown" else None))
    assert {tuple(r) for r in got.collect()} == want and len({w[2] for w in want}) == 4


def test_account_shortages_equal_a_count_for_every_minute(spark):
    rng = random.Random(5)
    rows, times = [], {}
    for i in range(80):
        account, ts = rng.choice("abc"), T0 + dt.timedelta(minutes=rng.randrange(3 * 1440))
        until = rng.choice([None, ts + dt.timedelta(minutes=rng.randrange(-5, 900))])
        rows.append((i, account, "m", until, 0, ts))
        times.setdefault(account, []).append((ts, i, until))
    rows.append((99, "d", "other", None, 0, T0))
    got = health.account_shortages(spark.createDataFrame(rows, "seq long, auth_id string, base_model string, blocked_until timestamp, backoff_level int, ts timestamp")).collect()
    blocked = {}
    for account, outcomes in times.items():
        outcomes.sort()
        for (ts, _, until), following in zip(outcomes, [*(o[0] for o in outcomes[1:]), dt.datetime.max]):
            while until and ts < min(until, following):
                blocked.setdefault(ts, set()).add(account)
                ts += dt.timedelta(minutes=1)
    want = set()
    for day in {t.date() for t in blocked}:
        counts = {t: len(a) for t, a in blocked.items() if t.date() == day}
        most = max(counts.values())
        at_most = [t for t, n in counts.items() if n == most]
        want.add(("m", day, 3, most, min(at_most), 60.0 * len(at_most), 60.0 * sum(n == 3 for n in counts.values())))
    assert {tuple(r) for r in got} == want and len(want) > 2
