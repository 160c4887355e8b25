"""Accounts, models and open requests against plain readings of the same tables, one row at a time."""

import datetime as dt
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from switchyard.operators import health
from switchyard.plans import health as jobs

UTC = dt.timezone.utc


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def rows(folder, table, *columns):
    return pq.read_table(f"{folder}/{table}.parquet", columns=list(columns) or None).to_pylist()


def filled(text):
    return bool(text and text.strip())


def counted(df):
    return Counter(repr(tuple(r)) for r in df.collect())


def test_open_requests_at_every_hour(spark, folder):
    first = {}
    for r in rows(folder, "usage_feed", "attempt_id", "timestamp", "received_at", "auth_index", "model", "latency_ms"):
        try:
            start = dt.datetime.fromisoformat(r["timestamp"]).astimezone(UTC)
        except (TypeError, ValueError):
            continue
        key = (start, r["received_at"] or dt.datetime.min.replace(tzinfo=UTC))
        if r["attempt_id"] not in first or key < first[r["attempt_id"]][0]:
            first[r["attempt_id"]] = (key, r)
    expected = {}
    for hour in range(24):
        at, open_ = dt.datetime(2026, 11, 15, hour, tzinfo=UTC), defaultdict(list)
        for attempt, ((start, _), r) in first.items():
            if start <= at < start + dt.timedelta(milliseconds=max(r["latency_ms"] or 0, 0)):
                open_[r["auth_index"], r["model"]].append((start, attempt))
        for key, found in open_.items():
            expected[at, *key] = (len(found), [a for _, a in sorted(found)[:5]], len(found) > 5)
    got = jobs.in_flight(spark, folder).collect()
    assert {(r["instant"].astimezone(UTC), r["auth_index"], r["model"]): tuple(r)[3:] for r in got} == expected


def test_usage_gets_its_account(spark, folder):
    accounts = {}
    for a in sorted(rows(folder, "gateway_accounts"), key=lambda a: a["auth_id"] or ""):
        accounts.setdefault(a["auth_index"], a)
    accounts.pop(None, None)
    expected = Counter()
    for r in rows(folder, "usage_feed", "attempt_id", "auth_index", "source", "auth_type"):
        a = accounts.get(r["auth_index"])
        account = a or {}
        mark = account.get("key_fingerprint")
        names = [account.get("project_id"), account.get("email"), filled(mark) and f"{mark[:4]}...{mark[-4:]}"]
        source = next((n for n in names if filled(n or None)), r["source"])
        kind = account["auth_type"] if filled(account.get("auth_type")) else r["auth_type"]
        expected[repr((r["attempt_id"], r["auth_index"], source, kind, account.get("provider"), a is not None))] += 1
    assert counted(jobs.attribute_usage(spark, folder)) == expected


def test_aliases_resolve_per_channel(spark, folder):
    expected = Counter()
    for r in rows(folder, "api_requests", "request_id", "provider", "model"):
        base, suffix = re.fullmatch(r"(.*?)(\([^()]*\))?", r["model"] or "", re.S).groups()
        target = next((t for c, a, t in jobs.MODEL_ALIASES if c == r["provider"] and a.lower() == base.lower()), None)
        resolved = r["model"] if target is None else target if target.endswith(")") else target + (suffix or "")
        expected[repr((r["request_id"], r["model"], resolved))] += 1
    assert counted(jobs.resolve_model_aliases(spark, folder)) == expected


def test_providers_are_ranked_by_accounts(spark, folder):
    catalog, supply = rows(folder, "model_catalog", "id", "type", "created"), Counter()
    for a in rows(folder, "gateway_accounts", "provider", "disabled"):
        supply.update((m["id"], a["provider"]) for m in catalog if not a["disabled"] and m["type"] == a["provider"])
    newest = min((-m["created"], m["id"]) for m in catalog if (m["id"], m["type"]) in supply)[1]
    place, expected = Counter(), {}
    for (model, provider), n in sorted(supply.items(), key=lambda s: (-s[1], s[0][1])):
        place[model] += 1
        expected[model, provider] = (n, place[model], model == newest)
    assert {tuple(r)[:2]: tuple(r)[2:] for r in jobs.rank_supply(spark, folder).collect()} == expected


def test_outcomes_per_upstream_key(spark, folder):
    outcomes, groups = Counter((r["auth_id"], r["success"]) for r in rows(folder, "attempt_results", "auth_id", "success")), defaultdict(set)
    for a in rows(folder, "gateway_accounts"):
        if a["auth_type"] == "apikey":
            groups[a["compat_name"] if filled(a["compat_name"]) else a["provider"], a["base_url"], a["key_fingerprint"]].add(a["auth_id"])
    expected = {k: (sorted(ids), *(sum(outcomes[i, good] for i in ids) for good in (True, False))) for k, ids in groups.items()}
    assert {tuple(r)[:3]: tuple(r)[3:] for r in jobs.upstream_key_usage(spark, folder).collect()} == expected


def test_capacity_is_less_by_quota_and_suspension(spark):
    now = dt.datetime(2026, 5, 1, 12, tzinfo=UTC)
    ago, ahead = (lambda m: now - dt.timedelta(minutes=m)), (lambda m: now + dt.timedelta(minutes=m))
    accounts = spark.createDataFrame([("a", "p", False), ("b", "p", False), ("c", "p", True), ("d", "q", False)], "auth_id string, provider string, disabled boolean")
    catalog = spark.createDataFrame([("m", "p", 1), ("n", "p", 2), ("o", "q", 3), ("x", "none", 4)], "id string, type string, created long")
    states = [
        ("a", "m", (True,), ago(5), False, None, ago(9), None),  # just within the window
        ("b", "m", (True,), ago(6), True, ahead(1), ago(9), None),  # over quota too long ago, but suspended
        ("a", "n", (True,), ahead(1), True, ago(1), ago(9), None),  # still to come, and free again
        ("b", "n", None, ago(1), True, ahead(9), ago(9), now),  # no longer valid
        ("c", "n", (True,), ago(1), True, ahead(9), ago(9), None),  # a disabled account
        ("d", "o", (True,), now, False, None, ago(9), None),
    ]
    schema = "auth_id string, model string, quota struct<exceeded:boolean>, updated_at timestamp, unavailable boolean, next_retry_after timestamp, valid_from timestamp, valid_to timestamp"
    found = health.model_capacity(accounts, catalog, spark.createDataFrame(states, schema), "2026-05-01 12:00:00").collect()
    assert {r["model"]: tuple(r)[1:] for r in found} == {"m": (2, 1, 1, 0, False), "n": (2, 0, 0, 2, True), "o": (1, 1, 0, 0, True)}
