"""Account health: failure classes, advertised waits, cooldowns and availability."""

from __future__ import annotations

import datetime as dt
import math
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from switchyard.functions.text import base_model, blank, trim_ws
from switchyard.functions.timefmt import go_duration_ms, is_go_duration, ts_lit, utc
from switchyard.operators.folds import fold_sorted

# Messages of dropped connections (compared whole, lower-cased).
CONNECTION_MESSAGES = ("context canceled", "context deadline exceeded", "eof", "unexpected eof")
# Fragments of dropped-connection messages.
CONNECTION_FRAGMENTS = ("unexpected eof", "websocket: close 1000", "websocket: close 1001", "websocket: close 1006")
# Fragments of anti-bot challenge pages.
CHALLENGE_FRAGMENTS = ("challenge-platform", "cf-mitigated", "cloudflare challenge")
# Phrases of an upstream refusing the requested model (with status 400 or 422).
UNSUPPORTED_MODEL_PHRASES = (
    "model_not_supported",
    "requested model is not supported",
    "requested model is unsupported",
    "requested model is unavailable",
    "model is not supported",
    "model not supported",
    "unsupported model",
    "model unavailable",
    "not available for your plan",
    "not available for your account",
)
# Status codes that mean the request itself was at fault.
REQUEST_FAULT_STATUSES = (400, 409, 413, 422)


def _any_contains(text: Column, fragments) -> Column:
    return reduce(lambda a, b: a | b, [text.contains(f) for f in fragments])


def failure_class(success: Column, message: Column, status: Column) -> Column:
    """Class of one attempt outcome; first match wins."""
    m = F.lower(trim_ws(F.coalesce(message, F.lit(""))))
    connection = status.isNull() & (m.isin(*CONNECTION_MESSAGES) | _any_contains(m, CONNECTION_FRAGMENTS))
    challenge = _any_contains(m, CHALLENGE_FRAGMENTS) | (m.contains("cloudflare") & m.contains("<html"))
    unsupported = status.isin(400, 422) & _any_contains(m, UNSUPPORTED_MODEL_PHRASES)
    return (
        F.when(F.coalesce(success, F.lit(False)), F.lit("success"))
        .when(connection, F.lit("connection"))
        .when(challenge, F.lit("challenge"))
        .when(m.contains("invalid_grant"), F.lit("invalid_grant"))
        .when(F.coalesce(unsupported, F.lit(False)), F.lit("unsupported_model"))
        .when(status.isin(*REQUEST_FAULT_STATUSES), F.lit("request_fault"))
        .when(status.isNotNull(), F.concat(F.lit("status_"), status.cast("string")))
        .otherwise(F.lit("unknown"))
    )


def classify_failures(results: DataFrame) -> DataFrame:
    """Label each outcome: success, connection, challenge, invalid_grant,
    unsupported_model, request_fault, status_<code> or unknown."""
    return results.select(
        "seq",
        "auth_id",
        "model",
        failure_class(F.col("success"), F.col("error.message"), F.col("error.http_status")).alias("class"),
    )


def retry_delay_columns(results: DataFrame) -> DataFrame:
    """Adds ``retry_ms`` and ``retry_source``: the wait a failed response advertises.

    Order: a RetryInfo detail's retryDelay, a detail's metadata.quotaResetDelay,
    a usage_limit_reached 429's future resets_at or resets_in_seconds, then an
    'after <duration>' phrase in the message.  Each candidate is computed once
    in its own projection.
    """
    staged = results.withColumn("_body", F.try_parse_json(F.col("error.message"))).withColumn(
        "_details", F.try_variant_get(F.col("_body"), "$.error.details", "array<variant>")
    )
    retry_info = F.filter(
        F.col("_details"),
        lambda d: F.coalesce(F.try_variant_get(d, "$['@type']", "string").endswith("RetryInfo"), F.lit(False))
        & F.coalesce(is_go_duration(F.try_variant_get(d, "$.retryDelay", "string")), F.lit(False)),
    )
    quota_reset = F.filter(
        F.col("_details"),
        lambda d: F.coalesce(is_go_duration(F.try_variant_get(d, "$.metadata.quotaResetDelay", "string")), F.lit(False)),
    )
    staged = staged.select(
        "*",
        F.try_variant_get(F.try_element_at(retry_info, F.lit(1)), "$.retryDelay", "string").alias("_ri"),
        F.try_variant_get(F.try_element_at(quota_reset, F.lit(1)), "$.metadata.quotaResetDelay", "string").alias("_qr"),
        (
            (F.col("error.http_status") == 429)
            & (F.try_variant_get(F.col("_body"), "$.error.type", "string") == "usage_limit_reached")
        ).alias("_limit"),
        F.try_variant_get(F.col("_body"), "$.error.resets_at", "long").alias("_resets_at"),
        F.try_variant_get(F.col("_body"), "$.error.resets_in_seconds", "double").alias("_resets_in"),
        F.regexp_extract(F.col("error.message"), r"after\s+((?:\d+(?:\.\d+)?(?:h|ms|m|s|us|µs|μs|ns))+)", 1).alias("_phrase"),
    )
    resets_at_ms = F.floor((F.col("_resets_at") * F.lit(1_000_000) - F.unix_micros(F.col("ts"))) / 1000).cast("long")
    staged = staged.select(
        "*",
        go_duration_ms(F.col("_ri")).alias("_c1"),
        go_duration_ms(F.col("_qr")).alias("_c2"),
        F.when(F.col("_limit") & (resets_at_ms > 0), resets_at_ms).alias("_c3"),
        F.when(F.col("_limit") & F.col("_resets_in").isNotNull(), F.floor(F.col("_resets_in") * 1000).cast("long")).alias("_c4"),
        go_duration_ms(F.when(F.col("_phrase") != "", F.col("_phrase"))).alias("_c5"),
    )
    names = ["retry_info", "quota_reset", "resets_at", "resets_in", "message"]
    cols = [F.col(f"_c{i}") for i in range(1, 6)]
    src = F.when(cols[0].isNotNull(), F.lit(names[0]))
    for c, n in zip(cols[1:], names[1:]):
        src = src.when(c.isNotNull(), F.lit(n))
    failed = ~F.coalesce(F.col("success"), F.lit(False))
    helper = ["_body", "_details", "_ri", "_qr", "_limit", "_resets_at", "_resets_in", "_phrase"] + [f"_c{i}" for i in range(1, 6)]
    return staged.withColumns(
        {"retry_ms": F.when(failed, F.coalesce(*cols)), "retry_source": F.when(failed, src)}
    ).drop(*helper)


def retry_delays(results: DataFrame) -> DataFrame:
    """Failed outcomes that advertise a wait, with its length and where it came from."""
    return (
        retry_delay_columns(results)
        .filter(F.col("retry_ms").isNotNull())
        .select("seq", "retry_ms", F.col("retry_source").alias("source"))
    )


# Cooldown lengths applied after a failure.
LONG_BLOCK = dt.timedelta(hours=12)
AUTH_BLOCK = dt.timedelta(minutes=30)
DEFAULT_BLOCK = dt.timedelta(minutes=1)
MAX_BACKOFF = dt.timedelta(minutes=30)
MIN_CHALLENGE_BACKOFF = dt.timedelta(seconds=10)

_TIMELINE_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("auth_id", T.StringType()),
        T.StructField("base_model", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("blocked_until", T.TimestampType()),
        T.StructField("backoff_level", T.IntegerType()),
    ]
)


def _backoff(level: int) -> dt.timedelta:
    return dt.timedelta(seconds=2.0 ** min(max(level - 1, 0), 40))


def _cooldown_step(state, row):
    """One outcome applied to (deadline, level); returns the new state and the output row."""
    deadline, level = state
    ts = row.ts.to_pydatetime() if hasattr(row.ts, "to_pydatetime") else row.ts
    cls = row.cls
    delay = row.delay_ms
    if cls == "success":
        deadline, level = None, 0
    elif cls in ("request_fault", "connection"):
        pass
    elif cls in ("unsupported_model", "status_404"):
        deadline = ts + LONG_BLOCK
    elif cls in ("invalid_grant", "status_401", "status_402", "status_403"):
        deadline = ts + AUTH_BLOCK
    elif cls == "status_429":
        if delay is not None and not (isinstance(delay, float) and math.isnan(delay)):
            deadline = ts + dt.timedelta(milliseconds=int(delay))
        elif deadline is None or ts >= deadline:
            level += 1
            deadline = ts + min(_backoff(level), MAX_BACKOFF)
    elif cls == "challenge":
        level += 1
        deadline = ts + max(_backoff(level), MIN_CHALLENGE_BACKOFF)
    else:
        deadline = ts + DEFAULT_BLOCK
    out = (int(row.seq), row.auth_id, row.base_model, ts, deadline, int(level))
    return (deadline, level), [out]


def cooldown_timeline(results: DataFrame, keep_ts: bool = False) -> DataFrame:
    """Blocking deadline and backoff level per (account, base model) after each outcome.

    A true fold (each step depends on the previous state), run per key over
    rows sorted by (ts, seq) with ``fold_sorted``.  Folds restart at every
    success, so they run per (key, segment between successes).
    """
    cls = failure_class(F.col("success"), F.col("error.message"), F.col("error.http_status"))
    prepared = retry_delay_columns(results).select(
        "seq",
        "auth_id",
        base_model(F.col("model")).alias("base_model"),
        "ts",
        cls.alias("cls"),
        F.coalesce(F.col("retry_ms"), F.when(F.col("retry_after_ms") > 0, F.col("retry_after_ms"))).alias("delay_ms"),
    )
    # A success clears the state, so the outcomes after the k-th success of a
    # key fold independently of everything before it.  Numbering these
    # segments lets one busy account spread over many fold tasks.
    order = Window.partitionBy("auth_id", "base_model").orderBy("ts", "seq").rowsBetween(Window.unboundedPreceding, -1)
    prepared = prepared.withColumn(
        "segment", F.coalesce(F.sum((F.col("cls") == "success").cast("long")).over(order), F.lit(0))
    )
    folded = fold_sorted(
        prepared,
        keys=["auth_id", "base_model", "segment"],
        order=["ts", "seq"],
        init=lambda: (None, 0),
        step=_cooldown_step,
        schema=_TIMELINE_SCHEMA,
    )
    cols = ["seq", "auth_id", "base_model", "blocked_until", "backoff_level"] + (["ts"] if keep_ts else [])
    return folded.select(*cols)


def cooldown_intervals(timeline_with_ts: DataFrame) -> DataFrame:
    """Model-state intervals from a timeline: each state holds until the next outcome."""
    w = Window.partitionBy("auth_id", "base_model").orderBy("ts", "seq")
    return timeline_with_ts.select(
        "auth_id",
        F.col("base_model").alias("model"),
        F.when(F.col("blocked_until").isNotNull(), F.lit("error")).otherwise(F.lit("active")).alias("status"),
        F.col("blocked_until").isNotNull().alias("unavailable"),
        F.col("blocked_until").alias("next_retry_after"),
        F.col("backoff_level"),
        F.col("ts").alias("valid_from"),
        F.lead("ts").over(w).alias("valid_to"),
    )


def backoff_report(timeline: DataFrame) -> DataFrame:
    """Time spent blocked and outcomes that fell into a block, per account, base model and UTC day.

    ``timeline`` is the result of ``cooldown_timeline`` with ``ts``.  A block runs
    to its deadline or to the next outcome, whichever comes first.
    """
    key = ["auth_id", "base_model"]
    order = Window.partitionBy(*key).orderBy("ts", "seq")
    rows = timeline.select(
        *key, "ts",
        F.when(F.col("blocked_until").isNotNull(), F.least("blocked_until", F.lead("ts").over(order))).alias("until"),
        F.coalesce(F.col("ts") < F.lag("blocked_until").over(order), F.lit(False)).alias("blocked"),
    )
    outcomes = rows.select(*key, F.to_date("ts").alias("day"), F.lit(1).alias("outcomes"), F.col("blocked").cast("int").alias("blocked_outcomes"), F.lit(0).cast("long").alias("micros"))
    days = rows.filter("until > ts").withColumn("day", F.explode(F.sequence(F.to_date("ts"), F.to_date("until"))))
    start, end = F.greatest("ts", F.col("day").cast("timestamp")), F.least("until", F.date_add("day", 1).cast("timestamp"))
    spent = days.select(*key, "day", F.lit(0).alias("outcomes"), F.lit(0).alias("blocked_outcomes"), (F.unix_micros(end) - F.unix_micros(start)).alias("micros"))
    total = outcomes.unionByName(spent.filter("micros > 0")).groupBy(*key, "day").agg(*(F.sum(c).alias(c) for c in ("outcomes", "blocked_outcomes", "micros")))
    share = F.try_divide(F.col("blocked_outcomes").cast("double"), F.col("outcomes"))
    return total.select(*key, "day", "outcomes", "blocked_outcomes", share.alias("blocked_share"), (F.col("micros") / 1e6).alias("blocked_seconds"))


def account_shortages(timeline: DataFrame) -> DataFrame:
    """Per base model and UTC day with blocked time: the most accounts blocked at once, since when and how
    long, and how long all of the model's accounts were.

    ``timeline`` is the result of ``cooldown_timeline`` with ``ts``.  Blocks are
    cut at midnight, so every day is swept on its own, over one row for each
    instant at which the number of blocked accounts can change.
    """
    accounts = timeline.groupBy("base_model").agg(F.count_distinct("auth_id").alias("accounts"))
    upto = F.least("blocked_until", F.lead("ts").over(Window.partitionBy("auth_id", "base_model").orderBy("ts", "seq")))
    blocks = timeline.withColumn("until", F.when(F.col("blocked_until").isNotNull(), upto)).filter("until > ts")
    days = blocks.select("base_model", "ts", "until", F.explode(F.sequence(F.to_date("ts"), F.to_date("until"))).alias("day"))
    days = days.withColumns({"start": F.greatest("ts", F.col("day").cast("timestamp")), "end": F.least("until", F.date_add("day", 1).cast("timestamp"))})
    turns = F.array(*(F.struct(F.col(c).alias("at"), F.lit(step).alias("step")) for c, step in (("start", 1), ("end", -1))))
    changes = days.filter("end > start").select("base_model", "day", F.inline(turns)).groupBy("base_model", "day", "at").agg(F.sum("step").alias("step"))

    order = Window.partitionBy("base_model", "day").orderBy("at")
    levels = changes.select("base_model", "day", "at", F.sum("step").over(order).alias("blocked"), (F.unix_micros(F.lead("at").over(order)) - F.unix_micros("at")).alias("micros"))
    spent = levels.filter("blocked > 0").groupBy("base_model", "day", "blocked").agg(F.min("at").alias("since"), F.sum("micros").alias("micros"))
    everyone = F.coalesce(F.sum(F.when(F.col("blocked") == F.col("accounts"), F.col("micros"))), F.lit(0))
    found = spent.join(accounts, "base_model").groupBy("base_model", "day", "accounts").agg(F.max(F.struct("blocked", "since", "micros")).alias("most"), everyone.alias("all_micros"))
    return found.select(
        "base_model", "day", "accounts",
        F.col("most.blocked").alias("most_blocked"),
        F.col("most.since").alias("since"),
        (F.col("most.micros") / 1e6).alias("most_blocked_seconds"),
        (F.col("all_micros") / 1e6).alias("all_blocked_seconds"),
    )


def _valid_at(states: DataFrame, at: Column) -> Column:
    return (states["valid_from"] <= at) & (states["valid_to"].isNull() | (at < states["valid_to"]))


def availability_at(results: DataFrame, states: DataFrame) -> DataFrame:
    """Whether the account was blocked for the model at each outcome, why and until when.

    Outcomes meet the states that are valid at their time.  States are laid out
    by day, within the days that have outcomes, and the day is part of the join
    key, so a busy account spreads over as many tasks as it has days.
    """
    first, last = results.agg(F.min(F.to_date("ts")), F.max(F.to_date("ts"))).first()
    r = results.select("seq", "auth_id", "model", "ts", F.to_date("ts").alias("day")).alias("r")
    begins = F.greatest(F.to_date("valid_from"), F.lit(first).cast("date"))
    ends = F.least(F.coalesce(F.to_date("valid_to"), F.lit(last).cast("date")), F.lit(last).cast("date"))
    valid = states.filter((begins <= ends) & (F.col("valid_to").isNull() | (F.col("valid_from") < F.col("valid_to"))))
    s = valid.select(
        "auth_id", "model", "status", "unavailable", "next_retry_after", "valid_from", "valid_to", F.explode(F.sequence(begins, ends)).alias("day")
    ).alias("s")
    cond = (
        (F.col("r.auth_id") == F.col("s.auth_id"))
        & (F.col("r.model") == F.col("s.model"))
        & (F.col("r.day") == F.col("s.day"))
        & (F.col("s.valid_from") <= F.col("r.ts"))
        & (F.col("s.valid_to").isNull() | (F.col("r.ts") < F.col("s.valid_to")))
    )
    j = r.join(s, cond, "left")
    disabled = F.col("s.status") == "disabled"
    unavailable = F.coalesce(F.col("s.unavailable"), F.lit(False))
    cooling = unavailable & (F.col("s.next_retry_after") > F.col("r.ts"))
    indefinite = unavailable & F.col("s.next_retry_after").isNull()
    agg = j.groupBy(F.col("r.auth_id"), F.col("r.model"), F.col("r.day"), F.col("r.seq")).agg(
        F.coalesce(F.bool_or(disabled), F.lit(False)).alias("_dis"),
        F.coalesce(F.bool_or(cooling), F.lit(False)).alias("_cool"),
        F.coalesce(F.bool_or(indefinite), F.lit(False)).alias("_indef"),
        F.max(F.when(cooling, F.col("s.next_retry_after"))).alias("_until"),
    )
    return agg.select(
        "seq",
        (F.col("_dis") | F.col("_cool") | F.col("_indef")).alias("blocked"),
        F.when(F.col("_dis"), F.lit("disabled"))
        .when(F.col("_cool"), F.lit("cooldown"))
        .when(F.col("_indef"), F.lit("indefinite"))
        .alias("reason"),
        F.when(~F.col("_dis") & F.col("_cool"), F.col("_until")).alias("until"),
    )


def merge_model_states(states: DataFrame) -> DataFrame:
    """Collapse suffix variants of each current model state into one per base model."""
    cur = states.filter(F.col("valid_to").isNull()).withColumn("base_model", base_model(F.col("model")))
    return cur.groupBy("auth_id", "base_model").agg(
        F.when(F.bool_or(F.col("status") == "disabled"), F.lit("disabled"))
        .when(F.bool_or(F.col("status") == "error"), F.lit("error"))
        .otherwise(F.lit("active"))
        .alias("status"),
        F.max_by("status_message", F.struct("updated_at", "model")).alias("status_message"),
        F.bool_or(F.coalesce(F.col("unavailable"), F.lit(False))).alias("unavailable"),
        F.max("next_retry_after").alias("next_retry_after"),
        F.bool_or(F.coalesce(F.col("quota.exceeded"), F.lit(False))).alias("quota_exceeded"),
        F.max("quota.next_recover_at").alias("next_recover_at"),
        F.max("quota.backoff_level").alias("backoff_level"),
    )


def account_health(states: DataFrame, as_of) -> DataFrame:
    """Per account: unavailable only if every model state blocks; earliest retry,
    quota breach and recovery, highest backoff.  A flag without a deadline
    counts as available here."""
    at = ts_lit(as_of)
    cur = states.filter(_valid_at(states, at))
    blocking = F.coalesce(F.col("unavailable"), F.lit(False)) & F.coalesce(F.col("next_retry_after") > at, F.lit(False))
    exceeded = F.coalesce(F.col("quota.exceeded"), F.lit(False))
    return cur.groupBy("auth_id").agg(
        F.bool_and(blocking).alias("unavailable"),
        F.min(F.when(blocking, F.col("next_retry_after"))).alias("earliest_retry"),
        F.bool_or(exceeded).alias("quota_exceeded"),
        F.min(F.when(exceeded, F.col("quota.next_recover_at"))).alias("earliest_recovery"),
        F.max("quota.backoff_level").alias("max_backoff"),
    )


def account_models(accounts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Pairs of each enabled account and every catalogue model of its provider family.

    The catalogue is a dimension; the planner broadcasts it when its measured
    size is under the broadcast threshold and shuffles otherwise.
    """
    acc = accounts.filter(~F.coalesce(F.col("disabled"), F.lit(False)))
    cat = catalog.select(F.col("id").alias("model"), F.col("type"), F.col("created"))
    return acc.join(cat, acc["provider"] == cat["type"], "inner").select(
        "auth_id", "provider", "model", "created"
    )


def model_capacity(accounts: DataFrame, catalog: DataFrame, states: DataFrame, as_of, quota_window=dt.timedelta(minutes=5)) -> DataFrame:
    """Usable accounts per model: registered less recent quota breaches less suspensions."""
    at = ts_lit(as_of)
    pairs = account_models(accounts, catalog).select("auth_id", "model").distinct()
    st = states.select(
        "auth_id",
        "model",
        (
            F.coalesce(F.col("quota.exceeded"), F.lit(False))
            & (F.col("updated_at") >= ts_lit(utc(as_of) - quota_window))
            & (F.col("updated_at") <= at)
        ).alias("q"),
        (
            _valid_at(states, at)
            & F.coalesce(F.col("unavailable"), F.lit(False))
            & F.coalesce(F.col("next_retry_after") > at, F.lit(False))
        ).alias("s"),
    )
    flags = st.groupBy("auth_id", "model").agg(F.bool_or("q").alias("q"), F.bool_or("s").alias("s"))
    per_pair = pairs.join(flags, ["auth_id", "model"], "left")
    agg = per_pair.groupBy("model").agg(
        F.count(F.lit(1)).alias("registered"),
        F.count_if(F.coalesce(F.col("q"), F.lit(False))).alias("quota"),
        F.count_if(F.coalesce(F.col("s"), F.lit(False))).alias("suspended"),
    )
    usable = F.greatest(F.col("registered") - F.col("quota") - F.col("suspended"), F.lit(0))
    return agg.select(
        "model",
        "registered",
        "quota",
        "suspended",
        usable.alias("usable"),
        ((usable > 0) | ((F.col("registered") > 0) & (F.col("quota") > 0) & (F.col("suspended") == 0))).alias("listed"),
    )


def rank_supply(accounts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rank each model's providers by account count and flag the newest supplied model."""
    per = account_models(accounts, catalog).groupBy("model", "provider").agg(
        F.count(F.lit(1)).alias("accounts"), F.max("created").alias("created")
    )
    rank = F.row_number().over(Window.partitionBy("model").orderBy(F.col("accounts").desc(), F.col("provider")))
    # The per-(model, provider) table is bounded by the catalogue, so one
    # unpartitioned window over it is cheap.
    newest = F.min(F.struct(-F.col("created"), F.col("model"))).over(Window.partitionBy())
    return per.select(
        "model",
        "provider",
        "accounts",
        rank.cast("int").alias("rank"),
        (newest["model"] == F.col("model")).alias("newest"),
    )


def _bucket_label(start: Column, end: Column) -> Column:
    return F.concat(F.date_format(start, "HH:mm"), F.lit("-"), F.date_format(end, "HH:mm"))


def recent_buckets(accounts: DataFrame, results: DataFrame, as_of, buckets: int = 20, width_s: int = 600) -> DataFrame:
    """Successes and failures per account in the last ``buckets`` epoch-aligned buckets."""
    end_epoch = (int(utc(as_of).timestamp()) // width_s) * width_s
    first = end_epoch - (buckets - 1) * width_s
    at = ts_lit(as_of)
    epoch = F.unix_seconds(F.col("ts"))
    counts = (
        results.filter((F.col("ts") >= F.lit(utc(dt.datetime.fromtimestamp(first, dt.timezone.utc)))) & (F.col("ts") <= at))
        .withColumn("idx", F.floor((epoch - F.lit(first)) / width_s).cast("int"))
        .filter(F.col("idx").between(0, buckets - 1))
        .groupBy("auth_id", "idx")
        .agg(F.count_if(F.col("success")).alias("successes"), F.count_if(~F.col("success")).alias("failures"))
    )
    grid = accounts.select("auth_id", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))).alias("idx"))
    start = F.timestamp_seconds(F.lit(first) + F.col("idx") * width_s)
    end = F.timestamp_seconds(F.lit(first) + (F.col("idx") + 1) * width_s)
    return grid.join(counts, ["auth_id", "idx"], "left").select(
        "auth_id",
        F.col("idx").cast("int").alias("idx"),
        _bucket_label(start, end).alias("label"),
        F.coalesce(F.col("successes"), F.lit(0)).cast("long").alias("successes"),
        F.coalesce(F.col("failures"), F.lit(0)).cast("long").alias("failures"),
    )


def upstream_key_usage(accounts: DataFrame, results: DataFrame) -> DataFrame:
    """Lifetime successes and failures per (name, base URL, key fingerprint) of API-key accounts.

    Outcomes are pre-aggregated per account before they meet the accounts.
    """
    keys = accounts.filter(F.col("auth_type") == "apikey").select(
        "auth_id",
        F.when(blank(F.col("compat_name")), F.col("provider")).otherwise(F.col("compat_name")).alias("name"),
        "base_url",
        "key_fingerprint",
    )
    per_account = results.groupBy("auth_id").agg(
        F.count_if(F.col("success")).alias("s"), F.count_if(~F.col("success")).alias("f")
    )
    return (
        keys.join(per_account, "auth_id", "left")
        .groupBy("name", "base_url", "key_fingerprint")
        .agg(
            F.sort_array(F.collect_list("auth_id")).alias("auth_ids"),
            F.coalesce(F.sum("s"), F.lit(0)).cast("long").alias("successes"),
            F.coalesce(F.sum("f"), F.lit(0)).cast("long").alias("failures"),
        )
    )


def provider_reliability(results: DataFrame) -> DataFrame:
    """Daily outcomes per provider with failure classes and the share of successes."""
    cls = failure_class(F.col("success"), F.col("error.message"), F.col("error.http_status"))
    named = ("request_fault", "connection", "unsupported_model", "challenge", "invalid_grant")
    agg = (
        results.withColumn("cls", cls)
        .groupBy(F.to_date("ts").alias("day"), "provider")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(F.col("cls") == "success").alias("successes"),
            *[F.count_if(F.col("cls") == c).alias(c) for c in named],
            F.count_if(F.col("cls") == "status_429").alias("rate_limited"),
            F.count_if(~F.col("cls").isin("success", "status_429", *named)).alias("other_failures"),
        )
    )
    from switchyard.functions.timefmt import round_half_up

    return agg.withColumn("success_pct", round_half_up(F.col("successes") * 100, F.col("attempts")))


# Write ids that one block of state writes spans.
WRITES_PER_BLOCK = 10_000
# The stored time, in microseconds, where nothing is stored.
_NOTHING = -(2**63)


def _add_write(pieces: list[tuple[int, int, int]], row) -> tuple[list[tuple[int, int, int]], list]:
    """Put a write after those that ``pieces`` stand for.

    Pieces are a step function of the time stored before: up to ``upto`` (and
    beyond the piece before), ``write`` ends up stored with its ``time``;
    later times stay as they are.
    """
    done = [(upto, row.write_id, row.time) if time <= row.reach else (upto, write, time) for upto, write, time in pieces]
    if not done or row.reach > done[-1][0]:
        done.append((row.reach, row.write_id, row.time))
    return [p for p, after in zip(done, [*done[1:], None]) if after is None or after[1] != p[1]], []


def _apply_block(stored: tuple[int, int | None, int | None], row) -> tuple[tuple[int, int | None, int | None], list]:
    """Look the stored time up in the next block's pieces; the first that reaches it decides."""
    time, _, block = stored
    return ((row.time, row.write_id, row.block) if block != row.block and time <= row.upto else stored), []


def merge_state_changes(writes: DataFrame) -> DataFrame:
    """Merge versioned state writes from many writers per (account, model).

    Writes apply in write_id order: an upsert unless the stored row is newer; a
    delete leaves a tombstone when nothing is stored or the stored row is no
    newer than the version the deleter saw.  Keys that end on a tombstone are
    hidden.  A write without a time counts as the oldest.

    What a write does depends on the stored time alone, so every block of
    writes is first reduced to a few steps over that time, in parallel also
    within one busy key; then the blocks' steps are applied in order.
    """
    micros = lambda c: F.coalesce(F.unix_micros(c), F.lit(_NOTHING))
    deletes = F.lower("op") == "delete"
    reach = F.when(deletes, micros("seen_updated_at")).otherwise(micros("updated_at"))
    steps = writes.select("auth_id", "model", "write_id", F.floor(F.col("write_id") / WRITES_PER_BLOCK).alias("block"), reach.alias("reach"), micros("updated_at").alias("time"))
    key, block = ["auth_id", "model"], "auth_id string, model string, block long, upto long, write_id long, time long"
    pieces = fold_sorted(steps, [*key, "block"], ["write_id"], list, _add_write, T.StructType.fromDDL(block), lambda k, found: [(*k, *p) for p in found])
    start = lambda: (_NOTHING, None, None)
    last = fold_sorted(pieces, key, ["block", "upto"], start, _apply_block, T.StructType.fromDDL("auth_id string, model string, write_id long"), lambda k, s: [(*k, s[1])])
    return writes.filter(~deletes).join(last, [*key, "write_id"]).select(*key, "write_id", "updated_at", "status", "unavailable", "next_retry_after", "backoff_level")


# Columns whose change marks a model state as modified; times are volatile.
COMPARED_STATE_COLUMNS = ("status", "status_message", "unavailable", "next_retry_after", "quota")


def state_snapshot(states: DataFrame, at) -> DataFrame:
    """One state per (auth_id, model) valid at ``at``; latest updated_at, valid_from, status wins."""
    t = ts_lit(at)
    w = Window.partitionBy("auth_id", "model").orderBy(
        F.col("updated_at").desc(), F.col("valid_from").desc(), F.col("status").desc()
    )
    return (
        states.filter(_valid_at(states, t))
        .withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .drop("_rn")
    )


def diff_snapshots(old: DataFrame, new: DataFrame, keys=("auth_id", "model"), compared=COMPARED_STATE_COLUMNS) -> DataFrame:
    """Change capture: 'add', 'delete' or 'modify' per key; unchanged keys absent."""
    o = old.select(*keys, *[F.col(c).alias(f"o_{c}") for c in compared], F.lit(True).alias("_o"))
    n = new.select(*keys, *[F.col(c).alias(f"n_{c}") for c in compared], F.lit(True).alias("_n"))
    j = o.join(n, list(keys), "full_outer")
    same = reduce(lambda a, b: a & b, [F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}")) for c in compared])
    change = (
        F.when(F.col("_o").isNull(), F.lit("add"))
        .when(F.col("_n").isNull(), F.lit("delete"))
        .when(~same, F.lit("modify"))
    )
    return j.select(*keys, change.alias("change")).filter(F.col("change").isNotNull())


# Reference SQL (DuckDB dialect) over the recorded tables, views named after them.
CLASSIFY_FAILURES_SQL = r"""
WITH r AS (SELECT seq, auth_id, model, success, error.http_status AS s,
                  lower(regexp_replace(coalesce(error.message, ''), '^\s+|\s+$', '', 'g')) AS m
           FROM attempt_results)
SELECT seq, auth_id, model, CASE
  WHEN coalesce(success, false) THEN 'success'
  WHEN s IS NULL AND (m IN ('context canceled', 'context deadline exceeded', 'eof', 'unexpected eof')
       OR contains(m, 'unexpected eof') OR contains(m, 'websocket: close 1000') OR contains(m, 'websocket: close 1001')
       OR contains(m, 'websocket: close 1006')) THEN 'connection'
  WHEN contains(m, 'challenge-platform') OR contains(m, 'cf-mitigated') OR contains(m, 'cloudflare challenge')
       OR (contains(m, 'cloudflare') AND contains(m, '<html')) THEN 'challenge'
  WHEN contains(m, 'invalid_grant') THEN 'invalid_grant'
  WHEN s IN (400, 422) AND (contains(m, 'model_not_supported') OR contains(m, 'requested model is not supported')
       OR contains(m, 'requested model is unsupported') OR contains(m, 'requested model is unavailable')
       OR contains(m, 'model is not supported') OR contains(m, 'model not supported') OR contains(m, 'unsupported model')
       OR contains(m, 'model unavailable') OR contains(m, 'not available for your plan')
       OR contains(m, 'not available for your account')) THEN 'unsupported_model'
  WHEN s IN (400, 409, 413, 422) THEN 'request_fault'
  WHEN s IS NOT NULL THEN 'status_' || CAST(s AS VARCHAR)
  ELSE 'unknown' END AS class
FROM r
"""

MERGE_MODEL_STATES_SQL = r"""
SELECT auth_id, regexp_replace(model, '\([^()]*\)$', '') AS base_model,
  CASE WHEN bool_or(status = 'disabled') THEN 'disabled' WHEN bool_or(status = 'error') THEN 'error' ELSE 'active' END AS status,
  arg_max(status_message, (updated_at, model)) AS status_message,
  bool_or(coalesce(unavailable, false)) AS unavailable,
  max(next_retry_after) AS next_retry_after,
  bool_or(coalesce(quota.exceeded, false)) AS quota_exceeded,
  max(quota.next_recover_at) AS next_recover_at,
  max(quota.backoff_level) AS backoff_level
FROM model_states WHERE valid_to IS NULL
GROUP BY 1, 2
"""

ACCOUNT_HEALTH_SQL = r"""
WITH s AS (
  SELECT *, coalesce(unavailable, false) AND coalesce(next_retry_after > TIMESTAMPTZ '2026-11-20 12:00:00+00', false) AS blocking,
         coalesce(quota.exceeded, false) AS exceeded
  FROM model_states
  WHERE valid_from <= TIMESTAMPTZ '2026-11-20 12:00:00+00'
    AND (valid_to IS NULL OR TIMESTAMPTZ '2026-11-20 12:00:00+00' < valid_to)
)
SELECT auth_id, bool_and(blocking) AS unavailable,
  min(CASE WHEN blocking THEN next_retry_after END) AS earliest_retry,
  bool_or(exceeded) AS quota_exceeded,
  min(CASE WHEN exceeded THEN quota.next_recover_at END) AS earliest_recovery,
  max(quota.backoff_level) AS max_backoff
FROM s GROUP BY auth_id
"""

PROVIDER_RELIABILITY_SQL = CLASSIFY_FAILURES_SQL.replace(
    "SELECT seq, auth_id, model, success, error.http_status AS s,", "SELECT seq, auth_id, model, provider, ts, success, error.http_status AS s,"
).replace("SELECT seq, auth_id, model, CASE", "SELECT provider, ts, CASE").replace("FROM r\n", "FROM r")
PROVIDER_RELIABILITY_SQL = (
    "WITH c AS (" + PROVIDER_RELIABILITY_SQL + r""")
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, provider, count(*)::BIGINT AS attempts,
  count(*) FILTER (WHERE class = 'success')::BIGINT AS successes,
  count(*) FILTER (WHERE class = 'request_fault')::BIGINT AS request_fault,
  count(*) FILTER (WHERE class = 'connection')::BIGINT AS connection,
  count(*) FILTER (WHERE class = 'unsupported_model')::BIGINT AS unsupported_model,
  count(*) FILTER (WHERE class = 'challenge')::BIGINT AS challenge,
  count(*) FILTER (WHERE class = 'invalid_grant')::BIGINT AS invalid_grant,
  count(*) FILTER (WHERE class = 'status_429')::BIGINT AS rate_limited,
  count(*) FILTER (WHERE class NOT IN ('success', 'status_429', 'request_fault', 'connection', 'unsupported_model', 'challenge', 'invalid_grant'))::BIGINT AS other_failures,
  round(100.0 * count(*) FILTER (WHERE class = 'success')::DECIMAL(38, 6) / count(*), 2)::DOUBLE AS success_pct
FROM c GROUP BY 1, 2
"""
)
