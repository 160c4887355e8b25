"""Conversation datasets: typed message parts and per-format repairs.

A request row carries one JSON body in one of seven wire formats.  Each job
parses the body once (variant), works inside the row with array functions,
and only shuffles when requests of one conversation or session must meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from switchyard.functions.payloads import (
    arr,
    gemini_body,
    is_array,
    is_string,
    json_text,
    request_messages,
    vget,
)
from switchyard.functions.text import base_model, bytes_text, model_suffix, whole_json


def parsed(requests: DataFrame) -> DataFrame:
    """Requests whose payload parses as JSON, with the body as variant ``v``."""
    return requests.withColumn("v", F.try_parse_json(F.col("payload"))).filter(F.col("v").isNotNull())


def with_messages(requests: DataFrame) -> DataFrame:
    return parsed(requests).withColumn("messages", request_messages("v", "format"))


def exploded_messages(requests: DataFrame, *keep: str) -> DataFrame:
    """One row per message (msg_idx, m) of each parseable request.

    The generator consumes the parser expression directly, so the optimizer
    has no alias to copy into several places.
    """
    rows = requests.select("request_id", "format", *keep, F.try_parse_json(F.col("payload")).alias("v"))
    return rows.select("request_id", "format", *keep, F.posexplode(request_messages("v", "format")).alias("msg_idx", "m"))


def conversation_parts(requests: DataFrame) -> DataFrame:
    """One row per message part of every parseable request, in message order."""
    msgs = exploded_messages(requests)
    parts = msgs.select("request_id", "format", "msg_idx", F.col("m.role").alias("role"), F.posexplode("m.parts").alias("part_idx", "p"))
    return parts.select(
        "request_id",
        "format",
        F.col("msg_idx").cast("int"),
        F.col("part_idx").cast("int"),
        "role",
        F.col("p.kind").alias("kind"),
        F.col("p.text").alias("text"),
        F.col("p.call_id").alias("call_id"),
        F.col("p.tool_name").alias("tool_name"),
        F.col("p.arguments").alias("arguments"),
    )


def _message_text(m: Column) -> Column:
    return F.array_join(F.transform(F.filter(m["parts"], lambda p: p["kind"] == "text"), lambda p: F.coalesce(p["text"], F.lit(""))), "\n")


def with_root_id(df: DataFrame, messages: str = "messages", fmt: str = "format", scope: str = "caller_scope", v: str = "v") -> DataFrame:
    """Adds ``root_id``: SHA-256 over format, caller scope, leading instructions
    (first 50 characters each), the first user turn's text and any Gemini
    cache name; null without a user turn.

    Message texts and the first user position are computed once each, so the
    cost stays linear in the number of messages.
    """
    texts = F.transform(F.col(messages), lambda m: F.struct(m["role"].alias("role"), _message_text(m).alias("t")))
    staged = df.withColumn("_texts", texts)
    staged = staged.withColumn("_first_user", F.array_position(F.transform(F.col("_texts"), lambda m: m["role"]), "user").cast("int"))
    fu = F.col("_first_user")
    leading = F.transform(
        F.filter(F.slice(F.col("_texts"), 1, F.greatest(fu - 1, F.lit(0))), lambda m: m["role"] == "system"),
        lambda m: F.substring(m["t"], 1, 50),
    )
    cache = F.coalesce(vget(F.col(v), "$.cachedContent"), vget(F.col(v), "$.request.cachedContent"))
    user_text = F.try_element_at(F.col("_texts"), F.greatest(fu, F.lit(1)))["t"]
    key = F.to_json(F.struct(F.col(fmt).alias("f"), F.col(scope).alias("s"), leading.alias("i"), user_text.alias("u"), cache.alias("c")))
    return staged.withColumn("root_id", F.when(fu > 0, F.sha2(key, 256))).drop("_texts", "_first_user")


def conversation_roots(requests: DataFrame) -> DataFrame:
    """The same root id for every request of one growing conversation."""
    return with_root_id(with_messages(requests)).select("request_id", "root_id")


# Session id sources in order of precedence: ('header', name) or ('body', JSON path).
SESSION_SOURCES = (
    ("header", "X-Claude-Code-Session-Id"),
    ("user_session", "metadata.user_id"),
    ("header", "Session-Id"),
    ("header", "Session_id"),
    ("header", "X-Session-ID"),
    ("header", "X-Session-Affinity"),
    ("header", "X-Client-Request-Id"),
    ("body", "session_id"),
    ("body", "sessionId"),
    ("body", "prompt_cache_key"),
    ("body", "conversation"),
    ("body", "metadata.user_id"),
    ("body", "conversation_id"),
)
MAX_SESSION_ID_BYTES = 256


def _header(headers: Column, name: str) -> Column:
    entry = F.try_element_at(F.filter(F.map_entries(headers), lambda e: F.lower(e["key"]) == name.lower()), F.lit(1))
    return F.try_element_at(entry["value"], F.lit(1))


def valid_session_id(c: Column) -> Column:
    return (
        c.isNotNull()
        & (F.trim(c) != "")
        & ~c.rlike(r"[\x{0000}-\x{001F}\x{007F}]")
        & (F.octet_length(c) <= MAX_SESSION_ID_BYTES)
    )


def session_candidates(headers: Column, v: Column) -> Column:
    """array<struct<source, value>> of the session id candidates in precedence order."""
    cands = []
    for kind, name in SESSION_SOURCES:
        if kind == "header":
            val = _header(headers, name)
        elif kind == "user_session":
            uid = vget(v, "$.metadata.user_id")
            val = F.when(uid.contains("_session_"), F.regexp_extract(uid, r"_session_(.*)$", 1))
        elif name == "conversation":
            val = F.when(is_string(vget(v, "$.conversation", "variant")), vget(v, "$.conversation")).otherwise(vget(v, "$.conversation.id"))
        else:
            val = vget(v, f"$.{name}")
        cands.append(F.struct(F.lit(name).alias("source"), val.alias("value")))
    return F.array(*cands)


def _fallback_hash(messages: Column) -> Column:
    def first_text(role: str) -> Column:
        m = F.try_element_at(F.filter(messages, lambda x: x["role"] == role), F.lit(1))
        return F.coalesce(F.substring(F.encode(_message_text(m), "UTF-8"), 1, 100), F.lit(b""))

    # Bytes, not text: the hundredth byte may stand inside a character.
    return F.sha2(F.concat(first_text("system"), F.lit(b"\0"), first_text("user"), F.lit(b"\0"), first_text("assistant")), 256)


def row_key(rows: DataFrame) -> Column:
    """A hash that tells rows apart which differ in any column."""
    plain = [F.array_sort(F.map_entries(c)) if kind.startswith("map") else F.col(c) for c, kind in rows.dtypes]
    return F.xxhash64(*plain, *(F.col(c).isNull() for c in rows.columns))


def assign_session_columns(requests: DataFrame) -> DataFrame:
    """Adds ``source``, ``session_id``, ``root_id``, ``candidates`` and ``row_key`` to parseable requests;
    unparseable bodies still get header candidates."""
    v = F.try_parse_json(F.col("payload"))
    staged = requests.withColumn("row_key", row_key(requests)).withColumn("v", v).withColumn("messages", request_messages("v", "format"))
    staged = with_root_id(staged).withColumn("candidates", session_candidates(F.col("headers"), F.col("v")))
    valid = F.filter(F.col("candidates"), lambda c: valid_session_id(c["value"]))
    first = F.try_element_at(valid, F.lit(1))
    return staged.select(
        "*",
        F.coalesce(first["source"], F.when(F.col("root_id").isNotNull(), F.lit("root")), F.lit("fallback")).alias("source"),
        F.coalesce(first["value"], F.col("root_id"), _fallback_hash(F.col("messages"))).alias("session_id"),
    )


def assign_sessions(requests: DataFrame) -> DataFrame:
    return assign_session_columns(requests).select("request_id", "source", "session_id")


def sessionize(assigned: DataFrame, gap_seconds: int = 3600, bucket: str = "day", keep: tuple[str, ...] = ()) -> DataFrame:
    """Sessions per (provider, session_id, model): a gap of at least ``gap_seconds``
    starts a new one.  Exact repeats of a request row count once; rows that
    differ in any column (by their ``row_key``, where there is one) are all
    kept.  Columns named in ``keep`` are carried along.

    Rows are sessionized per (key, time bucket) in parallel; a small table of
    bucket edges per key then says whether a bucket's first row continues the
    previous bucket's last session, and carries session numbers and start
    times across buckets.  A busy session id is thus spread over many tasks.
    """
    key = ["provider", "session_id", "model"]
    gap = gap_seconds * 1_000_000
    from switchyard.session import materialize

    # The narrow request rows feed both the per-bucket pass and the edge table.
    same = [c for c in ("request_id", "provider", "session_id", "model", "ts", "row_key") if c in assigned.columns]
    rows = materialize(assigned.select(*same, *keep).dropDuplicates(same), "session-rows")
    rows = rows.withColumn("_b", F.date_trunc(bucket, "ts"))
    local = Window.partitionBy(*key, "_b").orderBy("ts", "request_id")
    upto = local.rowsBetween(Window.unboundedPreceding, 0)
    prev = F.lag("ts").over(local)
    rows = rows.withColumn("_new", prev.isNull() | (F.unix_micros("ts") - F.unix_micros(prev) >= gap)).withColumn(
        "_head", prev.isNull()
    )
    edges = rows.groupBy(*key, "_b").agg(
        F.min("ts").alias("_first"),
        F.max("ts").alias("_last"),
        F.count_if("_new").alias("_starts"),
        F.max(F.when(F.col("_new") & ~F.col("_head"), F.col("ts"))).alias("_inner_start"),
    )
    across = Window.partitionBy(*key).orderBy("_b")
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    prev_last = F.lag("_last").over(across)
    edges = edges.withColumn(
        "_cont", F.coalesce(F.unix_micros("_first") - F.unix_micros(prev_last) < gap, F.lit(False))
    ).withColumn("_global_starts", F.col("_starts") - F.col("_cont").cast("long")).withColumn(
        "_last_start", F.coalesce(F.col("_inner_start"), F.when(~F.col("_cont"), F.col("_first")))
    )
    edges = edges.select(
        *key,
        "_b",
        "_cont",
        F.coalesce(F.sum("_global_starts").over(before), F.lit(0)).alias("_sessions_before"),
        F.last("_last_start", ignorenulls=True).over(before).alias("_carried_start"),
    )
    j = rows.join(edges, key + ["_b"])
    global_new = F.col("_new") & ~(F.col("_head") & F.col("_cont"))
    j = j.withColumn("_g", global_new)
    count_new = F.sum(F.col("_g").cast("long")).over(upto)
    own_start = F.last(F.when(F.col("_g"), F.col("ts")), ignorenulls=True).over(upto)
    return j.select(
        "request_id",
        "provider",
        "session_id",
        "model",
        "ts",
        F.coalesce(own_start, F.col("_carried_start")).alias("session_start"),
        (F.col("_sessions_before") + count_new - 1).cast("int").alias("session_index"),
        *keep,
    )


def session_usage(sessions: DataFrame, usage: DataFrame) -> DataFrame:
    """Tokens, requests and duration per session, with the usage its requests produced.

    Usage is pre-aggregated per request before it meets the sessions.
    """
    from switchyard.functions.usage import usage_failed

    per_request = usage.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("u_attempts"),
        F.count_if(usage_failed()).alias("u_failures"),
        F.coalesce(F.sum("tokens.total_tokens"), F.lit(0)).alias("u_tokens"),
    )
    key = ["provider", "session_id", "model", "session_index"]
    per_session = sessions.groupBy(*key).agg(
        F.count(F.lit(1)).alias("requests"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    pairs = sessions.select(*key, "request_id").distinct().join(per_request, "request_id")
    usage_by_session = pairs.groupBy(*key).agg(
        F.sum("u_attempts").alias("attempts"), F.sum("u_failures").alias("failures"), F.sum("u_tokens").alias("tokens")
    )
    return per_session.join(usage_by_session, key, "left").select(
        *key,
        "requests",
        "first_ts",
        "last_ts",
        F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
        F.coalesce("failures", F.lit(0)).cast("long").alias("failures"),
        F.coalesce("tokens", F.lit(0)).cast("long").alias("tokens"),
    )


def link_sessions(assigned: DataFrame) -> DataFrame:
    """Connected components of session identifiers seen together, per (provider, model).

    Each request links its identifiers to its smallest one (a star, never all
    pairs); a component is named after its smallest identifier and may hold
    any number of identifiers.
    """
    from switchyard.operators.components import connected_components

    valid = F.filter(F.col("candidates"), lambda c: valid_session_id(c["value"]))
    ids = F.array_distinct(
        F.concat(
            F.transform(valid, lambda c: c["value"]),
            F.when(F.col("root_id").isNotNull(), F.array(F.col("root_id"))).otherwise(F.array().cast("array<string>")),
        )
    )
    rows = assigned.select("provider", "model", ids.alias("ids")).filter(F.size("ids") > 0)
    node = lambda identifier: F.struct("provider", "model", F.col(identifier).alias("identifier"))
    star = rows.select("provider", "model", F.array_min("ids").alias("hub"), F.explode("ids").alias("member"))
    star = star.select(node("hub").alias("src"), node("member").alias("dst")).distinct()
    linked = connected_components(star)
    return (
        star.select(F.col("dst").alias("node"))
        .distinct()
        .join(linked, "node", "left")
        .select("node.*", F.coalesce("component", "node")["identifier"].alias("component"))
    )


def _blocks_kinds(content: Column) -> Column:
    return F.when(is_string(content), F.array(F.lit("text"))).when(
        is_array(content), F.transform(arr(content), lambda b: F.coalesce(vget(b, "$.type"), F.lit("")))
    ).otherwise(F.array().cast("array<string>"))


def merge_turns(requests: DataFrame) -> DataFrame:
    """Claude requests: consecutive same-role messages merged; assistant tool calls last."""
    rows = parsed(requests.filter(F.col("format") == "claude"))
    msgs = F.transform(
        arr(F.col("v"), "$.messages"),
        lambda m: F.struct(vget(m, "$.role").alias("role"), _blocks_kinds(vget(m, "$.content", "variant")).alias("kinds")),
    )
    usable = F.filter(msgs, lambda m: m["role"].isin("user", "assistant") & (F.size(m["kinds"]) > 0))
    empty = F.array().cast("array<struct<role:string,kinds:array<string>>>")

    def step(acc: Column, m: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        same = F.coalesce(last["role"] == m["role"], F.lit(False))
        merged = F.struct(m["role"].alias("role"), F.concat(last["kinds"], m["kinds"]).alias("kinds"))
        return F.when(same, F.concat(F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0))), F.array(merged))).otherwise(
            F.concat(acc, F.array(m))
        )

    runs = F.aggregate(usable, empty, step)
    ordered = F.transform(
        runs,
        lambda r: F.struct(
            r["role"].alias("role"),
            F.when(
                r["role"] == "assistant",
                F.concat(F.filter(r["kinds"], lambda k: k != "tool_use"), F.filter(r["kinds"], lambda k: k == "tool_use")),
            ).otherwise(r["kinds"]).alias("kinds"),
        ),
    )
    out = rows.select("request_id", F.posexplode(ordered).alias("msg_idx", "r"))
    return out.select("request_id", F.col("msg_idx").cast("int"), F.col("r.role").alias("role"), F.col("r.kinds").alias("kinds"))


def _gemini_contents(v: Column, fmt: Column) -> Column:
    return arr(gemini_body(v, fmt), "$.contents")


def repair_roles(requests: DataFrame) -> DataFrame:
    """Gemini roles: invalid ones become the opposite of the previous repaired role."""
    rows = parsed(requests.filter(F.col("format").isin("gemini", "antigravity")))
    roles = F.transform(_gemini_contents(F.col("v"), F.col("format")), lambda c: vget(c, "$.role"))
    repaired = F.aggregate(
        roles,
        F.array().cast("array<string>"),
        lambda acc, r: F.concat(
            acc,
            F.array(
                F.when(r.isin("user", "model"), r)
                .when(F.size(acc) == 0, F.lit("user"))
                .when(F.try_element_at(acc, F.lit(-1)) == "user", F.lit("model"))
                .otherwise(F.lit("user"))
            ),
        ),
    )
    out = rows.select("request_id", F.posexplode(F.arrays_zip(roles.alias("role"), repaired.alias("repaired_role"))).alias("msg_idx", "z"))
    return out.select("request_id", F.col("msg_idx").cast("int"), F.col("z.role").alias("role"), F.col("z.repaired_role").alias("repaired_role"))


REASONING_PLACEHOLDER = "[reasoning unavailable]"


def link_tool_messages(requests: DataFrame) -> DataFrame:
    """OpenAI histories: drop empty assistant turns, carry reasoning onto tool-call
    turns, fill missing tool call ids from the only pending call."""
    rows = parsed(requests.filter(F.col("format") == "openai"))

    def info(m: Column) -> Column:
        content = vget(m, "$.content", "variant")
        txt = F.when(is_string(content), vget(content, "$")).when(
            is_array(content),
            F.array_join(F.transform(F.filter(arr(content), lambda p: vget(p, "$.type") == "text"), lambda p: F.coalesce(vget(p, "$.text"), F.lit(""))), ""),
        )
        calls = F.transform(arr(m, "$.tool_calls"), lambda c: vget(c, "$.id"))
        return F.struct(
            vget(m, "$.role").alias("role"),
            F.nullif(txt, F.lit("")).alias("text"),
            calls.alias("calls"),
            F.nullif(vget(m, "$.reasoning_content"), F.lit("")).alias("reasoning"),
            vget(m, "$.tool_call_id").alias("tool_call_id"),
            vget(m, "$.call_id").alias("call_id"),
        )

    msgs = F.transform(arr(F.col("v"), "$.messages"), info)
    out_type = "array<struct<role:string,reasoning:string,tool_call_id:string>>"
    init = F.struct(
        F.lit(None).cast("string").alias("last_reasoning"),
        F.array().cast("array<string>").alias("pending"),
        F.array().cast(out_type).alias("out"),
    )

    def step(acc: Column, m: Column) -> Column:
        is_asst = m["role"] == "assistant"
        has_calls = F.size(m["calls"]) > 0
        dropped = is_asst & m["text"].isNull() & ~has_calls
        reasoning = F.when(
            is_asst & has_calls & m["reasoning"].isNull(),
            F.coalesce(acc["last_reasoning"], m["text"], F.lit(REASONING_PLACEHOLDER)),
        ).otherwise(m["reasoning"])
        pending_now = F.when(is_asst, F.array_union(acc["pending"], F.filter(m["calls"], lambda c: c.isNotNull()))).otherwise(acc["pending"])
        tool_id = F.when(
            m["role"] == "tool",
            F.coalesce(m["tool_call_id"], m["call_id"], F.when(F.size(acc["pending"]) == 1, F.try_element_at(acc["pending"], F.lit(1)))),
        ).otherwise(m["tool_call_id"])
        pending_after = F.when(
            (m["role"] == "tool") & tool_id.isNotNull(), F.array_remove(pending_now, tool_id)
        ).otherwise(pending_now)
        row = F.struct(m["role"].alias("role"), reasoning.alias("reasoning"), tool_id.alias("tool_call_id"))
        return F.struct(
            F.coalesce(m["reasoning"], acc["last_reasoning"]).alias("last_reasoning"),
            pending_after.alias("pending"),
            F.when(dropped, acc["out"]).otherwise(F.concat(acc["out"], F.array(row))).alias("out"),
        )

    folded = F.aggregate(msgs, init, step)["out"]
    out = rows.select("request_id", F.posexplode(folded).alias("msg_idx", "m"))
    return out.select("request_id", F.col("msg_idx").cast("int"), F.col("m.role").alias("role"), F.col("m.reasoning").alias("reasoning"), F.col("m.tool_call_id").alias("tool_call_id"))


def _response_items(requests: DataFrame) -> DataFrame:
    rows = parsed(requests.filter(F.col("format").isin("openai-response", "codex")))
    return rows.filter(is_array(vget(F.col("v"), "$.input", "variant")))


def _item_info(items: Column) -> Column:
    return F.transform(
        items,
        lambda it, i: F.struct(
            i.alias("i"),
            vget(it, "$.type").alias("type"),
            vget(it, "$.id").alias("id"),
            vget(it, "$.call_id").alias("call_id"),
            it.alias("item"),
        ),
    )


def dedupe_items(requests: DataFrame) -> DataFrame:
    """Responses input items: first call per call_id, then last item per id,
    preferring one whose call_id an output refers to; blank ids all kept."""
    rows = _response_items(requests)
    items = _item_info(arr(F.col("v"), "$.input"))
    step1 = F.filter(
        items,
        lambda x: ~x["type"].eqNullSafe("function_call")
        | x["call_id"].isNull()
        | ~F.exists(items, lambda y: y["type"].eqNullSafe("function_call") & y["call_id"].eqNullSafe(x["call_id"]) & (y["i"] < x["i"])),
    )
    staged = rows.select("request_id", step1.alias("s1"))
    s1 = F.col("s1")
    referred = F.transform(F.filter(s1, lambda x: x["type"] == "function_call_output"), lambda x: x["call_id"])

    def chosen(x: Column) -> Column:
        group = F.filter(s1, lambda y: y["id"] == x["id"])
        preferred = F.filter(group, lambda y: F.array_contains(referred, F.coalesce(y["call_id"], F.lit("\u0000"))))
        return F.coalesce(F.array_max(F.transform(preferred, lambda y: y["i"])), F.array_max(F.transform(group, lambda y: y["i"])))

    kept = F.filter(s1, lambda x: x["id"].isNull() | (F.trim(x["id"]) == "") | (chosen(x) == x["i"]))
    out = staged.select("request_id", F.posexplode(kept).alias("position", "x"))
    return out.select("request_id", F.col("position").cast("int"), F.col("x.type").alias("type"), F.col("x.id").alias("id"), F.col("x.call_id").alias("call_id"))


def merge_reasoning_items(requests: DataFrame) -> DataFrame:
    """Fold a summary-only reasoning item into the reasoning item just before it."""
    rows = _response_items(requests)
    items = F.transform(
        arr(F.col("v"), "$.input"),
        lambda it: F.struct(
            vget(it, "$.type").alias("type"),
            vget(it, "$.id").alias("id"),
            F.size(arr(it, "$.summary")).alias("summary_count"),
            (
                (vget(it, "$.type") == "reasoning")
                & (F.size(arr(it, "$.summary")) > 0)
                & F.coalesce(vget(it, "$.encrypted_content") == "", vget(it, "$.encrypted_content").isNull())
                & (vget(it, "$.content", "variant").isNull() | (F.size(arr(it, "$.content")) == 0) & is_array(vget(it, "$.content", "variant")))
            ).alias("summary_only"),
        ),
    )
    empty = F.array().cast("array<struct<type:string,id:string,summary_count:int,summary_only:boolean>>")

    def step(acc: Column, it: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        fold = it["summary_only"] & F.coalesce(last["type"] == "reasoning", F.lit(False))
        merged = F.struct(
            last["type"].alias("type"), last["id"].alias("id"), (last["summary_count"] + it["summary_count"]).alias("summary_count"), last["summary_only"].alias("summary_only")
        )
        return F.when(fold, F.concat(F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0))), F.array(merged))).otherwise(F.concat(acc, F.array(it)))

    folded = F.aggregate(items, empty, step)
    out = rows.select("request_id", F.posexplode(folded).alias("position", "x"))
    return out.select("request_id", F.col("position").cast("int"), F.col("x.type").alias("type"), F.col("x.id").alias("id"), F.col("x.summary_count").cast("int").alias("summary_count"))


EMPTY_PREFIX = "0" * 64


def prefix_fingerprints(requests: DataFrame) -> DataFrame:
    """Each input position gets a chained SHA-256 of all earlier items.

    Items are compared as JSON values (the variant form orders keys), and
    the chain makes the whole prefix one linear pass.
    """
    rows = _response_items(requests)
    items = F.transform(arr(F.col("v"), "$.input"), lambda it: F.to_json(it))
    chain = F.aggregate(
        items,
        F.array(F.lit(EMPTY_PREFIX)),
        lambda acc, j: F.concat(acc, F.array(F.sha2(F.concat(F.try_element_at(acc, F.lit(-1)), F.lit("\u0001"), j), 256))),
    )
    positions = F.slice(chain, 1, F.size(items))
    out = rows.select("request_id", F.posexplode(positions).alias("position", "fingerprint"))
    return out.select("request_id", F.col("position").cast("int"), "fingerprint")


def repair_tool_pairs(assigned: DataFrame) -> DataFrame:
    """Pair Responses calls and outputs by call_id within a request; restore a
    missing partner from the latest earlier request of the session, else drop
    the orphan (kept when the request continues a stored response).  Every row
    is repaired on its own, also one that repeats a request id."""
    rows = assigned.filter(F.col("format").isin("openai-response", "codex")).filter(
        F.col("v").isNotNull() & is_array(vget(F.col("v"), "$.input", "variant"))
    )
    # Rows are numbered before their items are laid out, so that all items of a row share its number.
    items = rows.withColumn("row", F.monotonically_increasing_id()).select(
        "row",
        "request_id",
        "session_id",
        "ts",
        vget(F.col("v"), "$.previous_response_id").isNotNull().alias("continues"),
        F.posexplode(arr(F.col("v"), "$.input")).alias("pos", "it"),
    ).select(
        "row", "request_id", "session_id", "ts", "continues", "pos",
        vget(F.col("it"), "$.type").alias("type"), vget(F.col("it"), "$.call_id").alias("call_id"),
    )
    from switchyard.session import materialize

    # Items feed both sides of the history join; compute them once.
    items = materialize(items, "response-items")
    tool_kinds = ("function_call", "function_call_output")
    is_tool = F.coalesce(F.col("type").isin(*tool_kinds), F.lit(False))
    items = items.filter(~is_tool | (F.col("call_id").isNotNull() & (F.trim(F.col("call_id")) != "")))
    per_req = Window.partitionBy("row", "call_id")
    has_call = F.max((F.col("type") == "function_call").cast("int")).over(per_req)
    has_out = F.max((F.col("type") == "function_call_output").cast("int")).over(per_req)
    items = items.withColumn(
        "missing",
        F.when((F.col("type") == "function_call") & (has_out == 0), F.lit("function_call_output"))
        .when((F.col("type") == "function_call_output") & (has_call == 0), F.lit("function_call")),
    )
    orphans = items.filter(F.col("missing").isNotNull()).alias("o")
    history = items.filter(is_tool).select(
        F.col("session_id").alias("h_session"), F.col("ts").alias("h_ts"), F.col("request_id").alias("h_req"),
        F.col("type").alias("h_type"), F.col("call_id").alias("h_call"),
    )
    cand = orphans.join(
        history,
        (F.col("o.session_id") == F.col("h_session"))
        & (F.col("o.call_id") == F.col("h_call"))
        & (F.col("o.missing") == F.col("h_type"))
        & ((F.col("h_ts") < F.col("o.ts")) | ((F.col("h_ts") == F.col("o.ts")) & (F.col("h_req") < F.col("o.request_id")))),
    )
    restorable = cand.groupBy(F.col("o.row").alias("row"), F.col("o.pos").alias("pos")).agg(F.max_by("h_type", F.struct("h_ts", "h_req")).alias("r_type"))
    marked = items.join(restorable, ["row", "pos"], "left")
    kept = marked.filter(F.col("missing").isNull() | F.col("r_type").isNotNull() | F.col("continues"))
    originals = kept.select("row", "request_id", "pos", F.lit(0).alias("sub"), "type", "call_id", F.lit("kept").alias("action"))
    restored = kept.filter(F.col("missing").isNotNull() & F.col("r_type").isNotNull()).select(
        "row",
        "request_id",
        "pos",
        F.when(F.col("r_type") == "function_call", F.lit(-1)).otherwise(F.lit(1)).alias("sub"),
        F.col("r_type").alias("type"),
        "call_id",
        F.lit("restored").alias("action"),
    )
    allrows = originals.unionByName(restored)
    w = Window.partitionBy("row").orderBy("pos", "sub")
    return allrows.select("request_id", (F.row_number().over(w) - 1).cast("int").alias("position"), "type", "call_id", "action")


def pair_tool_results(requests: DataFrame) -> DataFrame:
    """Gemini function responses named after the n-th call of the preceding call turn."""
    rows = parsed(requests.filter(F.col("format").isin("gemini", "antigravity")))
    contents = F.transform(
        _gemini_contents(F.col("v"), F.col("format")),
        lambda c, i: F.struct(
            i.alias("i"),
            F.transform(F.filter(arr(c, "$.parts"), lambda p: vget(p, "$.functionCall", "variant").isNotNull()), lambda p: vget(p, "$.functionCall.name")).alias("calls"),
            F.transform(
                arr(c, "$.parts"),
                lambda p, j: F.struct(j.alias("j"), vget(p, "$.functionResponse", "variant").isNotNull().alias("is_resp"), vget(p, "$.functionResponse.name").alias("name")),
            ).alias("parts"),
        ),
    )
    staged = rows.select("request_id", contents.alias("c"))
    c = F.col("c")
    per_msg = staged.select("request_id", "c", F.explode("c").alias("m")).filter(F.exists(F.col("m.parts"), lambda p: p["is_resp"]))
    prev_calls = F.try_element_at(
        F.reverse(F.filter(F.col("c"), lambda x: (x["i"] < F.col("m.i")) & (F.size(x["calls"]) > 0))), F.lit(1)
    )["calls"]
    resp = F.filter(F.col("m.parts"), lambda p: p["is_resp"])
    per_msg = per_msg.select("request_id", F.col("m.i").alias("msg_idx"), prev_calls.alias("calls"), F.posexplode(resp).alias("k", "p"))
    assigned = F.coalesce(F.try_element_at(F.col("calls"), F.col("k") + 1), F.col("p.name"))
    return per_msg.select(
        "request_id", F.col("msg_idx").cast("int"), F.col("p.j").cast("int").alias("part_idx"), F.col("p.name").alias("name"), assigned.alias("assigned_name")
    )


# Parameters given to a custom (free-form) tool when it is declared as a function.
CUSTOM_TOOL_PARAMETERS = '{"properties":{"input":{"type":"string"}},"required":["input"],"type":"object"}'


def tool_declarations(requests: DataFrame) -> DataFrame:
    """One row per declared tool: request_id, ts, position, name, description, parameters."""
    rows = parsed(requests)
    v, fmt = F.col("v"), F.col("format")

    def decl(name: Column, desc: Column, params: Column) -> Column:
        return F.struct(name.alias("name"), desc.alias("description"), params.alias("parameters"))

    def generic(t: Column) -> Column:
        ns = vget(t, "$.namespace")
        raw_name = F.coalesce(vget(t, "$.name"), vget(t, "$.function.name"))
        name = F.when(ns.isNotNull() & (ns != ""), F.concat(ns, F.lit("__"), raw_name)).otherwise(raw_name)
        params = F.when(vget(t, "$.type") == "custom", F.lit(CUSTOM_TOOL_PARAMETERS)).otherwise(
            json_text(F.coalesce(vget(t, "$.parameters", "variant"), vget(t, "$.function.parameters", "variant"), vget(t, "$.input_schema", "variant")))
        )
        return decl(name, F.coalesce(vget(t, "$.description"), vget(t, "$.function.description")), params)

    gem_body = gemini_body(v, fmt)
    gem = F.flatten(
        F.transform(
            arr(gem_body, "$.tools"),
            lambda t: F.transform(
                arr(t, "$.functionDeclarations"),
                lambda d: decl(vget(d, "$.name"), vget(d, "$.description"), json_text(F.coalesce(vget(d, "$.parameters", "variant"), vget(d, "$.parametersJsonSchema", "variant")))),
            ),
        )
    )
    decls = F.when(fmt.isin("gemini", "antigravity"), gem).otherwise(F.transform(arr(v, "$.tools"), generic))
    out = rows.select("request_id", "ts", F.posexplode(decls).alias("position", "d"))
    return out.filter(F.col("d.name").isNotNull()).select(
        "request_id", "ts", "position", F.col("d.name").alias("name"), F.col("d.description").alias("description"),
        F.to_json(F.try_parse_json(F.col("d.parameters"))).alias("parameters"),
    )


def tool_catalog(requests: DataFrame) -> DataFrame:
    """The first declaration of each tool name across all requests (by ts, request, position)."""
    d = tool_declarations(requests)
    first = d.groupBy("name").agg(
        F.min_by(F.struct("request_id", "description", "parameters"), F.struct("ts", "request_id", "position")).alias("f")
    )
    return first.select("name", F.col("f.request_id").alias("request_id"), F.col("f.description").alias("description"), F.col("f.parameters").alias("parameters"))


IMAGE_TOOL = "image_generation"
IMAGE_MARKER = "[image]"


def text_only(requests: DataFrame) -> DataFrame:
    """OpenAI requests prepared for text-only models: counts of flattened tool
    messages, image markers, tools left and whether tool_choice was removed."""
    rows = parsed(requests.filter(F.col("format") == "openai"))
    v = F.col("v")
    tool_msgs = F.filter(arr(v, "$.messages"), lambda m: vget(m, "$.role") == "tool")
    markers = F.aggregate(
        F.transform(
            tool_msgs,
            lambda m: F.when(
                is_array(vget(m, "$.content", "variant")),
                F.size(F.filter(arr(m, "$.content"), lambda p: vget(p, "$.type").isin("image_url", "image", "input_image"))),
            ).otherwise(F.lit(0)),
        ),
        F.lit(0),
        lambda a, b: a + b,
    )

    def tool_name(t: Column) -> Column:
        return F.coalesce(vget(t, "$.function.name"), vget(t, "$.name"), F.when(vget(t, "$.type") == IMAGE_TOOL, F.lit(IMAGE_TOOL)))

    tools_left = F.size(F.filter(arr(v, "$.tools"), lambda t: F.coalesce(tool_name(t) != IMAGE_TOOL, F.lit(True))))
    choice = vget(v, "$.tool_choice", "variant")
    choice_name = F.coalesce(vget(choice, "$.function.name"), vget(choice, "$.name"), vget(choice, "$.type"))
    removed = F.coalesce(choice_name == IMAGE_TOOL, F.lit(False)) & ~is_string(choice)
    return rows.select(
        "request_id",
        F.size(tool_msgs).cast("int").alias("tool_message_count"),
        markers.cast("int").alias("image_markers"),
        tools_left.cast("int").alias("tools_left"),
        removed.alias("tool_choice_removed"),
    )


# Reasoning levels and their token budgets.
LEVEL_BUDGETS = {"none": 0, "auto": -1, "minimal": 512, "low": 1024, "medium": 8192, "high": 24576, "xhigh": 32768, "max": 128000}


def budget_to_level(b: Column) -> Column:
    return (
        F.when(b.isNull(), None)
        .when(b == 0, F.lit("none"))
        .when(b == -1, F.lit("auto"))
        .when(b < -1, F.lit("invalid"))
        .when(b <= 512, F.lit("minimal"))
        .when(b <= 1024, F.lit("low"))
        .when(b <= 8192, F.lit("medium"))
        .when(b <= 24576, F.lit("high"))
        .otherwise(F.lit("xhigh"))
    )


def level_to_budget(level: Column) -> Column:
    m = F.create_map(*[x for k, b in LEVEL_BUDGETS.items() for x in (F.lit(k), F.lit(b))])
    return m[F.lower(level)]


def with_reasoning(rows: DataFrame) -> DataFrame:
    """Adds ``base_model``, ``r_source``, ``r_level``, ``r_budget`` and ``r_summary``.

    A '(suffix)' that is a level or an integer budget beats the body's setting.
    """
    v, fmt = F.col("v"), F.col("format")
    suffix = model_suffix(F.col("model"))
    gem = gemini_body(v, fmt)
    staged = rows.select(
        "*",
        base_model(F.col("model")).alias("base_model"),
        F.when(F.lower(suffix).isin(*LEVEL_BUDGETS), F.lower(suffix)).alias("_sl"),
        F.when(suffix.rlike(r"^-?\d+$"), suffix.try_cast("int")).alias("_sb"),
        F.lower(
            F.when(fmt == "openai", vget(v, "$.reasoning_effort")).when(fmt.isin("openai-response", "codex"), vget(v, "$.reasoning.effort"))
        ).alias("_bl"),
        F.when(fmt == "claude", vget(v, "$.thinking.budget_tokens", "int"))
        .when(
            fmt.isin("gemini", "antigravity"),
            F.coalesce(vget(gem, "$.generationConfig.thinkingConfig.thinkingBudget", "int"), vget(gem, "$.thinkingConfig.thinkingBudget", "int")),
        )
        .alias("_bb"),
        vget(v, "$.reasoning.summary").alias("r_summary"),
    )
    sl, sb, bl, bb = (F.col(c) for c in ("_sl", "_sb", "_bl", "_bb"))
    level = F.when(sl.isNotNull(), sl).when(sb.isNotNull(), budget_to_level(sb)).when(bl.isNotNull(), bl).when(bb.isNotNull(), budget_to_level(bb))
    budget = F.when(sl.isNotNull(), level_to_budget(sl)).when(sb.isNotNull(), sb).when(bl.isNotNull(), level_to_budget(bl)).when(bb.isNotNull(), bb)
    source = F.when(sl.isNotNull() | sb.isNotNull(), F.lit("suffix")).when(bl.isNotNull() | bb.isNotNull(), F.lit("body"))
    return staged.withColumns({"r_source": source, "r_level": level, "r_budget": budget.cast("int")}).drop("_sl", "_sb", "_bl", "_bb")


def label_reasoning(requests: DataFrame) -> DataFrame:
    """Base model, reasoning level and budget, and summary intent per request."""
    out = with_reasoning(parsed(requests))
    return out.select(
        "request_id",
        "base_model",
        F.col("r_source").alias("source"),
        F.col("r_level").alias("level"),
        F.col("r_budget").alias("budget"),
        F.col("r_summary").alias("summary"),
    )


MAX_NAME_BYTES = 64


def _gemini_legal(n: Column) -> Column:
    cleaned = F.regexp_replace(n, r"[^A-Za-z0-9_.:\-]", "_")
    prefixed = F.when(cleaned.rlike(r"^[A-Za-z_]"), cleaned).otherwise(F.concat(F.lit("_"), cleaned))
    return F.substring(prefixed, 1, MAX_NAME_BYTES)


def _gemini_bump(n: Column, orig: Column, k: Column) -> Column:
    return F.concat(F.substring(n, 1, MAX_NAME_BYTES - 13), F.lit("_"), F.substring(F.sha2(F.concat(orig, k.cast("string")), 256), 1, 12))


def _codex_legal(n: Column) -> Column:
    return _bytes_prefix(n, MAX_NAME_BYTES)


def _codex_bump(n: Column, orig: Column, k: Column) -> Column:
    tag = F.concat(F.lit("_"), k.cast("string"))
    return F.concat(_bytes_prefix(n, F.lit(MAX_NAME_BYTES) - F.length(tag)), tag)


def _name_step(legal, bump):
    """Fold step giving each name the first legal form not used earlier in the request."""

    def step(acc: Column, n: Column) -> Column:
        used = F.transform(acc, lambda x: x["new_name"])
        base = legal(n)
        candidates = F.transform(F.sequence(F.lit(1), F.size(acc) + 1), lambda k: bump(base, n, k))
        free = F.try_element_at(F.filter(candidates, lambda c: ~F.array_contains(used, c)), F.lit(1))
        chosen = F.when(~F.array_contains(used, base), base).otherwise(free)
        return F.concat(acc, F.array(F.struct(n.alias("name"), chosen.alias("new_name"))))

    return step


def _bytes_prefix(c: Column, n) -> Column:
    """The longest prefix of c within n UTF-8 bytes (no split characters)."""
    return F.regexp_replace(bytes_text(F.substring(F.encode(c, "UTF-8"), 1, n)), "�$", "")


def normalize_tool_names(requests: DataFrame, targets=("gemini", "codex")) -> DataFrame:
    """A reversible per-request map of declared tool names legal for each target."""
    decls = tool_declarations(requests)
    per_req = decls.groupBy("request_id").agg(F.sort_array(F.collect_list(F.struct("position", "name"))).alias("_n"))
    names = F.array_distinct(F.transform(F.col("_n"), lambda x: x["name"]))
    rules = {
        "gemini": (_gemini_legal, _gemini_bump),
        "codex": (_codex_legal, _codex_bump),
    }
    init = F.array().cast("array<struct<name:string,new_name:string>>")
    per_target = F.array(
        *[
            F.struct(F.lit(t).alias("target"), F.aggregate(names, init, _name_step(*rules[t])).alias("mapped"))
            for t in targets
        ]
    )
    out = per_req.select("request_id", F.explode(per_target).alias("t")).select(
        "request_id", F.col("t.target").alias("target"), F.explode("t.mapped").alias("m")
    )
    return out.select("request_id", "target", F.col("m.name").alias("name"), F.col("m.new_name").alias("new_name"))


MAX_ITEM_ID = 64


def normalize_item_ids(requests: DataFrame) -> DataFrame:
    """Tool call and result ids made legal for Claude (character set) and Codex
    (type prefix and length); equal ids always map to equal new ids."""
    parts = conversation_parts(requests).filter(F.col("call_id").isNotNull() & F.col("kind").isin("tool_call", "tool_result"))
    ids = parts.select("request_id", "call_id", "kind").groupBy("request_id", "call_id").agg(
        F.max((F.col("kind") == "tool_call").cast("int")).alias("_is_call")
    )
    claude = F.regexp_replace("call_id", r"[^A-Za-z0-9_\-]", "_")
    prefixed = F.when(F.col("call_id").rlike(r"^(fc_|msg_)"), F.col("call_id")).otherwise(F.concat(F.lit("fc_"), F.col("call_id")))
    codex = F.when(
        F.length(prefixed) > MAX_ITEM_ID, F.concat(F.substring(prefixed, 1, 47), F.lit("_"), F.substring(F.sha2(prefixed, 256), 1, 16))
    ).otherwise(prefixed)
    both = F.array(
        F.struct(F.lit("claude").alias("target"), claude.alias("new_id")),
        F.struct(F.lit("codex").alias("target"), codex.alias("new_id")),
    )
    out = ids.select("request_id", F.col("call_id").alias("id"), F.explode(both).alias("t"))
    return out.select("request_id", F.col("t.target").alias("target"), "id", F.col("t.new_id").alias("new_id"))


SALVAGE_PAIR = r"""([A-Za-z_][A-Za-z0-9_\-]*)\s*[:=]\s*("[^"]*"|'[^']*'|[^,;}\s][^,;}]*)"""


def repair_tool_arguments(parts: DataFrame) -> DataFrame:
    """Tool call arguments made valid JSON objects, recording the repair used."""
    calls = parts.filter(F.col("kind") == "tool_call")
    a = F.coalesce(F.col("arguments"), F.lit(""))
    parsed_args = whole_json(a)
    quoted = whole_json(F.regexp_replace(a, r"'([^'\\]*(?:\\.[^'\\]*)*)'", "\"$1\""))
    pairs = F.regexp_extract_all(a, F.lit(SALVAGE_PAIR), 0)
    salvage_map = F.map_from_entries(
        F.transform(
            pairs,
            lambda p: F.struct(
                F.regexp_extract(p, SALVAGE_PAIR, 1).alias("k"),
                F.regexp_replace(F.trim(F.regexp_extract(p, SALVAGE_PAIR, 2)), r"""^["'](.*)["']$""", "$1").alias("v"),
            ),
        )
    )
    staged = calls.select("request_id", "msg_idx", "part_idx", parsed_args.alias("p1"), quoted.alias("p2"), pairs.alias("pairs"), salvage_map.alias("sm"))

    def obj(c: Column) -> Column:
        return F.coalesce(F.schema_of_variant(c).startswith("OBJECT"), F.lit(False))

    repair = (
        F.when(obj(F.col("p1")), F.lit("valid"))
        .when(obj(F.col("p2")), F.lit("quotes"))
        .when(F.size("pairs") > 0, F.lit("salvage"))
        .otherwise(F.lit("empty"))
    )
    fixed = (
        F.when(obj(F.col("p1")), F.to_json(F.col("p1")))
        .when(obj(F.col("p2")), F.to_json(F.col("p2")))
        .when(F.size("pairs") > 0, F.to_json(F.col("sm")))
        .otherwise(F.lit("{}"))
    )
    return staged.select("request_id", "msg_idx", "part_idx", repair.alias("repair"), fixed.alias("fixed_arguments"))


# MIME types by file extension, for images referenced by URL.
IMAGE_EXTENSIONS = {"png": "image/png", "jpg": "image/jpeg", "jpeg": "image/jpeg", "gif": "image/gif", "webp": "image/webp"}


def media_table(requests: DataFrame) -> DataFrame:
    """One row per image part: MIME type and decoded size of inline base64 data."""
    msgs = exploded_messages(requests)
    parts = msgs.select("request_id", "msg_idx", F.posexplode("m.parts").alias("part_idx", "p")).filter(F.col("p.kind") == "image")
    data = F.col("p.data")
    payload = F.when(data.startswith("data:"), F.regexp_extract(data, r"^data:[^,]*;base64,(.*)$", 1)).when(
        ~data.rlike(r"^[a-z][a-z0-9+.\-]*://"), data
    )
    ext = F.lower(F.regexp_extract(data, r"\.([A-Za-z0-9]+)(?:[?#].*)?$", 1))
    ext_map = F.create_map(*[x for k, m in IMAGE_EXTENSIONS.items() for x in (F.lit(k), F.lit(m))])
    mime = F.coalesce(F.col("p.mime"), F.when(ext != "", ext_map[ext]))
    clean = F.regexp_replace(payload, r"\s", "")
    valid = clean.rlike(r"^[A-Za-z0-9+/]*={0,2}$") & (F.length(clean) % 4 == 0)
    pad = F.length(clean) - F.length(F.regexp_replace(clean, "=", ""))
    size = F.when(valid, (F.length(clean) / 4 * 3 - pad).cast("long"))
    return parts.select("request_id", F.col("msg_idx").cast("int"), F.col("part_idx").cast("int"), mime.alias("mime"), size.alias("bytes"))
