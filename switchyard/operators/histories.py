"""Shared history of requests: what each one continues, adds, and loses from the prompt cache.

Clients send a growing conversation again with every request.  Requests are
compared as ordered lists of message parts; a chained digest names every
prefix of a list, so equal beginnings are found by joins on one key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from switchyard.functions.payloads import is_object, request_messages
from switchyard.functions.text import blank, whole_json
from switchyard.operators.conversations import assign_session_columns, sessionize
from switchyard.operators.ordered import latest_before
from switchyard.session import materialize

ORDER = ["ts", "request_id", "nth"]


def message_parts(messages: Column) -> Column:
    """All parts of a request in one array, each with its message's position and role;
    a tool call also with the number of calls before it in its message."""

    def part(m: Column, i: Column, p: Column, j: Column) -> Column:
        calls = F.filter(F.slice(m["parts"], F.lit(1), j), lambda x: x["kind"] == "tool_call")
        return F.struct(i.alias("msg_idx"), m["role"].alias("role"), F.when(p["kind"] == "tool_call", F.size(calls)).alias("call_no"), p.alias("p"))

    return F.flatten(F.transform(messages, lambda m, i: F.transform(m["parts"], lambda p, j: part(m, i, p, j))))


def part_digests(parts: Column, images: bool) -> Column:
    """A digest of every part: equal for equal role, kind, text, call id, tool name and JSON value
    of the arguments, nulls being equal, and with ``images`` also for equal image data or address."""

    def digest(part: Column) -> Column:
        p = part["p"]
        arguments = F.coalesce(F.to_json(F.try_parse_json(p["arguments"])), F.concat(F.lit("text "), p["arguments"]))
        fields = [part["role"].alias("r"), *(p[c].alias(c) for c in ("kind", "text", "call_id", "tool_name")), arguments.alias("a")]
        if images:
            fields.append(F.when(p["kind"] == "image", p["data"]).alias("d"))
        return F.unhex(F.md5(F.to_json(F.struct(*fields))))

    return F.transform(parts, digest)


def cache_losses(requests: DataFrame, usage: DataFrame) -> DataFrame:
    """Every request that follows another in its session, and what may have cost it the prompt cache.

    Compares the leading parts of both requests (``history_changed`` when the
    new one does not begin with all of the old one), the accounts that served
    them and the time between them, beside the input and cached tokens that
    the request was charged.  A request's usage is its latest record.
    """
    assigned = assign_session_columns(requests)
    columns = ["request_id", "provider", "session_id", "model", "ts", "row_key", "payload"]
    # The parser's result is written before it is read more than once.
    rows = materialize(assigned.select(*columns, F.col("v").isNotNull().alias("parsed"), message_parts(F.col("messages")).alias("parts")), "request-parts")
    rows = rows.withColumn("digests", part_digests(F.col("parts"), images=False)).drop("parts")
    sessions = sessionize(rows, keep=("payload", "parsed", "digests")).filter("parsed").drop("parsed")

    # Of several records received last, the largest one counts.
    latest = F.struct("received_at", "attempt_id", "tokens.total_tokens", "tokens.cached_tokens", "auth_index", "tokens.input_tokens")
    used = usage.groupBy("request_id").agg(F.max(latest).alias("used"))
    key = F.sha2(F.to_json(F.struct("provider", "session_id", "model", "session_index"), {"ignoreNullFields": "false"}), 256)
    rows = materialize(sessions.join(used, "request_id", "left").select(key.alias("key"), "ts", "request_id", "payload", "digests", "used"), "session-requests")
    before = rows.select("key", "ts", "request_id", "payload", F.struct("request_id", "ts", "digests", "used").alias("value"))
    found = latest_before(rows, before, ["ts", "request_id", "payload"]).filter("value is not null")

    old, new = F.col("value.digests"), F.col("digests")
    equal = F.zip_with(old, F.slice(new, F.lit(1), F.size(old)), lambda a, b: a.eqNullSafe(b))
    first_change = F.array_position(equal, False)
    shared = F.when(first_change > 0, first_change - 1).otherwise(F.size(old)).cast("long")
    return found.select(
        "request_id",
        F.col("value.request_id").alias("previous_request_id"),
        "ts",
        F.size(old).cast("long").alias("previous_parts"),
        shared.alias("shared_parts"),
        (shared < F.size(old)).alias("history_changed"),
        ((F.unix_micros("ts") - F.unix_micros("value.ts")) / 1e6).alias("gap_seconds"),
        F.when(F.col("used").isNotNull() & F.col("value.used").isNotNull(), ~F.col("used.auth_index").eqNullSafe(F.col("value.used.auth_index"))).alias("account_changed"),
        F.col("used.input_tokens").alias("input_tokens"),
        F.col("used.cached_tokens").alias("cached_tokens"),
    )


def _listed(requests: DataFrame) -> DataFrame:
    """Different requests with parts: their place among all, parts, and the chained digest of every prefix."""
    parsed = requests.select("request_id", "ts", "format", "caller_scope", "payload", F.try_parse_json("payload").alias("v"))
    parts = parsed.select("request_id", "ts", "format", "caller_scope", "payload", message_parts(request_messages("v", "format")).alias("parts"))
    parts = parts.filter(F.size("parts") > 0)
    # Rows of equal time and id are numbered by payload; equal rows stand together and count once.
    at = Window.partitionBy("request_id", "ts").orderBy("payload", "format", "caller_scope")
    same = F.struct("payload", "format", "caller_scope")
    rows = parts.withColumn("nth", F.row_number().over(at)).withColumn("copy", F.coalesce(F.lag(same).over(at).eqNullSafe(same), F.lit(False)))
    rows = materialize(rows.filter("not copy").drop("copy", "payload"), "listed-requests")
    start = F.unhex(F.md5(F.to_json(F.struct("format", "caller_scope"))))
    chain = F.aggregate(
        part_digests(F.col("parts"), images=True),
        F.array(start),
        lambda done, part: F.concat(done, F.array(F.unhex(F.md5(F.concat(F.try_element_at(done, F.lit(-1)), part))))),
    )
    return rows.withColumn("prefixes", F.slice(chain, F.lit(2), F.size("parts"))).withColumn("key", F.try_element_at("prefixes", F.lit(-1)))


def request_tree(requests: DataFrame) -> DataFrame:
    """Every different request with the earlier one it continues, and only the parts it adds to that one.

    A request continues an earlier one of its format and caller whose whole
    list of parts begins or equals its own: the one with most parts, then the
    latest.  Returns request_id, ts, format, ``key`` (names the list of parts),
    ``place`` (among the requests with that list, from 0), ``parent_key`` and
    ``parent_place`` (null for a root), ``parts`` (their number) and ``added``
    (position and content of each new part).  ``full_histories`` turns the
    table back into whole lists.

    Only the first request with a list can continue a shorter one; the later
    ones continue each other, so a list that is sent a million times costs a
    million rows and no pairs.
    """
    rows = materialize(_listed(requests), "request-prefixes")
    # Places among equal lists: counted per hour, then over the hours.
    rows_at = rows.select("key", *ORDER, F.date_trunc("hour", "ts").alias("hour"))
    hours = rows_at.groupBy("key", "hour").agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("key").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    inner = F.row_number().over(Window.partitionBy("key", "hour").orderBy(*ORDER)) - 1
    placed = rows_at.withColumn("inner", inner).join(hours.select("key", "hour", before.alias("before")), ["key", "hour"])
    placed = materialize(placed.select("key", *ORDER, (F.col("before") + F.col("inner")).alias("place")), "request-places")

    firsts = placed.filter("place = 0").select("key", F.struct(*ORDER).alias("first"))
    opening = rows.join(placed.filter("place = 0"), ["key", *ORDER], "left_semi")
    shorter = opening.select(F.col("key").alias("of"), F.struct(*ORDER).alias("at"), F.posexplode(F.slice("prefixes", F.lit(1), F.size("prefixes") - 1)).alias("length", "key"))
    known = shorter.join(firsts, "key").filter("first < at").groupBy("of").agg(F.max(F.struct("length", "key", "at")).alias("longest"))
    probes = materialize(known.select("of", "longest.key", "longest.at.*", (F.col("longest.length") + 1).alias("shared")), "continued-lists")
    parents = latest_before(probes, placed.select("key", *ORDER, F.col("place").alias("value")), ORDER)
    parents = parents.select(F.col("of").alias("key"), F.col("key").alias("parent"), F.col("value").alias("parent_place"), "shared")

    linked = rows.join(placed, ["key", *ORDER]).join(parents, "key", "left")
    again = F.col("place") > 0
    shared = F.when(again, F.size("parts")).otherwise(F.coalesce("shared", F.lit(0)))
    added = F.slice(F.transform("parts", lambda p, i: F.struct(i.alias("position"), p["msg_idx"].alias("msg_idx"), p["role"].alias("role"), p["call_no"].alias("call_no"), p["p"].alias("p"))), shared + 1, F.size("parts"))
    return linked.select(
        "request_id", "ts", "format", "key", "place",
        F.when(again, F.col("key")).otherwise(F.col("parent")).alias("parent_key"),
        F.when(again, F.col("place") - 1).otherwise(F.col("parent_place")).alias("parent_place"),
        F.size("parts").cast("long").alias("parts"),
        added.alias("added"),
    )


def _lines(tree: DataFrame) -> DataFrame:
    """Per list of parts: ``line``, the lists it continues from itself up to a root's, and the depth of its first request.

    Every round doubles the length of the known lines, so their number is
    logarithmic in the longest conversation.
    """
    lines = tree.filter("place = 0").select(
        "key", F.array("key").alias("line"), F.coalesce(F.col("parent_place") + 1, F.lit(0)).alias("depth"), F.col("parent_key").alias("next")
    )
    lines = materialize(lines, "history-lines")
    while not lines.filter("next is not null").isEmpty():
        upper = lines.select(F.col("key").alias("next"), F.col("line").alias("_line"), F.col("depth").alias("_depth"), F.col("next").alias("_next"))
        longer = lines.join(upper, "next", "left").select(
            "key",
            F.concat("line", F.coalesce("_line", F.array().cast("array<binary>"))).alias("line"),
            (F.col("depth") + F.coalesce("_depth", F.lit(0))).alias("depth"),
            F.col("_next").alias("next"),
        )
        lines = materialize(longer, "history-lines")
    return lines


def full_histories(tree: DataFrame) -> DataFrame:
    """The whole list of parts behind every ``key`` of a request tree: position, msg_idx, role and part ``p``."""
    pieces = tree.filter("place = 0").select(F.col("key").alias("piece"), "added")
    lists = _lines(tree).select("key", F.explode("line").alias("piece"))
    return lists.join(pieces, "piece").select("key", F.inline("added"))


def describe_tree(tree: DataFrame) -> DataFrame:
    """Parent, root, depth and children of every request in a request tree."""
    lines = _lines(tree)
    name = lambda prefix: tree.select(F.col("key").alias(f"{prefix}_key"), F.col("place").alias(f"{prefix}_place"), F.col("request_id").alias(f"{prefix}_request_id"))
    children = tree.filter("parent_key is not null").groupBy(F.col("parent_key").alias("key"), F.col("parent_place").alias("place")).agg(F.count("*").alias("children"))
    roots = name("root").filter("root_place = 0").drop("root_place")
    described = tree.join(lines.select("key", "depth", F.try_element_at("line", F.lit(-1)).alias("root_key")), "key")
    described = described.join(name("parent"), ["parent_key", "parent_place"], "left").join(roots, "root_key").join(children, ["key", "place"], "left")
    return described.select(
        "request_id", "ts", "parent_request_id", "root_request_id",
        (F.col("depth") + F.col("place")).cast("long").alias("depth"),
        "parts",
        F.size("added").cast("long").alias("added_parts"),
        F.coalesce("children", F.lit(0)).cast("long").alias("children"),
    )


def tool_use(tree: DataFrame) -> DataFrame:
    """How the requests of a tree use each tool: calls, requests that call it, broken arguments,
    calls without an answer, and the characters of all answers.

    Only calls that a request adds to its parent count.  A call is answered by
    the next result with its id; a call without an id by the result at its
    place in the next message.  Both lie among the added parts.
    """

    def answer(call: Column) -> Column:
        results = F.filter("added", lambda r: r["p"]["kind"] == "tool_result")
        by_id = F.filter(results, lambda r: (r["p"]["call_id"] == call["p"]["call_id"]) & (r["position"] > call["position"]))
        by_place = F.filter(results, lambda r: r["msg_idx"] == call["msg_idx"] + 1)
        return F.when(call["p"]["call_id"].isNull(), F.get(by_place, call["call_no"])).otherwise(F.get(by_id, F.lit(0)))

    calls = F.transform(
        F.filter("added", lambda c: c["p"]["kind"] == "tool_call"),
        lambda c: F.struct(c["p"]["tool_name"].alias("tool_name"), c["p"]["arguments"].alias("arguments"), answer(c).alias("answer")),
    )
    rows = tree.select("format", "key", F.explode(calls).alias("call")).select("format", "key", "call.*")
    arguments = F.col("arguments")
    broken = arguments.isNotNull() & ~blank(arguments) & ~is_object(whole_json(arguments))
    per_request = rows.groupBy("format", "tool_name", "key").agg(
        F.count("*").alias("calls"),
        F.count_if(broken).alias("bad_arguments"),
        F.count_if(F.col("answer").isNull()).alias("unanswered"),
        F.sum(F.coalesce(F.length("answer.p.text"), F.lit(0))).alias("result_chars"),
    )
    total = lambda c: F.sum(c).cast("long").alias(c)
    return per_request.groupBy("format", "tool_name").agg(total("calls"), F.count("*").alias("requests"), *map(total, ("bad_arguments", "unanswered", "result_chars")))
