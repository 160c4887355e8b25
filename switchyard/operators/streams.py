"""Jobs over recorded server-sent event streams (``stream_chunks``).

Each chunk row is (request_id, attempt_id, seq, ts, format, event, data).
Chunks logged twice repeat (attempt_id, seq) and count once.  Rows are
hash-partitioned on attempt_id once; deduplication and every per-attempt
aggregate then reuse that partitioning, so a stream job shuffles only once.
The JSON payload is parsed once into a variant and read by path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from switchyard.functions.text import blank, bytes_text, trim_ws, whole_json
from switchyard.operators.usage import IMAGE_TOOL_MODEL


def by_attempt(chunks: DataFrame, formats: tuple[str, ...] | None = None) -> DataFrame:
    """Chunks of the given formats, one per (attempt_id, seq), partitioned by attempt,
    with the payload parsed as ``v`` (null when it is not JSON)."""
    rows = chunks if formats is None else chunks.filter(F.col("format").isin(*formats))
    return (
        rows.repartition("attempt_id")
        .dropDuplicates(["attempt_id", "seq"])
        .withColumn("v", F.try_parse_json(F.col("data")))
    )


def events_with(chunks: DataFrame, formats: tuple[str, ...] | None, **fields: Column) -> DataFrame:
    """Events in which any of ``fields`` (expressions over the parsed ``v``) is present.

    Only those fields, not the whole payloads, are shuffled by attempt; an event
    logged twice counts once.
    """
    rows = chunks if formats is None else chunks.filter(F.col("format").isin(*formats))
    rows = rows.withColumn("v", F.try_parse_json(F.col("data")))
    rows = rows.select("request_id", "attempt_id", "seq", "format", *(c.alias(n) for n, c in fields.items()))
    return rows.dropna("all", subset=list(fields)).repartition("attempt_id").dropDuplicates(["attempt_id", "seq"])


def _get(v: Column, path: str, typ: str = "string") -> Column:
    return F.try_variant_get(v, path, typ)


def _obj(x: Column) -> Column:
    """The variant when it holds a JSON object; null for absent, JSON null or other kinds."""
    return F.when(F.coalesce(F.schema_of_variant(x).startswith("OBJECT"), F.lit(False)), x)


def _last_present(value: Column, order: Column | None = None) -> Column:
    """Value of the row with the highest order (default seq) among rows where it is present."""
    order = F.col("seq") if order is None else order
    return F.max_by(value, F.when(value.isNotNull(), order))


def final_stream_usage(chunks: DataFrame) -> DataFrame:
    """One final usage per streamed response (never a sum of chunks).

    claude: the last present value of each counter across message_start and
    message_delta; openai: the last chunk with a usage object; openai-response:
    the last response.completed; gemini: the last chunk with both a finish
    reason and usage, else the first usage chunk after a finish.
    """
    return final_usage(chunks).drop("cache_creation_tokens")


def final_usage(chunks: DataFrame) -> DataFrame:
    """``final_stream_usage`` with the tokens written to the prompt cache as well."""
    v = F.col("v")
    typ = _get(v, "$.type")
    claude_usage = F.coalesce(
        F.when(typ == "message_start", _obj(_get(v, "$.message.usage", "variant"))),
        F.when(typ == "message_delta", _obj(_get(v, "$.usage", "variant"))),
    )
    openai_usage = _obj(_get(v, "$.usage", "variant"))
    completed = F.when(typ == "response.completed", _obj(_get(v, "$.response.usage", "variant")))
    gem_usage = _obj(_get(v, "$.usageMetadata", "variant"))
    gem_finish = _get(v, "$.candidates[0].finishReason")
    staged = events_with(
        chunks,
        None,
        cu=F.when(F.col("format") == "claude", claude_usage),
        ou=F.when(F.col("format") == "openai", openai_usage),
        ru=F.when(F.col("format") == "openai-response", completed),
        gu=F.when(F.col("format") == "gemini", gem_usage),
        gf=F.when((F.col("format") == "gemini") & gem_finish.isNotNull(), F.lit(True)),
    ).withColumn("gf", F.coalesce("gf", F.lit(False)))
    cu, ou, ru, gu, gf = (F.col(c) for c in ("cu", "ou", "ru", "gu", "gf"))
    first_finish = F.min(F.when(gf, F.col("seq")))
    agg = staged.groupBy("attempt_id").agg(
        F.first("format").alias("format"),
        _last_present(_get(cu, "$.input_tokens", "long")).alias("c_in"),
        _last_present(_get(cu, "$.output_tokens", "long")).alias("c_out"),
        _last_present(_get(cu, "$.cache_read_input_tokens", "long")).alias("c_cache"),
        _last_present(_get(cu, "$.cache_creation_input_tokens", "long")).alias("c_made"),
        F.max(F.when(cu.isNotNull(), F.lit(1))).alias("c_any"),
        _last_present(ou).alias("o_u"),
        _last_present(ru).alias("r_u"),
        _last_present(F.when(gf, gu)).alias("g_terminal"),
        first_finish.alias("g_first_finish"),
        F.sort_array(F.collect_list(F.when(gu.isNotNull() & ~gf, F.struct("seq", F.to_json(gu).alias("u"))))).alias("g_after"),
    )
    g_late = F.try_element_at(
        F.filter("g_after", lambda x: x["seq"] > F.col("g_first_finish")), F.lit(1)
    )
    g_u = F.coalesce(F.col("g_terminal"), F.try_parse_json(g_late["u"]))
    o, r = F.col("o_u"), F.col("r_u")

    def z(c: Column) -> Column:
        return F.coalesce(c, F.lit(0)).cast("long")

    fmt = F.col("format")
    has = (
        F.when(fmt == "claude", F.col("c_any").isNotNull())
        .when(fmt == "openai", o.isNotNull())
        .when(fmt == "openai-response", r.isNotNull())
        .when(fmt == "gemini", g_u.isNotNull())
        .otherwise(F.lit(False))
    )

    def pick(c_: Column, o_: Column, r_: Column, g_: Column) -> Column:
        return z(
            F.when(fmt == "claude", c_).when(fmt == "openai", o_).when(fmt == "openai-response", r_).when(fmt == "gemini", g_)
        )

    return agg.filter(has).select(
        "attempt_id",
        "format",
        pick(F.col("c_in"), _get(o, "$.prompt_tokens", "long"), _get(r, "$.input_tokens", "long"), _get(g_u, "$.promptTokenCount", "long")).alias("input_tokens"),
        pick(F.col("c_out"), _get(o, "$.completion_tokens", "long"), _get(r, "$.output_tokens", "long"), _get(g_u, "$.candidatesTokenCount", "long")).alias("output_tokens"),
        pick(F.lit(0), _get(o, "$.completion_tokens_details.reasoning_tokens", "long"), _get(r, "$.output_tokens_details.reasoning_tokens", "long"), _get(g_u, "$.thoughtsTokenCount", "long")).alias("reasoning_tokens"),
        pick(F.col("c_cache"), _get(o, "$.prompt_tokens_details.cached_tokens", "long"), _get(r, "$.input_tokens_details.cached_tokens", "long"), F.lit(0)).alias("cached_tokens"),
        pick(F.col("c_made"), F.lit(0), F.lit(0), F.lit(0)).alias("cache_creation_tokens"),
    )


def extract_openai_usage(chunks: DataFrame) -> DataFrame:
    """Per chunk usage of OpenAI and Responses payloads; prompt/completion names win."""
    u = F.coalesce(_obj(_get(F.col("v"), "$.usage", "variant")), _obj(_get(F.col("v"), "$.response.usage", "variant")))
    staged = events_with(chunks, ("openai", "openai-response"), u=u)
    u = F.col("u")
    return staged.select(
        "attempt_id",
        "seq",
        F.coalesce(_get(u, "$.prompt_tokens", "long"), _get(u, "$.input_tokens", "long")).alias("input_tokens"),
        F.coalesce(_get(u, "$.completion_tokens", "long"), _get(u, "$.output_tokens", "long")).alias("output_tokens"),
        F.coalesce(_get(u, "$.prompt_tokens_details.cached_tokens", "long"), _get(u, "$.input_tokens_details.cached_tokens", "long")).alias("cached_tokens"),
        F.coalesce(_get(u, "$.completion_tokens_details.reasoning_tokens", "long"), _get(u, "$.output_tokens_details.reasoning_tokens", "long")).alias("reasoning_tokens"),
        _get(u, "$.total_tokens", "long").alias("total_tokens"),
    )


def extract_claude_usage(chunks: DataFrame) -> DataFrame:
    """Per chunk Claude usage: total = input + output + cache read + cache creation."""
    u = F.coalesce(_obj(_get(F.col("v"), "$.message.usage", "variant")), _obj(_get(F.col("v"), "$.usage", "variant")))
    staged = events_with(chunks, ("claude",), u=u)
    u = F.col("u")

    def z(path: str) -> Column:
        return F.coalesce(_get(u, path, "long"), F.lit(0))

    i, o, cr, cc = z("$.input_tokens"), z("$.output_tokens"), z("$.cache_read_input_tokens"), z("$.cache_creation_input_tokens")
    return staged.select(
        "attempt_id",
        "seq",
        i.alias("input_tokens"),
        o.alias("output_tokens"),
        F.when(cr == 0, cc).otherwise(cr).alias("cached_tokens"),
        (i + o + cr + cc).alias("total_tokens"),
    )


def extract_gemini_usage(chunks: DataFrame) -> DataFrame:
    """Per chunk Gemini usage: input includes tool-use prompt, thoughts kept apart."""
    staged = events_with(chunks, ("gemini",), u=_obj(_get(F.col("v"), "$.usageMetadata", "variant")))
    u = F.col("u")

    def z(path: str) -> Column:
        return F.coalesce(_get(u, path, "long"), F.lit(0))

    i = z("$.promptTokenCount") + z("$.toolUsePromptTokenCount")
    o, r = z("$.candidatesTokenCount"), z("$.thoughtsTokenCount")
    t = _get(u, "$.totalTokenCount", "long")
    return staged.select(
        "attempt_id",
        "seq",
        i.alias("input_tokens"),
        o.alias("output_tokens"),
        r.alias("reasoning_tokens"),
        z("$.cachedContentTokenCount").alias("cached_tokens"),
        F.when(t > 0, t).otherwise(i + o + r).alias("total_tokens"),
    )


# Places an Interactions reply may carry usage, in the order they are tried.
INTERACTIONS_USAGE_PATHS = (
    "$.usage",
    "$.total_usage",
    "$.metadata.total_usage",
    "$.metadata.usage",
    "$.usageMetadata",
    "$.usage_metadata",
    "$.interaction.usage",
    "$.interaction.total_usage",
    "$.interaction.metadata.total_usage",
)
# Spellings of each counter, first present wins.
INTERACTIONS_COUNTERS = {
    "input_tokens": ("input_tokens", "prompt_tokens", "total_input_tokens"),
    "tool_use_tokens": ("tool_use_tokens", "total_tool_use_tokens", "toolUseTokens", "totalToolUseTokens"),
    "output_tokens": ("output_tokens", "completion_tokens", "total_output_tokens"),
    "reasoning_tokens": ("reasoning_tokens", "thoughtsTokenCount", "total_thought_tokens"),
    "cached_tokens": ("cached_tokens", "cachedContentTokenCount", "total_cached_tokens"),
    "total_tokens": ("total_tokens", "totalTokenCount"),
}
# The same counters where usage is given in Gemini's form.
GEMINI_COUNTERS = {
    "input_tokens": ("promptTokenCount",),
    "tool_use_tokens": ("toolUsePromptTokenCount",),
    "output_tokens": ("candidatesTokenCount",),
    "reasoning_tokens": ("thoughtsTokenCount",),
    "cached_tokens": ("cachedContentTokenCount",),
    "total_tokens": ("totalTokenCount",),
}


def extract_interactions_usage(chunks: DataFrame) -> DataFrame:
    """Usage of Interactions-style replies: the first usage location present and
    the first spelling present of each counter.

    Input includes the tokens of tool use; a total that is missing or 0 is the
    sum of input, output and reasoning.  Absent counters are 0.
    """
    u = F.coalesce(*[_obj(_get(F.col("v"), p, "variant")) for p in INTERACTIONS_USAGE_PATHS])
    staged = events_with(chunks, None, u=u)
    u = F.col("u")
    gemini = _get(u, "$.promptTokenCount", "variant").isNotNull() | _get(u, "$.candidatesTokenCount", "variant").isNotNull()

    def counter(name: str) -> Column:
        read = lambda spellings: F.coalesce(*[_get(u, f"$.{s}", "long") for s in spellings], F.lit(0))
        return F.when(gemini, read(GEMINI_COUNTERS[name])).otherwise(read(INTERACTIONS_COUNTERS[name]))

    found = staged.select("attempt_id", "seq", "format", *(counter(n).alias(n) for n in INTERACTIONS_COUNTERS))
    found = found.withColumn("input_tokens", F.col("input_tokens") + F.col("tool_use_tokens")).drop("tool_use_tokens")
    derived = F.col("input_tokens") + F.col("output_tokens") + F.col("reasoning_tokens")
    return found.withColumn("total_tokens", F.when(F.col("total_tokens") > 0, F.col("total_tokens")).otherwise(derived))


def _ordered_join(items: Column) -> Column:
    """Concatenate the ``x`` of (seq, x) structs in seq order."""
    return F.array_join(F.transform(F.sort_array(items), lambda e: e["x"]), "")


def assemble_claude_responses(chunks: DataFrame) -> DataFrame:
    """Rebuild each Claude stream: text, thinking, tool calls and finish reason.

    The result does not depend on how text was split into deltas.
    """
    ev = by_attempt(chunks, ("claude",))
    v = F.col("v")
    staged = ev.filter(v.isNotNull()).select(
        "attempt_id",
        "seq",
        _get(v, "$.type").alias("t"),
        _get(v, "$.index", "int").alias("idx"),
        _get(v, "$.delta.type").alias("dt"),
        _get(v, "$.delta.text").alias("text"),
        _get(v, "$.delta.thinking").alias("thinking"),
        _get(v, "$.delta.partial_json").alias("pj"),
        _get(v, "$.content_block.type").alias("cbt"),
        _get(v, "$.content_block.id").alias("cbid"),
        _get(v, "$.content_block.name").alias("cbname"),
        _get(v, "$.delta.stop_reason").alias("stop"),
    )
    t, dt = F.col("t"), F.col("dt")
    agg = staged.groupBy("attempt_id").agg(
        F.collect_list(F.when((t == "content_block_delta") & (dt == "text_delta"), F.struct("seq", F.col("text").alias("x")))).alias("_text"),
        F.collect_list(F.when((t == "content_block_delta") & (dt == "thinking_delta"), F.struct("seq", F.col("thinking").alias("x")))).alias("_think"),
        F.collect_list(
            F.when((t == "content_block_start") & (F.col("cbt") == "tool_use"), F.struct("idx", "seq", "cbid", "cbname"))
        ).alias("_tools"),
        F.collect_list(
            F.when((t == "content_block_delta") & (dt == "input_json_delta"), F.struct("idx", "seq", F.col("pj").alias("x")))
        ).alias("_args"),
        F.max(F.when(t == "message_delta", F.lit(1))).alias("_has_delta"),
        _last_present(F.when(t == "message_delta", F.coalesce(F.col("stop"), F.lit(""))), F.col("seq")).alias("_stop"),
    )
    tools = F.transform(
        F.sort_array(F.col("_tools")),
        lambda b: F.struct(
            b["idx"].alias("index"),
            b["cbid"].alias("id"),
            b["cbname"].alias("name"),
            F.coalesce(
                F.nullif(
                    F.array_join(
                        F.transform(
                            F.sort_array(F.transform(F.filter(F.col("_args"), lambda a: a["idx"] == b["idx"]), lambda a: F.struct(a["seq"].alias("seq"), a["x"].alias("x")))),
                            lambda a: a["x"],
                        ),
                        "",
                    ),
                    F.lit(""),
                ),
                F.lit("{}"),
            ).alias("arguments"),
        ),
    )
    return agg.select(
        "attempt_id",
        _ordered_join(F.col("_text")).alias("text"),
        F.when(F.size("_think") > 0, _ordered_join(F.col("_think"))).alias("thinking"),
        tools.alias("tool_calls"),
        F.when(F.size("_tools") > 0, F.lit("tool_calls"))
        .when(F.col("_has_delta").isNull(), F.lit(None))
        .when(F.col("_stop") == "max_tokens", F.lit("length"))
        .otherwise(F.lit("stop"))
        .alias("finish_reason"),
    )


def assemble_responses_api(chunks: DataFrame) -> DataFrame:
    """Output items of Responses streams: the completed event's own output when it
    has items, else the last output_item.done per index, then unindexed items."""
    ev = by_attempt(chunks, ("openai-response",))
    v = F.col("v")
    t = _get(v, "$.type")
    staged = ev.filter(v.isNotNull()).select(
        "attempt_id",
        "seq",
        t.alias("t"),
        F.when(t == "response.completed", _get(v, "$.response.output", "array<variant>")).alias("out"),
        F.when(t == "response.output_item.done", _get(v, "$.item", "variant")).alias("item"),
        _get(v, "$.output_index", "int").alias("oi"),
    )
    agg = staged.groupBy("attempt_id").agg(
        F.max(F.when(F.col("t") == "response.completed", F.lit(1))).alias("_done"),
        _last_present(F.when(F.col("t") == "response.completed", F.coalesce(F.to_json(F.col("out")), F.lit("null"))), F.col("seq")).alias("_out"),
        F.collect_list(F.when(F.col("item").isNotNull(), F.struct("oi", "seq", F.to_json("item").alias("j")))).alias("_items"),
    )
    own = F.try_variant_get(F.try_parse_json(F.col("_out")), "$", "array<variant>")
    indexed = F.filter(F.col("_items"), lambda i: i["oi"].isNotNull())
    last_per_index = F.filter(
        indexed,
        lambda i: ~F.exists(indexed, lambda o: (o["oi"] == i["oi"]) & (o["seq"] > i["seq"])),
    )
    rebuilt = F.concat(
        F.transform(F.sort_array(F.transform(last_per_index, lambda i: F.struct(i["oi"].alias("a"), i["seq"].alias("b"), i["j"].alias("j")))), lambda i: i["j"]),
        F.transform(F.sort_array(F.transform(F.filter(F.col("_items"), lambda i: i["oi"].isNull()), lambda i: F.struct(i["seq"].alias("b"), i["j"].alias("j")))), lambda i: i["j"]),
    )
    items_json = F.when(F.size(F.coalesce(own, F.array())) > 0, F.transform(own, lambda x: F.to_json(x))).otherwise(rebuilt)
    out = agg.filter(F.col("_done").isNotNull()).select("attempt_id", F.posexplode(items_json).alias("position", "j"))
    item = F.try_parse_json(F.col("j"))
    staged = out.select("attempt_id", "position", item.alias("item"))
    it = F.col("item")
    content = F.try_variant_get(it, "$.content", "array<variant>")
    texts = F.transform(
        F.filter(content, lambda c: F.try_variant_get(c, "$.type", "string") == "output_text"),
        lambda c: F.coalesce(F.try_variant_get(c, "$.text", "string"), F.lit("")),
    )
    typ = _get(it, "$.type")
    return staged.select(
        "attempt_id",
        F.col("position").cast("int").alias("position"),
        typ.alias("type"),
        _get(it, "$.id").alias("id"),
        F.when(typ == "message", F.array_join(texts, "")).alias("text"),
    )


def assemble_gemini_responses(chunks: DataFrame) -> DataFrame:
    """Merge streamed Gemini parts: consecutive text parts into one, consecutive
    thought parts into one; a function call ends a run and stands alone."""
    ev = by_attempt(chunks, ("gemini",))
    v = F.col("v")
    parts = _get(v, "$.candidates[0].content.parts", "array<variant>")
    staged = ev.filter(v.isNotNull()).select(
        "attempt_id", "seq", parts.alias("parts"), _get(v, "$.candidates[0].finishReason").alias("finish")
    )
    agg = staged.groupBy("attempt_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("parts").isNotNull(), F.struct("seq", F.col("parts").cast("string").alias("p"))))).alias("_chunks"),
        _last_present(F.col("finish")).alias("finish_reason"),
    )
    flat = F.flatten(F.transform(F.col("_chunks"), lambda c: F.try_variant_get(F.parse_json(c["p"]), "$", "array<variant>")))

    def kind(p: Column) -> Column:
        is_thought = F.coalesce(F.try_variant_get(p, "$.thought", "boolean"), F.lit(False))
        has_text = F.try_variant_get(p, "$.text", "string").isNotNull()
        return (
            F.when(F.try_variant_get(p, "$.functionCall", "variant").isNotNull(), F.lit("function_call"))
            .when(is_thought, F.lit("thought"))
            .when(has_text, F.lit("text"))
            .otherwise(F.lit("other"))
        )

    typed = F.transform(
        flat,
        lambda p: F.struct(
            kind(p).alias("kind"),
            F.coalesce(F.try_variant_get(p, "$.text", "string"), F.lit("")).alias("text"),
            F.try_variant_get(p, "$.functionCall.name", "string").alias("name"),
            F.try_variant_get(p, "$.thoughtSignature", "string").isNotNull().alias("signed"),
        ),
    )
    empty = F.array().cast("array<struct<kind:string,text:string,name:string,signed:boolean>>")

    def merge(acc: Column, p: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        joinable = p["kind"].isin("text", "thought") & (F.coalesce(last["kind"], F.lit("")) == p["kind"])
        merged = F.struct(
            p["kind"].alias("kind"),
            F.concat(last["text"], p["text"]).alias("text"),
            F.lit(None).cast("string").alias("name"),
            (last["signed"] | p["signed"]).alias("signed"),
        )
        return F.when(joinable, F.concat(F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0))), F.array(merged))).otherwise(
            F.concat(acc, F.array(p))
        )

    runs = F.aggregate(typed, empty, merge)
    kept = F.filter(
        runs,
        lambda r: (r["kind"] == "function_call") | (r["kind"].isin("text", "thought") & ((r["text"] != "") | r["signed"])),
    )
    out = agg.select("attempt_id", "finish_reason", F.posexplode(kept).alias("part_idx", "r"))
    return out.select(
        "attempt_id",
        F.col("part_idx").cast("int").alias("part_idx"),
        F.col("r.kind").alias("kind"),
        F.when(F.col("r.kind") != "function_call", F.col("r.text")).alias("text"),
        F.col("r.name").alias("name"),
        "finish_reason",
    )


AUDIT_ORDER = ("no_start", "no_stop", "error", "invalid_json", "index_reused", "unclosed_block")


def audit_streams(chunks: DataFrame) -> DataFrame:
    """Whole or broken per Claude capture, with the first failed check."""
    ev = by_attempt(chunks, ("claude",))
    v = F.col("v")
    t = _get(v, "$.type")
    staged = ev.select(
        "attempt_id",
        t.alias("t"),
        F.col("event"),
        whole_json(F.col("data")).isNull().alias("bad"),
        _get(v, "$.index", "int").alias("idx"),
    )
    t = F.col("t")
    agg = staged.groupBy("attempt_id").agg(
        F.bool_or(t == "message_start").alias("has_start"),
        F.bool_or(t == "message_stop").alias("has_stop"),
        F.bool_or((t == "error") | (F.col("event") == "error")).alias("has_error"),
        F.bool_or("bad").alias("has_bad"),
        F.collect_list(F.when(t == "content_block_start", F.col("idx"))).alias("starts"),
        F.collect_set(F.when(t == "content_block_stop", F.col("idx"))).alias("stops"),
    )
    reused = F.size(F.col("starts")) != F.size(F.array_distinct(F.col("starts")))
    unclosed = F.size(F.array_except(F.array_distinct(F.col("starts")), F.col("stops"))) > 0
    checks = [
        ("no_start", ~F.coalesce(F.col("has_start"), F.lit(False))),
        ("no_stop", ~F.coalesce(F.col("has_stop"), F.lit(False))),
        ("error", F.coalesce(F.col("has_error"), F.lit(False))),
        ("invalid_json", F.coalesce(F.col("has_bad"), F.lit(False))),
        ("index_reused", reused),
        ("unclosed_block", unclosed),
    ]
    reason = F.when(checks[0][1], F.lit(checks[0][0]))
    for name, cond in checks[1:]:
        reason = reason.when(cond, F.lit(name))
    return agg.select("attempt_id", reason.isNull().alias("whole"), reason.alias("reason"))


# Error types and codes mapped to HTTP statuses when no numeric status is given.
ERROR_STATUS = {
    400: ("cyber_policy", "invalid_request_error", "bad_request_error"),
    401: ("authentication_error", "invalid_api_key", "unauthorized"),
    403: ("permission_error", "forbidden", "permission_denied"),
    404: ("not_found_error", "not_found", "model_not_found"),
    429: ("rate_limit_error", "rate_limit_exceeded"),
}


def _status_of_name(name: Column) -> Column:
    expr = None
    for status, names in ERROR_STATUS.items():
        cond = F.lower(name).isin(*names)
        expr = F.when(cond, F.lit(status)) if expr is None else expr.when(cond, F.lit(status))
    return expr


def stream_failures(chunks: DataFrame) -> DataFrame:
    """Failure rows from error and response.failed events, with an HTTP status."""
    v = F.col("v")
    t = _get(v, "$.type")
    top_error = _get(v, "$.error", "variant")
    is_obj = F.coalesce(F.schema_of_variant(top_error).startswith("OBJECT"), F.lit(False))
    err = F.when(t == "response.failed", _get(v, "$.response.error", "variant")).otherwise(top_error)
    failed = F.when((t == "error") | (t == "response.failed") | is_obj, F.lit(True))
    staged = events_with(chunks, None, failed=failed, e=F.when(failed, err)).filter("failed")
    e = F.col("e")

    def numeric(path: str) -> Column:
        n = _get(e, path, "int")
        return F.when(n.between(400, 599), n)

    by_name = F.coalesce(_status_of_name(_get(e, "$.type")), _status_of_name(_get(e, "$.code")))
    status = F.coalesce(numeric("$.status_code"), numeric("$.status"), numeric("$.code"), by_name, F.lit(502))
    return staged.select(
        "attempt_id",
        "seq",
        "format",
        status.cast("int").alias("status"),
        _get(e, "$.code").alias("code"),
        F.coalesce(_get(e, "$.message"), _get(e, "$.code"), _get(e, "$.type")).alias("message"),
    )


def terminal_usage(chunks: DataFrame, grace_minutes: int = 10) -> DataFrame:
    """Gemini usage kept only on a terminal chunk, or on the first usage chunk of
    the same trace within the grace period after a finish that had none.

    Chunks without a trace id belong to no trace: only their terminal usage is kept.
    """
    ev = by_attempt(chunks, ("gemini",))
    v = F.col("v")
    staged = ev.filter(v.isNotNull()).select(
        "attempt_id",
        "seq",
        "ts",
        F.nullif(_get(v, "$.traceId"), F.lit("")).alias("trace"),
        _obj(_get(v, "$.usageMetadata", "variant")).alias("u"),
        _get(v, "$.candidates[0].finishReason").isNotNull().alias("fin"),
    )
    bare_finish = F.col("fin") & F.col("u").isNull() & F.col("trace").isNotNull()
    staged = staged.withColumns({"bare": bare_finish, "trace": F.coalesce("trace", F.concat(F.lit("attempt "), "attempt_id"))})
    bare_finish = F.col("bare")
    order = Window.partitionBy("trace").orderBy("ts", "seq", "attempt_id")
    staged = staged.withColumn("_epoch", F.sum(bare_finish.cast("int")).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    staged = staged.withColumn(
        "_finish_ts", F.last(F.when(bare_finish, F.col("ts")), ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    )
    usage_rows = staged.filter(F.col("u").isNotNull())
    first_in_epoch = F.row_number().over(Window.partitionBy("trace", "_epoch").orderBy("ts", "seq", "attempt_id"))
    ranked = usage_rows.withColumn("_k", first_in_epoch)
    late_ok = (
        (F.col("_epoch") > 0)
        & (F.col("_k") == 1)
        & (F.col("ts") <= F.col("_finish_ts") + F.expr(f"INTERVAL {grace_minutes} MINUTES"))
    )
    kept = ranked.filter(F.col("fin") | F.coalesce(late_ok, F.lit(False)))
    u = F.col("u")

    def z(path: str) -> Column:
        return F.coalesce(_get(u, path, "long"), F.lit(0))

    return kept.select(
        "attempt_id",
        "seq",
        z("$.promptTokenCount").alias("prompt_tokens"),
        z("$.candidatesTokenCount").alias("candidates_tokens"),
        z("$.thoughtsTokenCount").alias("thoughts_tokens"),
        z("$.totalTokenCount").alias("total_tokens"),
    )


def drop_output_items(chunks: DataFrame, item_type: str = "reasoning") -> DataFrame:
    """Remove every event of output indexes that carry an item of ``item_type``
    and close the gaps in the remaining output_index values."""
    ev = by_attempt(chunks, ("openai-response",))
    v = F.col("v")
    staged = ev.select(
        "attempt_id",
        "seq",
        "event",
        _get(v, "$.output_index", "int").alias("oi"),
        (_get(v, "$.item.type") == item_type).alias("hit"),
    )
    per_attempt = Window.partitionBy("attempt_id")
    dropped = F.array_distinct(F.collect_list(F.when(F.col("hit") & F.col("oi").isNotNull(), F.col("oi"))).over(per_attempt))
    staged = staged.withColumn("_dropped", dropped)
    kept = staged.filter(F.col("oi").isNull() | ~F.array_contains(F.col("_dropped"), F.col("oi")))
    lowered = F.col("oi") - F.size(F.filter(F.col("_dropped"), lambda d: d < F.col("oi")))
    return kept.select("attempt_id", "seq", "event", F.when(F.col("oi").isNotNull(), lowered).cast("int").alias("output_index"))


def split_tool_usage(chunks: DataFrame, tool_model: str = IMAGE_TOOL_MODEL) -> DataFrame:
    """Usage records from completed Responses events: the main record, plus a second
    record under the image tool's model for ``response.tool_usage.image_gen``.

    That model is the one the response's first image tool names, without padding,
    else ``tool_model``.  The extra record is skipped when all its counters are 0.  Both come from one row through ``inline``.
    """
    completed = F.when(_get(F.col("v"), "$.type") == "response.completed", _get(F.col("v"), "$.response", "variant"))
    done = events_with(chunks, ("openai-response",), response=completed)
    v = F.col("response")

    def usage_struct(node: Column, model: Column, is_tool: bool) -> Column:
        i = F.coalesce(_get(node, "$.input_tokens", "long"), F.lit(0))
        o = F.coalesce(_get(node, "$.output_tokens", "long"), F.lit(0))
        t = F.coalesce(_get(node, "$.total_tokens", "long"), F.lit(0))
        return F.struct(
            model.alias("model"), F.lit(is_tool).alias("tool_usage"), i.alias("input_tokens"), o.alias("output_tokens"),
            F.coalesce(_get(node, "$.input_tokens_details.cached_tokens", "long"), F.lit(0)).alias("cached_tokens"),
            F.coalesce(_get(node, "$.output_tokens_details.reasoning_tokens", "long"), F.lit(0)).alias("reasoning_tokens"),
            F.when(t > 0, t).otherwise(i + o).alias("total_tokens"),
        )

    main = usage_struct(_get(v, "$.usage", "variant"), _get(v, "$.model"), False)
    node = _get(v, "$.tool_usage.image_gen", "variant")
    tools = F.filter(F.coalesce(_get(v, "$.tools", "array<variant>"), F.array().cast("array<variant>")), lambda t: _get(t, "$.type") == "image_generation")
    named = trim_ws(_get(F.try_element_at(tools, F.lit(1)), "$.model"))
    model = F.when(blank(named), F.lit(tool_model)).otherwise(named)
    extra = usage_struct(node, model, True)
    keep_extra = node.isNotNull() & (extra["input_tokens"] + extra["output_tokens"] + extra["total_tokens"] > 0)
    records = F.filter(F.array(main, F.when(keep_extra, extra)), lambda x: x.isNotNull())
    return done.select("request_id", "attempt_id", "seq", F.inline(records))


def citations(chunks: DataFrame) -> DataFrame:
    """Grounded Gemini answers cut into cited and plain spans by UTF-8 byte offset.

    Supports are ordered by start; an overlap is clipped to the end of the
    previous span; a span cites its first source; sources are distinct by
    URL.  Returns one row per span with its source's URL and title.
    """
    ev = by_attempt(chunks, ("gemini",))
    v = F.col("v")
    staged = ev.filter(v.isNotNull()).select(
        "attempt_id",
        "seq",
        F.array_join(
            F.transform(
                F.filter(F.coalesce(_get(v, "$.candidates[0].content.parts", "array<variant>"), F.array().cast("array<variant>")), lambda p: ~F.coalesce(F.try_variant_get(p, "$.thought", "boolean"), F.lit(False))),
                lambda p: F.coalesce(F.try_variant_get(p, "$.text", "string"), F.lit("")),
            ),
            "",
        ).alias("t"),
        _get(v, "$.candidates[0].groundingMetadata", "variant").alias("g"),
    )
    per = staged.groupBy("attempt_id").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("seq", F.col("t").alias("x")))), lambda e: e["x"]), "").alias("answer"),
        _last_present(F.to_json("g")).alias("g"),
    ).filter(F.col("g").isNotNull())
    g = F.try_parse_json(F.col("g"))
    sources = F.transform(
        F.coalesce(F.try_variant_get(g, "$.groundingChunks", "array<variant>"), F.array().cast("array<variant>")),
        lambda c: F.struct(F.try_variant_get(c, "$.web.uri", "string").alias("url"), F.try_variant_get(c, "$.web.title", "string").alias("title")),
    )
    supports = F.transform(
        F.coalesce(F.try_variant_get(g, "$.groundingSupports", "array<variant>"), F.array().cast("array<variant>")),
        lambda s: F.struct(
            F.coalesce(F.try_variant_get(s, "$.segment.startIndex", "int"), F.lit(0)).alias("start"),
            F.try_variant_get(s, "$.segment.endIndex", "int").alias("end"),
            F.try_element_at(F.try_variant_get(s, "$.groundingChunkIndices", "array<int>"), F.lit(1)).alias("src"),
        ),
    )
    staged = per.select("attempt_id", F.encode("answer", "UTF-8").alias("bytes"), F.sort_array(supports).alias("sup"), sources.alias("sources"))
    empty = F.array().cast("array<struct<start:int,end:int,src:int>>")

    def clip(acc: Column, s: Column) -> Column:
        prev_end = F.coalesce(F.try_element_at(acc, F.lit(-1))["end"], F.lit(0))
        start = F.greatest(s["start"], prev_end)
        return F.when(s["end"] > start, F.concat(acc, F.array(F.struct(start.alias("start"), s["end"].alias("end"), s["src"].alias("src"))))).otherwise(acc)

    cited = F.aggregate(F.col("sup"), empty, clip)
    staged = staged.withColumn("cited", cited)
    gaps = F.transform(
        F.sequence(F.lit(0), F.size("cited")),
        lambda k: F.struct(
            F.coalesce(F.when(k > 0, F.try_element_at(F.col("cited"), F.greatest(k, F.lit(1)))["end"]), F.lit(0)).alias("start"),
            F.coalesce(F.try_element_at(F.col("cited"), k + 1)["start"], F.length(F.col("bytes")).cast("int")).alias("end"),
            F.lit(None).cast("int").alias("src"),
        ),
    )
    spans = F.array_sort(F.filter(F.concat(F.col("cited"), gaps), lambda s: s["end"] > s["start"]))
    out = staged.select("attempt_id", "bytes", "sources", F.posexplode(spans).alias("span_idx", "s"))
    src = F.try_element_at(F.col("sources"), F.col("s.src") + 1)
    return out.select(
        "attempt_id",
        F.col("span_idx").cast("int"),
        F.col("s.start").alias("start_byte"),
        F.col("s.end").alias("end_byte"),
        bytes_text(F.substring(F.col("bytes"), F.col("s.start") + 1, F.col("s.end") - F.col("s.start"))).alias("text"),
        F.col("s.src").isNotNull().alias("cited"),
        src["url"].alias("source_url"),
        src["title"].alias("source_title"),
    )
