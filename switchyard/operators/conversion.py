"""Dataset conversion between wire formats: requests, whole responses,
legacy completions and stream events.

Requests go through the neutral message form (``functions.payloads``) and a
writer per target (``functions.writers``); both are single SQL expressions, so
a conversion is one projection per row.  User formats and hooks plug in as
DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchyard.functions import writers
from switchyard.functions.payloads import arr, cached_expr, vget
from switchyard.operators import event_streams, formats, streams
from switchyard.operators.conversations import with_reasoning

TARGETS = ("openai", "claude", "gemini", "antigravity", "openai-response", "codex")


def neutral_requests(requests: DataFrame) -> DataFrame:
    """Parsed requests with neutral messages, tools, settings and reasoning columns."""
    rows = requests.withColumn("v", F.try_parse_json(F.col("payload")))
    msgs = cached_expr(writers_messages_sql())
    for name, reader in formats.having("read_requests").items():
        msgs = F.when(F.col("format") == name, reader(rows)).otherwise(msgs)
    rows = rows.withColumn("messages", msgs).withColumn("tools", cached_expr(writers.tools_sql("v", "format")))
    settings = writers.settings_sql("v", "format")
    rows = rows.withColumn("settings", cached_expr("named_struct(" + ", ".join(f"'{k}', {e}" for k, e in settings.items()) + ")"))
    return with_reasoning(rows)


def writers_messages_sql() -> str:
    from switchyard.functions.payloads import request_messages_sql

    return request_messages_sql("v", "format")


def _settings_fields() -> dict[str, str]:
    return {k: f"settings.{k}" for k in writers.settings_sql()}


def body_sql(target: str) -> str:
    s = _settings_fields()
    if target == "openai":
        return writers.openai_body("messages", "tools", s, "base_model", "r_level")
    if target == "claude":
        return writers.claude_body("messages", "tools", s, "base_model", "r_budget")
    if target == "gemini":
        return writers.gemini_body("messages", "tools", s, "base_model", "r_budget")
    if target == "antigravity":
        return writers.gemini_body("messages", "tools", s, "base_model", "r_budget", wrap=True)
    if target == "openai-response":
        return writers.responses_body("messages", "tools", s, "base_model", "r_level")
    if target == "codex":
        return writers.responses_body("messages", "tools", s, "base_model", "r_level", codex=True)
    raise ValueError(f"no writer for {target}")


def convert_requests_to_many(requests: DataFrame, targets: Sequence[str] = TARGETS) -> DataFrame:
    """Every request converted to each of ``targets`` in one pass over the data."""
    rows = neutral_requests(requests)
    payloads = F.array(*[F.struct(F.lit(t).alias("t"), F.to_json(cached_expr(body_sql(t))).alias("p")) for t in targets])
    out = rows.select("request_id", "format", "base_model", "v", F.explode(payloads).alias("x"))
    return out.select(
        "request_id",
        F.col("format").alias("source_format"),
        F.col("x.t").alias("target_format"),
        F.col("base_model").alias("model"),
        F.when(F.col("v").isNotNull(), F.col("x.p")).alias("payload"),
        F.when(F.col("v").isNull(), F.lit("unparseable_body")).alias("error"),
    )


def convert_requests(
    requests: DataFrame,
    to: str,
    before: Sequence[Callable[[DataFrame], DataFrame]] = (),
    after: Sequence[Callable[[DataFrame], DataFrame]] = (),
) -> DataFrame:
    """Migrate request bodies to ``to``: messages, tools, tool choice, sampling,
    stop sequences and reasoning.

    ``before`` hooks see the neutral columns (``messages``, ``tools``,
    ``settings``, ``r_level``, ``r_budget``); ``after`` hooks may edit the
    ``body`` struct (for example a custom reasoning writer).  An unknown
    target passes the body through unchanged.  Unparseable bodies get an error.
    """
    rows = neutral_requests(requests)
    for hook in before:
        rows = rows.transform(hook)
    if writer := formats.having("write_requests").get(to):
        body = writer(rows)
    elif to in TARGETS:
        body = cached_expr(body_sql(to))
    else:
        body = None
    if body is not None:
        rows = rows.withColumn("body", body)
        for hook in after:
            rows = rows.transform(hook)
        payload = F.when(F.col("v").isNotNull(), F.to_json("body"))
    else:
        payload = F.col("payload")
    return rows.select(
        "request_id",
        F.col("format").alias("source_format"),
        F.lit(to).alias("target_format"),
        F.col("base_model").alias("model"),
        payload.alias("payload"),
        F.when(F.col("v").isNull(), F.lit("unparseable_body")).alias("error"),
    )


# ---- whole responses --------------------------------------------------------

RESPONSE_TARGETS = ("openai", "claude", "gemini", "openai-response")


def convert_responses(
    chunks: DataFrame,
    requests: DataFrame,
    targets: Sequence[str] = RESPONSE_TARGETS,
    before: Sequence[Callable[[DataFrame], DataFrame]] = (),
    after: Sequence[Callable[[DataFrame], DataFrame]] = (),
) -> DataFrame:
    """Whole responses in each target format, with content, tool calls, finish
    reason and usage; the original request supplies the model.

    ``before`` hooks see and may change the columns of
    ``event_streams.whole_responses`` and ``model``, ``after`` hooks the
    converted rows.
    """
    req = requests.groupBy("request_id").agg(F.min("model").alias("model"))
    whole = event_streams.whole_responses(chunks).join(req, "request_id", "left")
    for hook in before:
        whole = whole.transform(hook)
    payloads = F.array(*[F.struct(F.lit(t).alias("t"), F.to_json(response_body(t)).alias("p")) for t in targets])
    out = whole.select("attempt_id", "request_id", F.col("format").alias("source_format"), F.explode(payloads).alias("x"))
    out = out.select("attempt_id", "request_id", "source_format", F.col("x.t").alias("target_format"), F.col("x.p").alias("payload"))
    for hook in after:
        out = out.transform(hook)
    return out


def response_body(to: str) -> Column:
    """Target-format response struct over the columns of ``event_streams.whole_responses`` and ``model``."""
    if writer := formats.having("write_responses").get(to):
        return writer()
    text, thinking, reason = F.col("text"), F.col("thinking"), F.col("finish_reason")
    arguments = lambda c: event_streams.call_arguments(c["arguments"])

    def struct(**fields) -> Column:
        return F.struct(*((v if isinstance(v, Column) else F.lit(v)).alias(k) for k, v in fields.items()))

    def listed(thought: Column, said: Column, call: Callable[[Column], Column]) -> Column:
        """JSON values of the thinking, the text and the calls, those that there are."""
        json = lambda c: F.parse_json(F.to_json(c))
        parts = F.array(F.when(thinking.isNotNull(), json(thought)), F.when((text != "") | (F.size("calls") == 0), json(said)))
        return F.filter(F.concat(parts, F.transform("calls", lambda c: json(call(c)))), lambda p: p.isNotNull())

    if to == "openai":
        calls = F.transform("calls", lambda c: struct(id=c["id"], type="function", function=struct(name=c["name"], arguments=c["arguments"])))
        message = struct(role="assistant", content=text, reasoning_content=thinking, tool_calls=F.when(F.size("calls") > 0, calls))
        choice = struct(index=0, message=message, finish_reason=reason)
        return struct(id=F.col("attempt_id"), object="chat.completion", model=F.col("model"), choices=F.array(choice), usage=event_streams.openai_usage())
    if to == "claude":
        use = lambda c: struct(type="tool_use", id=c["id"], name=c["name"], input=arguments(c))
        content = listed(struct(type="thinking", thinking=thinking), struct(type="text", text=text), use)
        stop = F.when(reason.isNotNull(), event_streams.claude_stop(reason))
        return struct(
            id=F.col("attempt_id"), type="message", role="assistant", model=F.col("model"), content=content, stop_reason=stop, usage=event_streams.claude_usage()
        )
    if to == "gemini":
        parts = listed(struct(text=thinking, thought=True), struct(text=text), lambda c: struct(functionCall=struct(id=c["id"], name=c["name"], args=arguments(c))))
        finish = F.when(reason.isNotNull(), event_streams.gemini_finish(reason))
        candidate = struct(content=struct(role="model", parts=parts), finishReason=finish)
        return struct(candidates=F.array(candidate), usageMetadata=event_streams.gemini_usage(), modelVersion=F.col("model"))
    if to == "openai-response":
        item = lambda c: struct(type="function_call", call_id=c["id"], name=c["name"], arguments=c["arguments"])
        summary = struct(type="reasoning", summary=F.array(struct(type="summary_text", text=thinking)))
        said = struct(type="message", role="assistant", content=F.array(struct(type="output_text", text=text)))
        status = F.when(reason.isNull() | (reason == "length"), "incomplete").otherwise("completed")
        return struct(
            id=F.col("attempt_id"), object="response", model=F.col("model"), status=status, output=listed(summary, said, item), usage=event_streams.responses_usage()
        )
    raise ValueError(f"no response writer for {to}")


# ---- legacy completions ----------------------------------------------------

# Text given to a legacy prompt request that has no prompt.
EMPTY_PROMPT_PLACEHOLDER = "Complete this"


def convert_completions(requests: DataFrame, chunks: DataFrame) -> DataFrame:
    """Legacy prompt requests to chat requests, and chat replies and chunks back to
    the legacy completion form.  ``kind`` is request, response or chunk."""
    v = F.try_parse_json(F.col("payload"))
    reqs = requests.select("request_id", "model", v.alias("v")).filter(F.try_variant_get("v", "$.prompt", "variant").isNotNull())
    prompt_v = F.try_variant_get("v", "$.prompt", "variant")
    prompt = F.coalesce(
        F.when(F.schema_of_variant(prompt_v) == "STRING", F.try_variant_get(prompt_v, "$", "string")),
        F.array_join(F.try_variant_get(prompt_v, "$", "array<string>"), "\n"),
    )
    prompt = F.when(F.coalesce(prompt, F.lit("")) == "", F.lit(EMPTY_PROMPT_PLACEHOLDER)).otherwise(prompt)
    chat_req = reqs.select(
        "request_id",
        F.lit("request").alias("kind"),
        F.to_json(F.struct(
            F.col("model"),
            F.array(F.struct(F.lit("user").alias("role"), prompt.alias("content"))).alias("messages"),
            F.try_variant_get("v", "$.max_tokens", "bigint").alias("max_tokens"),
            F.try_variant_get("v", "$.temperature", "double").alias("temperature"),
            F.try_variant_get("v", "$.stream", "boolean").alias("stream"),
        )).alias("payload"),
    )
    neutral = event_streams.whole_responses(chunks.filter(F.col("format") == "openai"))
    fr = F.col("finish_reason")
    replies = neutral.select(
        "request_id",
        F.lit("response").alias("kind"),
        F.to_json(F.struct(
            F.col("attempt_id").alias("id"), F.lit("text_completion").alias("object"),
            F.array(F.struct(F.col("text"), F.lit(0).alias("index"), F.when(fr == "tool_calls", "stop").otherwise(fr).alias("finish_reason"))).alias("choices"),
            event_streams.openai_usage().alias("usage"),
        )).alias("payload"),
    )
    ev = streams.by_attempt(chunks, ("openai",)).filter(F.col("v").isNotNull())
    delta = F.try_variant_get("v", "$.choices[0].delta.content", "string")
    fin = F.try_variant_get("v", "$.choices[0].finish_reason", "string")
    legacy_chunks = ev.filter(delta.isNotNull() | fin.isNotNull()).select(
        "request_id",
        F.lit("chunk").alias("kind"),
        F.to_json(F.struct(
            F.col("attempt_id").alias("id"), F.lit("text_completion").alias("object"),
            F.array(F.struct(F.coalesce(delta, F.lit("")).alias("text"), F.lit(0).alias("index"), fin.alias("finish_reason"))).alias("choices"),
        )).alias("payload"),
    )
    return chat_req.unionByName(replies).unionByName(legacy_chunks)


# What each conversion loses, by source and target format.  T(emperature), top-P, top-K, the token L(imit),
# the tool C(hoice) and a choice of N(o tool) are dropped; p is a top-p beside a temperature.  l and c are a
# missing limit and a missing choice beside tools, for which the target gets a default.
CONVERSION_LOSSES = {
    "openai": {"claude": "TKNl", "codex": "TPKL", "gemini": "C", "antigravity": "", "interactions": "K"},
    "claude": {"openai": "KpN", "codex": "TPKLc", "gemini": "L", "antigravity": "", "interactions": "KN"},
    "openai-response": {"claude": "TPNl", "codex": "TPL", "openai": "TP", "gemini": "C", "antigravity": "C", "interactions": "TPL"},
    "gemini": {"claude": "TKl", "codex": "TPKLc", "openai": "", "antigravity": "", "interactions": "C"},
    "interactions": {"claude": "KNl", "codex": "Kc", "openai": "", "gemini": "", "antigravity": ""},
}


def conversion_losses(requests: DataFrame) -> DataFrame:
    """Per conversion route, the shares of requests whose sampling, token limit or tool choice is dropped or defaulted.

    Requests are counted by format and settings first, so the routes meet a
    few hundred rows however many requests there are.
    """
    v, fmt = F.col("v"), F.col("format")
    gemini, interactions = fmt == "gemini", fmt == "interactions"

    def setting(plain: str, camel: str) -> Column:
        return F.when(gemini, vget(v, f"$.generationConfig.{camel}")).when(interactions, vget(v, f"$.generation_config.{plain}")).otherwise(vget(v, f"$.{plain}"))

    limit = F.when(fmt == "openai", F.coalesce(vget(v, "$.max_tokens"), vget(v, "$.max_completion_tokens"))).when(fmt == "claude", vget(v, "$.max_tokens"))
    chosen = F.when(gemini, vget(v, "$.toolConfig.functionCallingConfig.mode")).when(interactions, vget(v, "$.generation_config.tool_choice"))
    settings = {
        "T": setting("temperature", "temperature"),
        "P": setting("top_p", "topP"),
        "K": setting("top_k", "topK"),
        "L": limit.otherwise(setting("max_output_tokens", "maxOutputTokens")),
        "choice": chosen.otherwise(F.coalesce(vget(v, "$.tool_choice.type"), vget(v, "$.tool_choice"))),
    }
    rows = requests.filter(fmt.isin(*CONVERSION_LOSSES)).select(fmt, F.try_parse_json("payload").alias("v")).filter(v.isNotNull())
    has = {k: c.isNotNull() for k, c in settings.items()}
    tools = F.size(arr(v, "$.tools")) > 0
    marks = {k: has[k] for k in "TPKL"} | {
        "C": tools & has["choice"],
        "N": tools & F.coalesce(F.lower(settings["choice"]) == "none", F.lit(False)),
        "p": has["P"] & has["T"],
        "l": ~has["L"],
        "c": tools & ~has["choice"],
    }
    counted = rows.groupBy(fmt.alias("source"), F.concat(*(F.when(c, k).otherwise("") for k, c in marks.items())).alias("marks")).agg(F.count("*").alias("n"))

    routes = [(source, target, lost) for source, targets in CONVERSION_LOSSES.items() for target, lost in targets.items()]
    routes = requests.sparkSession.createDataFrame(routes, "source string, target string, lost string")
    hit = F.array_join(F.array_intersect(F.split("marks", ""), F.split("lost", "")), "")
    joined = counted.join(F.broadcast(routes), "source").withColumn("hit", hit)
    share = lambda letters, name: (F.sum(F.when(F.col("hit").rlike(f"[{letters}]"), F.col("n")).otherwise(0)) / F.sum("n")).alias(name)
    return joined.groupBy("source", "target").agg(
        F.sum("n").alias("requests"), share("TPKp", "sampling_share"), share("Ll", "limit_share"), share("CNc", "tool_choice_share"), share("A-Za-z", "any_share")
    )
