"""Prompt-level jobs over request bodies: token counts and prompt-cache marks."""

from __future__ import annotations

import base64

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchyard.functions import writers
from switchyard.functions.payloads import arr, cached_expr, is_array, is_string, request_messages_sql, vget
from switchyard.operators.conversations import parsed
from switchyard.session import ship_package

# How text is split before byte pairs are merged.
SPLIT_PATTERN = r"\s?\p{L}+|\s?\p{N}{1,3}|\s?[^\s\p{L}\p{N}]+|\s+"
# A vocabulary is sent to every worker; larger tables are refused.
MOST_RANKS = 1_000_000

_encodings: dict[int, object] = {}


def prompt_text(requests: DataFrame) -> DataFrame:
    """Every stored request with ``text``: roles, texts, tool calls and tool definitions, a line each."""
    rows = requests.withColumn("v", F.try_parse_json("payload"))
    rows = rows.withColumn("messages", cached_expr(request_messages_sql("v", "format"))).withColumn("tools", cached_expr(writers.tools_sql("v", "format")))
    said = lambda p: F.when(p["kind"] == "tool_call", F.concat_ws("\n", p["tool_name"], p["arguments"])).otherwise(p["text"])
    carried = lambda m: F.filter(m["parts"], lambda p: p["kind"].isin("text", "thinking", "tool_result", "tool_call"))
    message = lambda m: F.concat_ws("\n", m["role"], F.array_join(F.transform(carried(m), said), "\n"))
    tool = lambda t: F.concat_ws("\n", t["name"], t["description"], F.to_json(t["parameters"]))
    lines = [F.array_join(F.transform("messages", message), "\n"), F.array_join(F.transform("tools", tool), "\n")]
    return rows.select("request_id", "model", F.concat_ws("\n", *(F.nullif(x, F.lit("")) for x in lines)).alias("text"))


def count_prompt_tokens(requests: DataFrame, ranks: DataFrame, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Prompt tokens of every stored request, by byte-pair encoding.

    ``ranks`` is the vocabulary: ``token`` (base64) and its merge ``rank``.  A
    request stored twice gives two rows; a body that is not JSON has 0 tokens.
    """
    spark = requests.sparkSession
    ship_package(spark)
    vocabulary = ranks.select("token", "rank").limit(MOST_RANKS + 1).collect()
    if len(vocabulary) > MOST_RANKS:
        raise ValueError(f"a vocabulary has at most {MOST_RANKS} tokens")
    shared = spark.sparkContext.broadcast({base64.b64decode(r["token"]): r["rank"] for r in vocabulary})
    number = hash((id(shared), len(vocabulary)))

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        if number not in _encodings:
            import tiktoken

            _encodings[number] = tiktoken.Encoding("prompts", pat_str=pattern, mergeable_ranks=shared.value, special_tokens={})
        return texts.map(lambda text: len(_encodings[number].encode_ordinary(text)))

    return prompt_text(requests).select("request_id", "model", F.length("text").alias("text_chars"), count("text").alias("tokens"))


MAX_CACHE_MARKS = 4
MARK_TYPE = "struct<section:string,grp:int,msg_idx:int,pos:int,origin:string,ttl:string>"


def _mark(section: str, grp: int, msg_idx: Column, pos: Column, origin: str, ttl: Column) -> Column:
    return F.struct(
        F.lit(section).alias("section"), F.lit(grp).alias("grp"), msg_idx.cast("int").alias("msg_idx"),
        pos.cast("int").alias("pos"), F.lit(origin).alias("origin"), ttl.alias("ttl"),
    )


def _ttl(block: Column) -> Column:
    return F.coalesce(vget(block, "$.cache_control.ttl"), F.lit("5m"))


def mark_cache_breakpoints(requests: DataFrame, limit: int = MAX_CACHE_MARKS) -> DataFrame:
    """Claude requests: the prompt-cache marks after placing the automatic ones.

    A mark is added on the last non-deferred tool, the last system block and
    the last block of the second-to-last user turn, unless that section has a
    mark already.  Over the limit, early system marks go first, then early tool
    marks, then message marks, and only then the last system and tool marks,
    which cache the most.  A one-hour mark after a five-minute mark is
    downgraded.  One row per mark with whether it is kept.
    """
    rows = parsed(requests.filter(F.col("format") == "claude"))
    v = F.col("v")
    tools = F.transform(arr(v, "$.tools"), lambda t, i: F.struct(i.alias("i"), vget(t, "$.cache_control", "variant").isNotNull().alias("m"), _ttl(t).alias("ttl"), F.coalesce(vget(t, "$.defer_loading", "boolean"), F.lit(False)).alias("d")))
    system_v = vget(v, "$.system", "variant")
    system = F.when(is_array(system_v), F.transform(arr(system_v), lambda b, i: F.struct(i.alias("i"), vget(b, "$.cache_control", "variant").isNotNull().alias("m"), _ttl(b).alias("ttl")))).when(
        is_string(system_v), F.array(F.struct(F.lit(0).alias("i"), F.lit(False).alias("m"), F.lit("5m").alias("ttl")))
    ).otherwise(F.array().cast("array<struct<i:int,m:boolean,ttl:string>>"))
    msgs = F.transform(
        arr(v, "$.messages"),
        lambda msg, i: F.struct(
            i.alias("i"),
            vget(msg, "$.role").alias("role"),
            F.when(is_array(vget(msg, "$.content", "variant")), F.transform(arr(msg, "$.content"), lambda b, j: F.struct(j.alias("j"), vget(b, "$.cache_control", "variant").isNotNull().alias("m"), _ttl(b).alias("ttl"))))
            .otherwise(F.array(F.struct(F.lit(0).alias("j"), F.lit(False).alias("m"), F.lit("5m").alias("ttl"))))
            .alias("blocks"),
        ),
    )
    staged = rows.select("request_id", tools.alias("tools"), system.alias("system"), msgs.alias("msgs"))
    tl, sy, ms = F.col("tools"), F.col("system"), F.col("msgs")
    existing = F.concat(
        F.transform(F.filter(tl, lambda t: t["m"]), lambda t: _mark("tools", 1, F.lit(-1), t["i"], "existing", t["ttl"])),
        F.transform(F.filter(sy, lambda b: b["m"]), lambda b: _mark("system", 0, F.lit(-1), b["i"], "existing", b["ttl"])),
        F.flatten(F.transform(ms, lambda m: F.transform(F.filter(m["blocks"], lambda b: b["m"]), lambda b: _mark("messages", 2, m["i"], b["j"], "existing", b["ttl"])))),
    )
    last_tool = F.try_element_at(F.filter(tl, lambda t: ~t["d"]), F.lit(-1))
    add_tool = F.when(~F.exists(tl, lambda t: t["m"]) & last_tool.isNotNull(), F.array(_mark("tools", 1, F.lit(-1), last_tool["i"], "added", F.lit("5m"))))
    last_sys = F.try_element_at(sy, F.lit(-1))
    add_sys = F.when(~F.exists(sy, lambda b: b["m"]) & last_sys.isNotNull(), F.array(_mark("system", 0, F.lit(-1), last_sys["i"], "added", F.lit("5m"))))
    users = F.filter(ms, lambda m: m["role"] == "user")
    second_last = F.when(F.size(users) >= 2, F.try_element_at(users, F.lit(-2)))
    add_msg = F.when(
        ~F.exists(ms, lambda m: F.exists(m["blocks"], lambda b: b["m"])) & second_last.isNotNull(),
        F.array(_mark("messages", 2, second_last["i"], F.try_element_at(second_last["blocks"], F.lit(-1))["j"], "added", F.lit("5m"))),
    )
    empty = F.array().cast(f"array<{MARK_TYPE}>")
    marks = F.concat(existing, F.coalesce(add_tool, empty), F.coalesce(add_sys, empty), F.coalesce(add_msg, empty))
    staged = staged.select("request_id", marks.alias("marks"))

    def order_key(m: Column) -> Column:
        section = F.when(m["section"] == "tools", 0).when(m["section"] == "system", 1).otherwise(2)
        return F.struct(section.alias("s"), m["msg_idx"].alias("mi"), m["pos"].alias("p"))

    excess = F.greatest(F.size("marks") - limit, F.lit(0))

    def last_of(section: str) -> Column:
        return F.array_max(F.transform(F.filter("marks", lambda m: m["section"] == section), lambda m: m["pos"]))

    def turn(m: Column) -> Column:
        """When a mark goes: the last of a section stays until the message marks are gone."""
        last = F.when(m["section"] == "system", last_of("system")).when(m["section"] == "tools", last_of("tools"))
        return F.when(m["pos"] == last, m["grp"] + 3).otherwise(m["grp"])

    drop_order = F.sort_array(F.transform(F.col("marks"), lambda m: F.struct(turn(m).alias("g"), m["msg_idx"].alias("mi"), m["pos"].alias("p"), m["section"].alias("s"))))
    dropped = F.slice(drop_order, 1, excess)
    staged = staged.withColumn("_dropped", F.when(excess > 0, dropped).otherwise(F.array().cast("array<struct<g:int,mi:int,p:int,s:string>>")))
    in_prompt = F.array_sort(
        F.transform(
            F.col("marks"),
            lambda m: F.struct(
                order_key(m).alias("k"), m.alias("m"),
                (~F.exists(F.col("_dropped"), lambda d: (d["s"] == m["section"]) & (d["mi"] == m["msg_idx"]) & (d["p"] == m["pos"]))).alias("kept"),
            ),
        )
    )
    staged = staged.withColumn("_marks", in_prompt)
    out = staged.select("request_id", "_marks", F.posexplode("_marks").alias("n", "x"))
    earlier_5m = F.exists(
        F.slice(F.col("_marks"), 1, F.col("n")), lambda y: y["kept"] & (y["m"]["ttl"] == "5m")
    )
    downgrade = F.col("x.kept") & (F.col("x.m.ttl") == "1h") & (F.col("n") > 0) & earlier_5m
    return out.select(
        "request_id",
        F.col("x.m.section").alias("section"),
        F.when(F.col("x.m.msg_idx") >= 0, F.col("x.m.msg_idx")).alias("msg_idx"),
        F.col("x.m.pos").alias("position"),
        F.col("x.m.origin").alias("origin"),
        F.when(downgrade, F.lit("5m")).otherwise(F.col("x.m.ttl")).alias("ttl"),
        F.col("x.kept").alias("kept"),
        downgrade.alias("downgraded"),
    )
