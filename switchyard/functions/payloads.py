"""Reading request payloads of the seven wire formats as variants.

Payloads are parsed once with ``try_parse_json``; fields are read by JSON
path.  A content field may be a string or an array of parts, so the helpers
check the variant's type before reading it.

The message parser is written as Spark SQL text and handed to the JVM as
one expression: it is large, and building it from Column objects would cost
thousands of round trips per job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PART_FIELDS = ("kind", "text", "call_id", "tool_name", "arguments", "mime", "data")
PART_TYPE = "struct<" + ",".join(f"{f}:string" for f in PART_FIELDS) + ">"
MESSAGE_TYPE = f"struct<role:string,parts:array<{PART_TYPE}>>"


# ---- Column helpers used by the jobs -------------------------------------

def vget(v: Column, path: str, typ: str = "string") -> Column:
    return F.try_variant_get(v, path, typ)


def vtype(v: Column) -> Column:
    return F.schema_of_variant(v)


def is_string(v: Column) -> Column:
    return F.coalesce(vtype(v) == "STRING", F.lit(False))


def is_array(v: Column) -> Column:
    return F.coalesce(vtype(v).startswith("ARRAY"), F.lit(False))


def is_object(v: Column) -> Column:
    return F.coalesce(vtype(v).startswith("OBJECT"), F.lit(False))


def arr(v: Column, path: str = "$") -> Column:
    """Array at path as array<variant>, empty when absent or not an array."""
    return F.coalesce(vget(v, path, "array<variant>"), F.array().cast("array<variant>"))


def json_text(v: Column) -> Column:
    """A string value as is; any other JSON value as JSON text."""
    return F.when(is_string(v), vget(v, "$")).when(v.isNotNull() & ~F.coalesce(vtype(v) == "NULL", F.lit(False)), F.to_json(v))


def gemini_body(v: Column, fmt: Column) -> Column:
    return F.when(fmt == "antigravity", vget(v, "$.request", "variant")).otherwise(v)


# ---- SQL text builders for the message parser -----------------------------

def _q(path: str) -> str:
    return "'" + path.replace("'", "\\'") + "'"


def s_get(x: str, path: str, typ: str = "string") -> str:
    return f"try_variant_get({x}, {_q(path)}, '{typ}')"


def s_is_string(x: str) -> str:
    return f"coalesce(schema_of_variant({x}) = 'STRING', false)"


def s_is_array(x: str) -> str:
    return f"coalesce(startswith(schema_of_variant({x}), 'ARRAY'), false)"


def s_arr(x: str, path: str = "$") -> str:
    return f"coalesce({s_get(x, path, 'array<variant>')}, cast(array() as array<variant>))"


def s_json_text(x: str) -> str:
    return (
        f"CASE WHEN {s_is_string(x)} THEN {s_get(x, '$')} "
        f"WHEN {x} IS NOT NULL AND NOT coalesce(schema_of_variant({x}) = 'NULL', false) THEN to_json({x}) END"
    )


def s_part(kind: str, text="NULL", call_id="NULL", tool_name="NULL", arguments="NULL", mime="NULL", data="NULL") -> str:
    vals = dict(kind=kind, text=text, call_id=call_id, tool_name=tool_name, arguments=arguments, mime=mime, data=data)
    return "named_struct(" + ", ".join(f"'{n}', cast({vals[n]} as string)" for n in PART_FIELDS) + ")"


EMPTY_PARTS = f"cast(array() as array<{PART_TYPE}>)"
EMPTY_MESSAGES = f"cast(array() as array<{MESSAGE_TYPE}>)"


def s_message(role: str, parts: str) -> str:
    return f"named_struct('role', cast({role} as string), 'parts', {parts})"


def s_text_of(content: str, lv: str) -> str:
    """A string content as is; an array's text parts joined with newlines."""
    t = s_get(lv, "$.type")
    return (
        f"CASE WHEN {s_is_string(content)} THEN {s_get(content, '$')} "
        f"WHEN {s_is_array(content)} THEN array_join(transform(filter({s_arr(content)}, "
        f"{lv} -> {t} IN ('text', 'input_text', 'output_text') OR ({t} IS NULL AND {s_get(lv, '$.text')} IS NOT NULL)), "
        f"{lv} -> coalesce({s_get(lv, '$.text')}, '')), '\\n') END"
    )


def s_data_url_mime(url: str) -> str:
    return f"nullif(regexp_extract({url}, '^data:([^;,]+)[;,]', 1), '')"


def s_content_parts(content: str, lv: str) -> str:
    """Parts of an OpenAI/Claude/Responses/Interactions content (string or blocks)."""
    t = s_get(lv, "$.type")
    url = f"coalesce({s_get(lv, '$.image_url.url')}, {s_get(lv, '$.image_url')}, {s_get(lv, '$.url')}, {s_get(lv, '$.source.url')})"
    inner = lv + "r"
    image_mime = f"coalesce({s_data_url_mime(url)}, {s_get(lv, '$.source.media_type')}, {s_get(lv, '$.mime_type')}, {s_get(lv, '$.mimeType')})"
    image_data = f"coalesce({s_get(lv, '$.source.data')}, {s_get(lv, '$.data')}, {url})"
    image = s_part(repr("image"), mime=image_mime, data=image_data)
    one = (
        f"CASE WHEN {t} IN ('text', 'input_text', 'output_text') OR ({t} IS NULL AND {s_get(lv, '$.text')} IS NOT NULL) "
        f"THEN {s_part(repr('text'), text=s_get(lv, '$.text'))} "
        f"WHEN {t} IN ('thinking', 'redacted_thinking') THEN {s_part(repr('thinking'), text=s_get(lv, '$.thinking'))} "
        f"WHEN {t} IN ('image_url', 'input_image', 'image') THEN "
        f"{image} "
        f"WHEN {t} = 'tool_use' THEN {s_part(repr('tool_call'), call_id=s_get(lv, '$.id'), tool_name=s_get(lv, '$.name'), arguments=s_json_text(s_get(lv, '$.input', 'variant')))} "
        f"WHEN {t} = 'tool_result' THEN {s_part(repr('tool_result'), text=s_text_of(s_get(lv, '$.content', 'variant'), inner), call_id=s_get(lv, '$.tool_use_id'))} "
        f"ELSE {s_part(t, text=s_get(lv, '$.text'))} END"
    )
    return (
        f"CASE WHEN {s_is_string(content)} THEN array({s_part(repr('text'), text=s_get(content, '$'))}) "
        f"WHEN {s_is_array(content)} THEN transform({s_arr(content)}, {lv} -> {one}) "
        f"ELSE {EMPTY_PARTS} END"
    )


def s_role(x: str) -> str:
    r = s_get(x, "$.role")
    return f"CASE WHEN {r} = 'developer' THEN 'system' WHEN {r} = 'model' THEN 'assistant' ELSE {r} END"


def s_system_message(parts: str) -> str:
    return f"CASE WHEN size({parts}) > 0 THEN array({s_message(repr('system'), parts)}) ELSE {EMPTY_MESSAGES} END"


def s_openai_messages(body: str) -> str:
    m = "om"
    tool_calls = (
        f"transform({s_arr(m, '$.tool_calls')}, tc -> "
        f"{s_part(repr('tool_call'), call_id=s_get('tc', '$.id'), tool_name=s_get('tc', '$.function.name'), arguments=s_json_text(s_get('tc', '$.function.arguments', 'variant')))})"
    )
    content = s_get(m, "$.content", "variant")
    result = f"array({s_part(repr('tool_result'), text=s_text_of(content, 'otp'), call_id=s_get(m, '$.tool_call_id'))})"
    parts = f"CASE WHEN {s_get(m, '$.role')} = 'tool' THEN {result} ELSE concat({s_content_parts(content, 'op')}, {tool_calls}) END"
    return f"transform({s_arr(body, '$.messages')}, {m} -> {s_message(s_role(m), parts)})"


def s_claude_messages(body: str) -> str:
    system = s_get(body, "$.system", "variant")
    sys_parts = f"CASE WHEN {system} IS NOT NULL AND NOT coalesce(schema_of_variant({system}) = 'NULL', false) THEN {s_content_parts(system, 'cs')} ELSE {EMPTY_PARTS} END"
    msgs = f"transform({s_arr(body, '$.messages')}, cm -> {s_message(s_role('cm'), s_content_parts(s_get('cm', '$.content', 'variant'), 'cp'))})"
    return f"concat({s_system_message(sys_parts)}, {msgs})"


def s_responses_item(it: str) -> str:
    t = s_get(it, "$.type")
    call = s_part(
        repr("tool_call"),
        call_id=f"coalesce({s_get(it, '$.call_id')}, {s_get(it, '$.id')})",
        tool_name=s_get(it, "$.name"),
        arguments=s_json_text(f"coalesce({s_get(it, '$.arguments', 'variant')}, {s_get(it, '$.input', 'variant')})"),
    )
    output = s_part(repr("tool_result"), text=s_json_text(s_get(it, "$.output", "variant")), call_id=s_get(it, "$.call_id"))
    summary = f"array_join(transform({s_arr(it, '$.summary')}, rs -> coalesce({s_get('rs', '$.text')}, '')), '\\n')"
    parts = (
        f"CASE WHEN {t} IN ('function_call', 'custom_tool_call') THEN array({call}) "
        f"WHEN {t} IN ('function_call_output', 'custom_tool_call_output') THEN array({output}) "
        f"WHEN {t} = 'reasoning' THEN array({s_part(repr('thinking'), text=summary)}) "
        f"ELSE {s_content_parts(s_get(it, '$.content', 'variant'), 'ip')} END"
    )
    return s_message(s_role(it), parts)


def s_responses_messages(body: str) -> str:
    instructions = s_get(body, "$.instructions")
    sys_parts = f"CASE WHEN {instructions} IS NOT NULL THEN array({s_part(repr('text'), text=instructions)}) ELSE {EMPTY_PARTS} END"
    inp = s_get(body, "$.input", "variant")
    user_text = s_message(repr("user"), "array(" + s_part(repr("text"), text=s_get(inp, "$")) + ")")
    items = (
        f"CASE WHEN {s_is_string(inp)} THEN array({user_text}) "
        f"ELSE transform({s_arr(inp)}, ri -> {s_responses_item('ri')}) END"
    )
    return f"concat({s_system_message(sys_parts)}, {items})"


def s_gemini_parts(parts: str, lv: str) -> str:
    thought = f"coalesce({s_get(lv, '$.thought', 'boolean')}, false)"
    one = (
        f"CASE WHEN {s_get(lv, '$.functionCall', 'variant')} IS NOT NULL THEN "
        f"{s_part(repr('tool_call'), tool_name=s_get(lv, '$.functionCall.name'), arguments=s_json_text(s_get(lv, '$.functionCall.args', 'variant')))} "
        f"WHEN {s_get(lv, '$.functionResponse', 'variant')} IS NOT NULL THEN "
        f"{s_part(repr('tool_result'), text=s_json_text(s_get(lv, '$.functionResponse.response', 'variant')), tool_name=s_get(lv, '$.functionResponse.name'))} "
        f"WHEN {s_get(lv, '$.inlineData', 'variant')} IS NOT NULL THEN {s_part(repr('image'), mime=s_get(lv, '$.inlineData.mimeType'), data=s_get(lv, '$.inlineData.data'))} "
        f"WHEN {s_get(lv, '$.fileData', 'variant')} IS NOT NULL THEN {s_part(repr('image'), mime=s_get(lv, '$.fileData.mimeType'), data=s_get(lv, '$.fileData.fileUri'))} "
        f"WHEN {thought} THEN {s_part(repr('thinking'), text=s_get(lv, '$.text'))} "
        f"ELSE {s_part(repr('text'), text=s_get(lv, '$.text'))} END"
    )
    return f"transform({s_arr(parts)}, {lv} -> {one})"


def s_gemini_messages(body: str) -> str:
    sys_parts = s_gemini_parts(s_get(body, "$.systemInstruction.parts", "variant"), "gsp")
    msgs = f"transform({s_arr(body, '$.contents')}, gc -> {s_message(s_role('gc'), s_gemini_parts(s_get('gc', '$.parts', 'variant'), 'gp'))})"
    return f"concat({s_system_message(sys_parts)}, {msgs})"


def s_interactions_messages(body: str) -> str:
    system = s_get(body, "$.system_instruction", "variant")
    sys_text = f"CASE WHEN {s_is_string(system)} THEN {s_get(system, '$')} ELSE {s_text_of(s_get(system, '$.parts', 'variant'), 'isp')} END"
    sys_parts = f"CASE WHEN ({sys_text}) IS NOT NULL THEN array({s_part(repr('text'), text=sys_text)}) ELSE {EMPTY_PARTS} END"
    inp = s_get(body, "$.input", "variant")
    s = "st"
    t = s_get(s, "$.type")
    role = f"CASE WHEN {t} = 'user_input' THEN 'user' WHEN {t} = 'model_output' THEN 'assistant' ELSE {s_role(s)} END"
    cid = f"coalesce({s_get(s, '$.call_id')}, {s_get(s, '$.id')})"
    call = s_part(repr("tool_call"), call_id=cid, tool_name=s_get(s, "$.name"), arguments=s_json_text(s_get(s, "$.arguments", "variant")))
    result = s_part(
        repr("tool_result"),
        text=f"coalesce({s_json_text(s_get(s, '$.result', 'variant'))}, {s_text_of(s_get(s, '$.content', 'variant'), 'srp')})",
        call_id=cid,
        tool_name=s_get(s, "$.name"),
    )
    parts = (
        f"CASE WHEN {t} IN ('function_call', 'tool_call') THEN array({call}) "
        f"WHEN {t} IN ('function_result', 'tool_result') THEN array({result}) "
        f"ELSE {s_content_parts(s_get(s, '$.content', 'variant'), 'sp')} END"
    )
    steps = (
        f"CASE WHEN {s_is_string(inp)} THEN array({s_message(repr('user'), 'array(' + s_part(repr('text'), text=s_get(inp, '$')) + ')')}) "
        f"ELSE transform({s_arr(inp)}, {s} -> {s_message(role, parts)}) END"
    )
    return f"concat({s_system_message(sys_parts)}, {steps})"


def request_messages_sql(v: str = "v", fmt: str = "format") -> str:
    body_g = f"CASE WHEN {fmt} = 'antigravity' THEN {s_get(v, '$.request', 'variant')} ELSE {v} END"
    return (
        f"CASE WHEN {fmt} = 'openai' THEN {s_openai_messages(v)} "
        f"WHEN {fmt} = 'claude' THEN {s_claude_messages(v)} "
        f"WHEN {fmt} IN ('openai-response', 'codex') THEN {s_responses_messages(v)} "
        f"WHEN {fmt} IN ('gemini', 'antigravity') THEN {s_gemini_messages(body_g)} "
        f"WHEN {fmt} = 'interactions' THEN {s_interactions_messages(v)} END"
    )


_EXPR_CACHE: dict = {}


def cached_expr(sql: str) -> Column:
    """``F.expr(sql)``, parsed once per Spark context; large expressions are reused."""
    from pyspark import SparkContext

    key = (id(SparkContext._active_spark_context), sql)
    if key not in _EXPR_CACHE:
        _EXPR_CACHE[key] = F.expr(sql)
    return _EXPR_CACHE[key]


def request_messages(v: str = "v", fmt: str = "format") -> Column:
    """array<struct<role, parts>> of a request in any of the seven formats.

    ``v`` names the parsed payload column and ``fmt`` the format column.
    """
    return cached_expr(request_messages_sql(v, fmt))
