"""Writers of request bodies in each wire format, from the neutral message form.

The neutral form is the parser's ``messages`` (role and typed parts) plus the
request's sampling, stop, tool, tool-choice and reasoning settings.  Each
writer is Spark SQL text producing a struct that ``to_json`` renders as the
target body; fields left null are omitted.  Tool schemas and call arguments
travel as variants so they render as nested JSON.
"""

from __future__ import annotations

from switchyard.functions.payloads import s_arr, s_get, s_is_string


def _nonempty(x: str) -> str:
    """The array, or null when it is empty (so the field is left out)."""
    return f"CASE WHEN size({x}) > 0 THEN {x} END"


def _role(m: str = "m") -> str:
    """Neutral role, with role-less call and reasoning items treated as the assistant's."""
    return (
        f"CASE WHEN {m}.role IS NULL AND exists({m}.parts, p -> p.kind IN ('tool_call', 'thinking')) THEN 'assistant' "
        f"WHEN {m}.role IS NULL AND exists({m}.parts, p -> p.kind = 'tool_result') THEN 'tool' ELSE {m}.role END"
    )


def _gem(v: str, fmt: str) -> str:
    return f"CASE WHEN {fmt} = 'antigravity' THEN {s_get(v, '$.request', 'variant')} ELSE {v} END"


def settings_sql(v: str = "v", fmt: str = "format") -> dict[str, str]:
    """Neutral sampling, limit, stop, stream and tool-choice settings of a body."""
    g = _gem(v, fmt)
    gen = f"{s_get(g, '$.generationConfig', 'variant')}"
    is_gem = f"{fmt} IN ('gemini', 'antigravity')"
    stop_v = f"CASE WHEN {fmt} = 'claude' THEN {s_get(v, '$.stop_sequences', 'variant')} WHEN {is_gem} THEN {s_get(gen, '$.stopSequences', 'variant')} ELSE {s_get(v, '$.stop', 'variant')} END"
    choice = s_get(v, "$.tool_choice", "variant")
    choice_mode = (
        f"CASE WHEN {is_gem} THEN lower({s_get(g, '$.toolConfig.functionCallingConfig.mode')}) "
        f"WHEN {fmt} = 'claude' THEN {s_get(choice, '$.type')} "
        f"WHEN {s_is_string(choice)} THEN {s_get(choice, '$')} "
        f"ELSE {s_get(choice, '$.type')} END"
    )
    mode = (
        f"CASE WHEN ({choice_mode}) IN ('any', 'required') THEN 'required' "
        f"WHEN ({choice_mode}) IN ('tool', 'function') THEN 'tool' "
        f"WHEN ({choice_mode}) IN ('none', 'auto') THEN ({choice_mode}) END"
    )
    name = (
        f"coalesce({s_get(choice, '$.function.name')}, {s_get(choice, '$.name')}, "
        f"{s_get(g, '$.toolConfig.functionCallingConfig.allowedFunctionNames[0]')})"
    )
    return {
        "temperature": f"CASE WHEN {is_gem} THEN {s_get(gen, '$.temperature', 'double')} ELSE {s_get(v, '$.temperature', 'double')} END",
        "top_p": f"CASE WHEN {is_gem} THEN {s_get(gen, '$.topP', 'double')} ELSE {s_get(v, '$.top_p', 'double')} END",
        "max_tokens": (
            f"CASE WHEN {is_gem} THEN {s_get(gen, '$.maxOutputTokens', 'bigint')} "
            f"WHEN {fmt} IN ('openai-response', 'codex') THEN {s_get(v, '$.max_output_tokens', 'bigint')} "
            f"ELSE coalesce({s_get(v, '$.max_tokens', 'bigint')}, {s_get(v, '$.max_completion_tokens', 'bigint')}) END"
        ),
        "stop": f"CASE WHEN {s_is_string(stop_v)} THEN array({s_get(stop_v, '$')}) ELSE {s_get(stop_v, '$', 'array<string>')} END",
        "stream": s_get(v, "$.stream", "boolean"),
        "choice_mode": mode,
        "choice_name": name,
    }


def tools_sql(v: str = "v", fmt: str = "format") -> str:
    """array<struct<name, description, parameters variant>> of declared tools."""
    g = _gem(v, fmt)
    generic = (
        f"transform({s_arr(v, '$.tools')}, t -> named_struct("
        f"'name', CASE WHEN coalesce({s_get('t', '$.namespace')}, '') <> '' THEN concat({s_get('t', '$.namespace')}, '__', coalesce({s_get('t', '$.name')}, {s_get('t', '$.function.name')})) "
        f"ELSE coalesce({s_get('t', '$.name')}, {s_get('t', '$.function.name')}) END, "
        f"'description', coalesce({s_get('t', '$.description')}, {s_get('t', '$.function.description')}), "
        f"'parameters', CASE WHEN {s_get('t', '$.type')} = 'custom' THEN parse_json('{{\"type\":\"object\",\"properties\":{{\"input\":{{\"type\":\"string\"}}}},\"required\":[\"input\"]}}') "
        f"ELSE coalesce({s_get('t', '$.parameters', 'variant')}, {s_get('t', '$.function.parameters', 'variant')}, {s_get('t', '$.input_schema', 'variant')}) END))"
    )
    gemini = (
        f"flatten(transform({s_arr(g, '$.tools')}, t -> transform({s_arr('t', '$.functionDeclarations')}, d -> named_struct("
        f"'name', {s_get('d', '$.name')}, 'description', {s_get('d', '$.description')}, "
        f"'parameters', coalesce({s_get('d', '$.parameters', 'variant')}, {s_get('d', '$.parametersJsonSchema', 'variant')})))))"
    )
    return f"filter(CASE WHEN {fmt} IN ('gemini', 'antigravity') THEN {gemini} ELSE {generic} END, x -> x.name IS NOT NULL)"


def _system_text(messages: str) -> str:
    return (
        f"nullif(array_join(transform(filter({messages}, m -> m.role = 'system'), "
        f"m -> array_join(transform(filter(m.parts, p -> p.kind = 'text'), p -> coalesce(p.text, '')), '\\n')), '\\n'), '')"
    )


def _turns(messages: str) -> str:
    """Non-system messages with empty text parts removed (targets reject empty text blocks)."""
    return (
        f"transform(filter({messages}, m -> m.role IS NULL OR m.role <> 'system'), "
        f"m -> named_struct('role', m.role, 'parts', filter(m.parts, p -> NOT (p.kind = 'text' AND coalesce(p.text, '') = ''))))"
    )


def _data_url(p: str) -> str:
    return f"CASE WHEN {p}.data LIKE 'data:%' OR {p}.data LIKE 'http%' THEN {p}.data ELSE concat('data:', coalesce({p}.mime, 'application/octet-stream'), ';base64,', {p}.data) END"


def _args_variant(p: str) -> str:
    return f"coalesce(try_parse_json({p}.arguments), parse_json('{{}}'))"


def openai_body(messages: str, tools: str, s: dict[str, str], model: str, reasoning_level: str) -> str:
    """Chat Completions body."""
    content = (
        f"transform(filter(m.parts, p -> p.kind IN ('text', 'image')), p -> CASE WHEN p.kind = 'text' "
        f"THEN named_struct('type', 'text', 'text', coalesce(p.text, ''), 'image_url', cast(null as struct<url:string>)) "
        f"ELSE named_struct('type', 'image_url', 'text', cast(null as string), 'image_url', named_struct('url', {_data_url('p')})) END)"
    )
    calls = (
        "transform(filter(m.parts, p -> p.kind = 'tool_call'), p -> named_struct('id', p.call_id, 'type', 'function', "
        "'function', named_struct('name', p.tool_name, 'arguments', coalesce(p.arguments, '{}'))))"
    )
    msg_type = (
        "struct<role:string,content:array<struct<type:string,text:string,image_url:struct<url:string>>>,"
        "tool_calls:array<struct<id:string,type:string,function:struct<name:string,arguments:string>>>,"
        "tool_call_id:string,reasoning_content:string>"
    )
    results = (
        "transform(filter(m.parts, p -> p.kind = 'tool_result'), p -> named_struct('role', 'tool', "
        "'content', array(named_struct('type', 'text', 'text', coalesce(p.text, ''), 'image_url', cast(null as struct<url:string>))), "
        "'tool_calls', cast(null as array<struct<id:string,type:string,function:struct<name:string,arguments:string>>>), "
        "'tool_call_id', p.call_id, 'reasoning_content', cast(null as string)))"
    )
    main = (
        f"named_struct('role', CASE WHEN ({_role()}) = 'tool' THEN 'tool' ELSE coalesce({_role()}, 'user') END, 'content', {content}, "
        f"'tool_calls', {_nonempty(calls)}, 'tool_call_id', cast(null as string), "
        f"'reasoning_content', nullif(array_join(transform(filter(m.parts, p -> p.kind = 'thinking'), p -> coalesce(p.text, '')), ''), ''))"
    )
    per_msg = (
        f"concat({results}, CASE WHEN size(filter(m.parts, p -> p.kind IN ('text', 'image', 'tool_call', 'thinking'))) > 0 "
        f"THEN array({main}) ELSE cast(array() as array<{msg_type}>) END)"
    )
    system = _system_text(messages)
    sys_msg = (
        f"CASE WHEN {system} IS NOT NULL THEN array(named_struct('role', 'system', 'content', array(named_struct('type', 'text', 'text', {system}, "
        f"'image_url', cast(null as struct<url:string>))), 'tool_calls', cast(null as array<struct<id:string,type:string,function:struct<name:string,arguments:string>>>), "
        f"'tool_call_id', cast(null as string), 'reasoning_content', cast(null as string))) ELSE cast(array() as array<{msg_type}>) END"
    )
    msgs = f"concat({sys_msg}, flatten(transform({_turns(messages)}, m -> {per_msg})))"
    tool_list = _nonempty(f"transform({tools}, t -> named_struct('type', 'function', 'function', named_struct('name', t.name, 'description', t.description, 'parameters', t.parameters)))")
    choice = (
        f"CASE WHEN {s['choice_mode']} = 'tool' THEN to_variant_object(named_struct('type', 'function', 'function', named_struct('name', {s['choice_name']}))) "
        f"WHEN {s['choice_mode']} IS NOT NULL THEN cast({s['choice_mode']} as variant) END"
    )
    return (
        f"named_struct('model', {model}, 'messages', {msgs}, 'tools', {tool_list}, 'tool_choice', {choice}, "
        f"'temperature', {s['temperature']}, 'top_p', {s['top_p']}, 'max_tokens', {s['max_tokens']}, 'stop', {s['stop']}, "
        f"'stream', {s['stream']}, 'reasoning_effort', {reasoning_level})"
    )


CLAUDE_DEFAULT_MAX_TOKENS = 32000
CLAUDE_BLOCK = (
    "struct<type:string,text:string,thinking:string,id:string,name:string,input:variant,tool_use_id:string,"
    "content:string,source:struct<type:string,media_type:string,data:string,url:string>>"
)


def claude_body(messages: str, tools: str, s: dict[str, str], model: str, budget: str) -> str:
    """Messages API body: system lifted, tool results as user blocks, turns merged by role."""
    block = (
        "named_struct('type', CASE p.kind WHEN 'tool_call' THEN 'tool_use' WHEN 'tool_result' THEN 'tool_result' ELSE p.kind END, "
        "'text', CASE WHEN p.kind = 'text' THEN coalesce(p.text, '') END, "
        "'thinking', CASE WHEN p.kind = 'thinking' THEN coalesce(p.text, '') END, "
        "'id', CASE WHEN p.kind = 'tool_call' THEN p.call_id END, "
        "'name', CASE WHEN p.kind = 'tool_call' THEN p.tool_name END, "
        f"'input', CASE WHEN p.kind = 'tool_call' THEN {_args_variant('p')} END, "
        "'tool_use_id', CASE WHEN p.kind = 'tool_result' THEN p.call_id END, "
        "'content', CASE WHEN p.kind = 'tool_result' THEN coalesce(p.text, '') END, "
        "'source', CASE WHEN p.kind = 'image' THEN CASE WHEN p.data LIKE 'http%' THEN named_struct('type', 'url', 'media_type', cast(null as string), 'data', cast(null as string), 'url', p.data) "
        "ELSE named_struct('type', 'base64', 'media_type', p.mime, 'data', regexp_replace(p.data, '^data:[^,]*,', ''), 'url', cast(null as string)) END END)"
    )
    turn = (
        f"named_struct('role', CASE WHEN ({_role()}) = 'assistant' THEN 'assistant' ELSE 'user' END, "
        f"'content', transform(filter(m.parts, p -> p.kind IN ('text', 'thinking', 'image', 'tool_call', 'tool_result')), p -> {block}))"
    )
    turns = f"filter(transform({_turns(messages)}, m -> {turn}), t -> size(t.content) > 0)"
    mtype = f"array<struct<role:string,content:array<{CLAUDE_BLOCK}>>>"
    merged = (
        f"aggregate({turns}, cast(array() as {mtype}), (acc, t) -> CASE WHEN size(acc) > 0 AND element_at(acc, -1).role = t.role "
        f"THEN concat(slice(acc, 1, size(acc) - 1), array(named_struct('role', t.role, 'content', concat(element_at(acc, -1).content, t.content)))) "
        f"ELSE concat(acc, array(t)) END)"
    )
    tool_list = _nonempty(f"transform({tools}, t -> named_struct('name', t.name, 'description', t.description, 'input_schema', coalesce(t.parameters, parse_json('{{\"type\":\"object\"}}'))))")
    choice = (
        f"CASE WHEN {s['choice_mode']} = 'required' THEN named_struct('type', 'any', 'name', cast(null as string)) "
        f"WHEN {s['choice_mode']} = 'tool' THEN named_struct('type', 'tool', 'name', {s['choice_name']}) "
        f"WHEN {s['choice_mode']} IN ('auto', 'none') THEN named_struct('type', {s['choice_mode']}, 'name', cast(null as string)) END"
    )
    thinking = f"CASE WHEN {budget} > 0 THEN named_struct('type', 'enabled', 'budget_tokens', {budget}) END"
    return (
        f"named_struct('model', {model}, 'max_tokens', coalesce({s['max_tokens']}, {CLAUDE_DEFAULT_MAX_TOKENS}), "
        f"'system', {_system_text(messages)}, 'messages', {merged}, 'tools', {tool_list}, 'tool_choice', {choice}, "
        f"'temperature', CASE WHEN format = 'claude' THEN {s['temperature']} END, 'top_p', {s['top_p']}, 'stop_sequences', {s['stop']}, "
        f"'stream', {s['stream']}, 'thinking', {thinking})"
    )


GEMINI_PART = (
    "struct<text:string,thought:boolean,inlineData:struct<mimeType:string,data:string>,fileData:struct<mimeType:string,fileUri:string>,"
    "functionCall:struct<name:string,args:variant>,functionResponse:struct<name:string,response:variant>>"
)


def gemini_body(messages: str, tools: str, s: dict[str, str], model: str, budget: str, wrap: bool = False) -> str:
    """generateContent body (wrapped under ``request`` for the Antigravity form)."""
    call_names = "flatten(transform(msgs_all, m -> transform(filter(m.parts, p -> p.kind = 'tool_call'), p -> named_struct('id', p.call_id, 'name', p.tool_name))))"
    part = (
        "named_struct('text', CASE WHEN p.kind IN ('text', 'thinking') THEN coalesce(p.text, '') END, "
        "'thought', CASE WHEN p.kind = 'thinking' THEN true END, "
        "'inlineData', CASE WHEN p.kind = 'image' AND p.data NOT LIKE 'http%' THEN named_struct('mimeType', p.mime, 'data', regexp_replace(p.data, '^data:[^,]*,', '')) END, "
        "'fileData', CASE WHEN p.kind = 'image' AND p.data LIKE 'http%' THEN named_struct('mimeType', p.mime, 'fileUri', p.data) END, "
        f"'functionCall', CASE WHEN p.kind = 'tool_call' THEN named_struct('name', p.tool_name, 'args', {_args_variant('p')}) END, "
        "'functionResponse', CASE WHEN p.kind = 'tool_result' THEN named_struct('name', coalesce(p.tool_name, "
        "element_at(filter(names, n -> n.id = p.call_id), 1).name, ''), 'response', "
        "coalesce(CASE WHEN schema_of_variant(try_parse_json(p.text)) LIKE 'OBJECT%' THEN try_parse_json(p.text) END, "
        "to_variant_object(named_struct('result', coalesce(p.text, ''))))) END)"
    )
    content = (
        f"named_struct('role', CASE WHEN ({_role()}) = 'assistant' THEN 'model' ELSE 'user' END, "
        f"'parts', transform(filter(m.parts, p -> p.kind IN ('text', 'thinking', 'image', 'tool_call', 'tool_result')), p -> {part}))"
    )
    system = _system_text(messages)
    tool_list = f"CASE WHEN size({tools}) > 0 THEN array(named_struct('functionDeclarations', transform({tools}, t -> named_struct('name', t.name, 'description', t.description, 'parameters', t.parameters)))) END"
    gen = (
        f"named_struct('temperature', {s['temperature']}, 'topP', {s['top_p']}, 'maxOutputTokens', {s['max_tokens']}, "
        f"'stopSequences', {s['stop']}, 'thinkingConfig', CASE WHEN {budget} IS NOT NULL THEN named_struct('thinkingBudget', {budget}) END)"
    )
    mode = f"CASE {s['choice_mode']} WHEN 'required' THEN 'ANY' WHEN 'tool' THEN 'ANY' WHEN 'none' THEN 'NONE' WHEN 'auto' THEN 'AUTO' END"
    tool_config = (
        f"CASE WHEN ({mode}) IS NOT NULL THEN named_struct('functionCallingConfig', named_struct('mode', {mode}, "
        f"'allowedFunctionNames', CASE WHEN {s['choice_mode']} = 'tool' THEN array({s['choice_name']}) END)) END"
    )
    contents_value = (
        f"filter(transform({_turns(messages)}, m -> {content.replace('names', call_names.replace('msgs_all', messages))}), c -> size(c.parts) > 0)"
    )
    body = (
        f"named_struct('contents', {contents_value}, "
        f"'systemInstruction', CASE WHEN {system} IS NOT NULL THEN named_struct('parts', array(named_struct('text', {system}))) END, "
        f"'tools', {tool_list}, 'toolConfig', {tool_config}, 'generationConfig', {gen})"
    )
    if wrap:
        return f"named_struct('model', {model}, 'request', {body})"
    return body


RESPONSES_ITEM = (
    "struct<type:string,role:string,content:array<struct<type:string,text:string,image_url:string>>,"
    "call_id:string,name:string,arguments:string,output:string>"
)


def responses_body(messages: str, tools: str, s: dict[str, str], model: str, reasoning_level: str, codex: bool = False) -> str:
    """Responses API body; the Codex form forces streaming, drops limits and sampling."""
    text_item = (
        f"named_struct('type', 'message', 'role', CASE WHEN ({_role()}) = 'assistant' THEN 'assistant' ELSE 'user' END, "
        "'content', transform(filter(m.parts, p -> p.kind IN ('text', 'image')), p -> named_struct("
        "'type', CASE WHEN p.kind = 'image' THEN 'input_image' WHEN m.role = 'assistant' THEN 'output_text' ELSE 'input_text' END, "
        f"'text', CASE WHEN p.kind = 'text' THEN coalesce(p.text, '') END, 'image_url', CASE WHEN p.kind = 'image' THEN {_data_url('p')} END)), "
        "'call_id', cast(null as string), 'name', cast(null as string), 'arguments', cast(null as string), 'output', cast(null as string))"
    )
    call_item = (
        "named_struct('type', 'function_call', 'role', cast(null as string), 'content', cast(null as array<struct<type:string,text:string,image_url:string>>), "
        "'call_id', p.call_id, 'name', p.tool_name, 'arguments', coalesce(p.arguments, '{}'), 'output', cast(null as string))"
    )
    out_item = (
        "named_struct('type', 'function_call_output', 'role', cast(null as string), 'content', cast(null as array<struct<type:string,text:string,image_url:string>>), "
        "'call_id', p.call_id, 'name', cast(null as string), 'arguments', cast(null as string), 'output', coalesce(p.text, ''))"
    )
    per_msg = (
        f"concat(transform(filter(m.parts, p -> p.kind = 'tool_result'), p -> {out_item}), "
        f"CASE WHEN size(filter(m.parts, p -> p.kind IN ('text', 'image'))) > 0 THEN array({text_item}) ELSE cast(array() as array<{RESPONSES_ITEM}>) END, "
        f"transform(filter(m.parts, p -> p.kind = 'tool_call'), p -> {call_item}))"
    )
    items = f"flatten(transform({_turns(messages)}, m -> {per_msg}))"
    system = _system_text(messages)
    tool_list = _nonempty(f"transform({tools}, t -> named_struct('type', 'function', 'name', t.name, 'description', t.description, 'parameters', t.parameters))")
    reasoning = f"CASE WHEN {reasoning_level} IS NOT NULL THEN named_struct('effort', {reasoning_level}) END"
    if codex:
        return (
            f"named_struct('model', {model}, 'instructions', {system}, 'input', {items}, 'tools', {tool_list}, "
            f"'stream', true, 'store', false, 'reasoning', {reasoning})"
        )
    return (
        f"named_struct('model', {model}, 'instructions', {system}, 'input', {items}, 'tools', {tool_list}, "
        f"'temperature', {s['temperature']}, 'top_p', {s['top_p']}, 'max_output_tokens', {s['max_tokens']}, "
        f"'stream', {s['stream']}, 'reasoning', {reasoning})"
    )
