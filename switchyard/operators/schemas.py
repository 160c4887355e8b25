"""Tool schema lowering and rule-based body edits.

Both need recursive JSON edits, which run as small Python helpers in Arrow
batches: schemas only once per distinct schema (then joined back by hash),
payload rules only on rows a rule selects (the rest pass through untouched).
"""

from __future__ import annotations

import fnmatch
import json
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.operators.conversations import tool_declarations
from switchyard.session import ship_package

# Keywords a Gemini function schema does not accept; they become description hints.
GEMINI_HINT_KEYS = ("minLength", "maxLength", "exclusiveMinimum", "exclusiveMaximum", "pattern", "minItems", "maxItems", "uniqueItems", "format", "default", "examples", "$ref")
# Keywords dropped without a trace.
GEMINI_DROP_KEYS = ("$schema", "$id", "$defs", "definitions", "additionalProperties", "unevaluatedProperties", "$comment", "title", "readOnly", "writeOnly")


def _lower_gemini(node):
    if isinstance(node, list):
        return [_lower_gemini(n) for n in node]
    if not isinstance(node, dict):
        return node
    node = dict(node)
    if "allOf" in node:
        merged = {}
        for part in node.pop("allOf") or []:
            part = _lower_gemini(part) if isinstance(part, dict) else {}
            props = merged.setdefault("properties", {})
            props.update(part.get("properties", {}))
            merged["required"] = sorted(set(merged.get("required", [])) | set(part.get("required", [])))
            for k, v in part.items():
                if k not in ("properties", "required"):
                    merged.setdefault(k, v)
        if not merged.get("required"):
            merged.pop("required", None)
        node = {**merged, **node}
    for union in ("anyOf", "oneOf"):
        if union in node:
            options = [o for o in node.pop(union) or [] if isinstance(o, dict) and o.get("type") != "null"]
            rank = {"object": 0, "array": 1}
            options.sort(key=lambda o: rank.get(o.get("type"), 2))
            if options:
                node = {**_lower_gemini(options[0]), **{k: v for k, v in node.items()}}
    if "const" in node:
        node["enum"] = [node.pop("const")]
    hints = [f"{k}: {json.dumps(node[k], sort_keys=True)}" for k in GEMINI_HINT_KEYS if k in node]
    for k in GEMINI_HINT_KEYS + GEMINI_DROP_KEYS:
        node.pop(k, None)
    if hints:
        node["description"] = (node.get("description", "") + " (" + "; ".join(hints) + ")").strip()
    if isinstance(node.get("type"), list):
        types = [t for t in node["type"] if t != "null"]
        node["type"] = types[0] if types else "string"
    for key in ("properties",):
        if isinstance(node.get(key), dict):
            node[key] = {k: _lower_gemini(v) for k, v in node[key].items()}
    if "items" in node:
        node["items"] = _lower_gemini(node["items"])
    return node


def _lower_claude(node):
    if not isinstance(node, dict):
        return node
    node = dict(node)
    for union in ("anyOf", "oneOf"):
        if union in node and node.get("type") in (None, "object"):
            props, required = {}, set()
            for o in node.pop(union) or []:
                if isinstance(o, dict):
                    props.update(o.get("properties", {}))
                    required |= set(o.get("required", []))
            node.setdefault("properties", {}).update(props)
            node["type"] = "object"
            if required:
                node["required"] = sorted(required)
    node.setdefault("type", "object")
    return node


def lower_schema(text: str | None, target: str) -> str | None:
    """A JSON Schema lowered to what ``target`` accepts (None when unparseable)."""
    if text is None:
        return None
    try:
        schema = json.loads(text)
    except ValueError:
        return None
    out = _lower_gemini(schema) if target == "gemini" else _lower_claude(schema)
    return json.dumps(out, sort_keys=True, separators=(",", ":"))


def clean_tool_schemas(requests: DataFrame, targets=("gemini", "claude")) -> DataFrame:
    """Declared tool schemas lowered per target; each distinct schema is lowered once."""
    ship_package(requests.sparkSession)
    decls = tool_declarations(requests).withColumn("h", F.sha2(F.coalesce("parameters", F.lit("")), 256))
    distinct = decls.groupBy("h").agg(F.first("parameters").alias("parameters"))

    @F.pandas_udf("array<struct<target:string,schema:string>>")
    def lower(params: pd.Series) -> pd.Series:
        return pd.Series([[{"target": t, "schema": lower_schema(p, t)} for t in targets] for p in params])

    lowered = distinct.select("h", F.explode(lower(F.col("parameters"))).alias("x"))
    return decls.join(lowered, "h").select(
        "request_id", "name", F.col("x.target").alias("target"), F.col("parameters").alias("original"), F.col("x.schema").alias("schema"),
        (F.col("x.schema") != F.to_json(F.try_parse_json("parameters"))).alias("changed"),
    )


def _set_path(doc: dict, path: str, value, only_missing: bool) -> bool:
    keys = path.split(".")
    cur = doc
    for k in keys[:-1]:
        nxt = cur.get(k)
        if not isinstance(nxt, dict):
            if only_missing and k in cur:
                return False
            nxt = {}
            cur[k] = nxt
        cur = nxt
    if only_missing and keys[-1] in cur:
        return False
    cur[keys[-1]] = value
    return True


def _delete_path(doc: dict, path: str) -> bool:
    keys = path.split(".")
    cur = doc
    for k in keys[:-1]:
        cur = cur.get(k) if isinstance(cur, dict) else None
        if not isinstance(cur, dict):
            return False
    return cur.pop(keys[-1], None) is not None


def _read_path(doc, path: str):
    """The value at a dotted path (list positions are numbers), None if there is none."""
    for key in path.split("."):
        if isinstance(doc, list) and key.isdigit() and int(key) < len(doc):
            doc = doc[int(key)]
        elif isinstance(doc, dict):
            doc = doc.get(key)
        else:
            return None
    return doc


def rule_matches(rule: dict, model: str, fmt: str, headers: dict, doc: dict) -> bool:
    """Whether all conditions of a rule hold.

    ``models`` and the values of ``headers`` are wildcard patterns; ``match`` and
    ``not_match`` compare the body's values at paths, ``exist`` and ``not_exist``
    ask whether paths hold a value other than null.
    """
    if "models" in rule and not fnmatch.fnmatchcase((model or "").lower(), rule["models"].lower()):
        return False
    if "protocol" in rule and fmt != rule["protocol"]:
        return False
    for name, want in rule.get("headers", {}).items():
        values = {k.lower(): v for k, v in (headers or {}).items()}.get(name.lower()) or []
        if not any(fnmatch.fnmatchcase(val, want) for val in values):
            return False
    return (
        all(_read_path(doc, path) == value for path, value in rule.get("match", {}).items())
        and not any(_read_path(doc, path) == value for path, value in rule.get("not_match", {}).items())
        and all(_read_path(doc, path) is not None for path in rule.get("exist", []))
        and all(_read_path(doc, path) is None for path in rule.get("not_exist", []))
    )


def apply_rules(payload: str, model: str, fmt: str, headers: dict, rules: list[dict]):
    """Edit one body: defaults fill missing paths (first rule wins), then
    overrides (last wins), then deletions; later rules see earlier edits."""
    try:
        doc = json.loads(payload)
    except (TypeError, ValueError):
        return None, []
    if not isinstance(doc, dict):
        return None, []
    applied = [i for i, r in enumerate(rules) if rule_matches(r, model, fmt, headers, doc)]
    for i in applied:
        for path, value in rules[i].get("defaults", {}).items():
            _set_path(doc, path, value, only_missing=True)
    for i in applied:
        for path, value in rules[i].get("overrides", {}).items():
            _set_path(doc, path, value, only_missing=False)
    for i in applied:
        for path in rules[i].get("delete", []):
            _delete_path(doc, path)
    return json.dumps(doc, separators=(",", ":")), applied


# Request bodies that one task edits at a time.
EDITED_AT_ONCE = 200


def edit_bodies(batches: Iterator[pa.RecordBatch], rules: list[dict]) -> Iterator[pa.RecordBatch]:
    """Edited rows with the ``rules`` applied; only a few of the long bodies are held as Python values at a time."""
    for batch in (b.slice(at, EDITED_AT_ONCE) for b in batches for at in range(0, len(b), EDITED_AT_ONCE)):
        bodies, applied = [], []
        for fmt, model, body, headers in zip(*(batch.column(c).to_pylist() for c in ("format", "model", "payload", "headers"))):
            new, by = apply_rules(body, model, fmt, dict(headers or []), rules)
            bodies.append(new if by and new is not None else body)
            applied.append(by)
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("request_id", "format", "model")), pa.array(bodies, pa.string()), pa.array(applied, pa.list_(pa.int32()))],
            ["request_id", "format", "model", "payload", "rules"],
        )


def apply_payload_rules(requests: DataFrame, rules: list[dict]) -> DataFrame:
    """Bodies edited by the configured rules; rows no rule can select are not sent to Python."""
    ship_package(requests.sparkSession)
    possible = F.lit(False)
    for r in rules:
        cond = F.lit(True)
        if "models" in r:
            import re

            rx = "^" + ".*".join(re.escape(p) for p in r["models"].lower().split("*")) + "$"
            cond = cond & F.lower(F.col("model")).rlike(rx)
        if "protocol" in r:
            cond = cond & (F.col("format") == r["protocol"])
        possible = possible | cond

    candidates = requests.filter(possible).select("request_id", "format", "model", "payload", "headers")
    edited = candidates.mapInArrow(lambda batches: edit_bodies(batches, rules), "request_id string, format string, model string, payload string, rules array<int>")
    edited = edited.withColumn("changed", F.size("rules") > 0)
    untouched = requests.filter(~possible).select("request_id", "format", "model", "payload", F.array().cast("array<int>").alias("rules"), F.lit(False).alias("changed"))
    return edited.unionByName(untouched)
