"""Every rule for lost settings, on request bodies made up for the tests."""

import json

from switchyard.operators.conversion import conversion_losses

TOOLS = {"tools": [{"name": "f"}]}
FULL = {
    "openai": {"temperature": 1, "top_p": 0.5, "top_k": 3, "max_tokens": 9, "tool_choice": "none", **TOOLS},
    "claude": {"temperature": 1, "top_p": 0.5, "top_k": 3, "max_tokens": 9, "tool_choice": {"type": "none"}, **TOOLS},
    "openai-response": {"temperature": 1, "top_p": 0.5, "top_k": 3, "max_output_tokens": 9, "tool_choice": "none", **TOOLS},
    "gemini": {"generationConfig": {"temperature": 1, "topP": 0.5, "topK": 3, "maxOutputTokens": 9}, "toolConfig": {"functionCallingConfig": {"mode": "NONE"}}, **TOOLS},
    "interactions": {"generation_config": {"temperature": 1, "top_p": 0.5, "top_k": 3, "max_output_tokens": 9, "tool_choice": "none"}, **TOOLS},
}


def _shares(spark, bodies):
    rows = [(f, b if isinstance(b, str) else json.dumps(b)) for f, b in bodies]
    got = conversion_losses(spark.createDataFrame(rows, "format string, payload string")).collect()
    return {(r.source, r.target): tuple(r)[2:] for r in got}


def test_full_requests_lose_what_each_target_lacks(spark):
    got = _shares(spark, FULL.items())
    assert len(got) == 26 and all(n == 1 for n, *_ in got.values())
    sampling = {r for r, s in got.items() if s[1]}
    assert sampling == {
        ("openai", "claude"), ("openai", "codex"), ("openai", "interactions"), ("claude", "openai"), ("claude", "codex"), ("claude", "interactions"),
        ("openai-response", "claude"), ("openai-response", "codex"), ("openai-response", "openai"), ("openai-response", "interactions"),
        ("gemini", "claude"), ("gemini", "codex"), ("interactions", "claude"), ("interactions", "codex"),
    }
    limit = {r for r, s in got.items() if s[2]}
    assert limit == {("openai", "codex"), ("claude", "codex"), ("claude", "gemini"), ("openai-response", "codex"), ("openai-response", "interactions"), ("gemini", "codex")}
    choice = {r for r, s in got.items() if s[3]}
    assert choice == {
        ("openai", "claude"), ("openai", "gemini"), ("claude", "openai"), ("claude", "interactions"), ("openai-response", "claude"),
        ("openai-response", "gemini"), ("openai-response", "antigravity"), ("gemini", "interactions"), ("interactions", "claude"),
    }
    assert {r for r, s in got.items() if s[4]} == sampling | limit | choice


def test_missing_settings_get_defaults_and_shares_count_repeats(spark):
    null = {"temperature": None, "tool_choice": None, "max_tokens": None}
    got = _shares(spark, [("openai", null), ("openai", null), ("openai", {"max_tokens": 1, "tool_choice": "none"}), ("openai", "{cut"), ("claude", {"top_p": 1, **TOOLS}), ("codex", {})])
    assert got["openai", "claude"] == (3, 0, 2 / 3, 0, 2 / 3)
    assert got["openai", "codex"] == (3, 0, 1 / 3, 0, 1 / 3)
    assert got["claude", "openai"] == (1, 0, 0, 0, 0) and got["claude", "codex"] == (1, 1, 0, 1, 1)
