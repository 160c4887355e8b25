"""Conversation repair against a search over all edits.  All turns are made up for these tests."""

import itertools
import random
import re
from collections import defaultdict
from hashlib import sha256

from switchyard.llm import dialogue
from switchyard.llm.dialogue import repair_conversations, transcript_digests

SOUND = re.compile(r"(s?(ua)+)?")


def _faults(turns):
    seen, faults = set(), []
    for role, text in turns:
        rest = text.strip(" \t\n\x0b\x0c\r")
        faults.append("b" if not rest else "d" if (role, text) in seen else "t" if rest[-1] not in ".!?" else "-")
        seen.add((role, text))
    return "".join(faults)


def _cheapest(turns):
    """Tries every sequence of edits with up to two new turns in each gap."""
    best = None
    options = [("D",)], [("K",), ("R", "user"), ("R", "assistant"), ("D",)]
    faults = _faults(turns)
    new = [seq for n in range(3) for seq in itertools.product(("user", "assistant"), repeat=n)]
    for edits in itertools.product(*(options[f not in "bd"] for f in faults)):
        for added in itertools.product(new, repeat=len(turns) + 1):
            cost, audit, lines = 0, "", []
            for i, roles in enumerate(added):
                cost, audit, lines = cost + 3 * len(roles), audit + "I" * len(roles), lines + [(r, "") for r in roles]
                if i == len(turns):
                    break
                (edit, *role), (old, text) = edits[i], turns[i]
                audit += edit
                cost += {"K": 0, "R": 3, "D": 4}[edit] + 3 * (edit != "D" and faults[i] == "t")
                if edit != "D":
                    lines.append((role[0] if role else old, text))
            if (best is None or (cost, audit) < best[:2]) and SOUND.fullmatch("".join(r[:1] or " " for r, _ in lines)):
                best = cost, audit, sha256("\n".join(f"{r}:{t}" for r, t in lines).encode()).hexdigest()
    return best


def _compare(spark, rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    plans, repaired = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    digests = {r.conv_id: r.sha256 for r in transcript_digests(repaired).collect()}
    found = {r.conv_id: r for r in plans.collect()}
    assert found.keys() == conversations.keys()
    for conv_id, turns in conversations.items():
        turns.sort()
        said = [t[2:] for t in turns]
        r, faults = found[conv_id], _faults(said)
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(faults.count, "bdt"))
        numbers = {t[1] for t in turns if t[0]}
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        roles = [role[:1] for role, _ in said]
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
        assert (r.cost, r.audit, digests.get(conv_id, sha256().hexdigest())) == _cheapest(said)


def _rows(rng, n, longest):
    roles, texts = ["user", "assistant", "user", "assistant", "system", "tool", None], ["Hi.", "Yes!", "no end", "Why? ", "", None, "Ünd…", "ok.\n"]
    for conv_id in range(n):
        for turn in range(rng.randint(1, longest)):
            yield conv_id, rng.choice([turn, turn, turn, turn * 2, None]), rng.choice(roles), rng.choice(texts)


def test_repairs_equal_a_search_over_all_edits(spark):
    rng = random.Random(5)
    _compare(spark, [*_rows(rng, 120, 3), (None, 0, "user", "Hi."), (None, 1, "assistant", "Yes.")])


def test_blocks_of_a_long_conversation_join_to_the_same_repair(spark, monkeypatch):
    rng = random.Random(6)
    rows = list(_rows(rng, 60, 40))
    read = lambda: {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))[0].collect()}
    whole = read()
    monkeypatch.setattr(dialogue, "BLOCK_TURNS", 3)
    assert read() == whole


def test_empty_table(spark):
    plans, repaired = repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert plans.collect() == repaired.collect() == transcript_digests(repaired).collect() == []
