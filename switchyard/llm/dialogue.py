"""Cheapest repair of damaged conversations.

A sound conversation has an optional system turn and then complete exchanges of
a user and an assistant turn.  Repairs are deductions: an item says that some
turns have been repaired and what may follow, and every edit deduces a further
item from it.  Knuth's agenda finalises items in the order of their value, the
pair of cost and audit, so the first value that an item gets is its best one.
Long conversations are cut into blocks of turns that are repaired in parallel,
for every state they may start in; a second agenda deduces the repair of the
whole from a repaired beginning and a repaired block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.session import materialize, ship_package

# Turn numbers that one block spans.
BLOCK_TURNS = 256
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

# What was kept last: nothing, the system turn, a user turn, an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {(NOTHING, "s"): SYSTEM, (USER, "a"): ASSISTANT} | {(now, "u"): USER for now in (NOTHING, SYSTEM, ASSISTANT)}
COMPLETE = (NOTHING, ASSISTANT)
BLANKS = " \t\n\x0b\x0c\r"

Value = tuple[int, str]
ITEMS = "array<struct<start:int,now:int,cost:long,audit:string>>"


def lightest(axioms: Iterable[tuple[Value, tuple]], deduce: Callable[[Value, tuple], Iterable[tuple[Value, tuple]]], goal: tuple | None = None) -> dict[tuple, Value]:
    """The best value of every item up to ``goal``, or of all without one.

    ``deduce`` gives what follows from a finished item.  It never gives a
    smaller value than the item's own, nor a better one for a worse item.
    """
    agenda, done = list(axioms), {}
    heapify(agenda)
    while agenda:
        value, item = heappop(agenda)
        if item in done:
            continue
        done[item] = value
        if item == goal:
            break
        for found in deduce(value, item):
            if found[1] not in done:
                heappush(agenda, found)
    return done


def expected(now: int) -> tuple[str, int]:
    """The role that a new or relabelled turn takes, and the state after it."""
    return ("assistant", ASSISTANT) if now == USER else ("user", USER)


def repair_block(initials: str, faults: str) -> list[dict]:
    """The best repair of a block of turns between every two states.

    ``initials`` has the first character of each turn's role, ``faults`` its
    fault: b(lank), d(uplicate), t(runcated) or a dash.
    """

    def edits(value: Value, item: tuple) -> Iterator[tuple[Value, tuple]]:
        (cost, audit), (at, start, now) = value, item
        _, then = expected(now)
        yield (cost + INSERT, audit + "I"), (at, start, then)
        if at == len(initials):
            return
        yield (cost + DELETE, audit + "D"), (at + 1, start, now)
        if faults[at] in "bd":
            return
        cost += TRUNCATED * (faults[at] == "t")
        yield (cost + REROLE, audit + "R"), (at + 1, start, then)
        if (now, initials[at]) in FOLLOWS:
            yield (cost, audit + "K"), (at + 1, start, FOLLOWS[now, initials[at]])

    done = lightest([((0, ""), (0, start, start)) for start in range(4)], edits)
    return [{"start": s, "now": q, "cost": c, "audit": a} for (at, s, q), (c, a) in done.items() if at == len(initials)]


def repair_whole(blocks: list[list[dict]]) -> Value:
    """Cost and audit of the best repair of consecutive blocks."""
    goal = (len(blocks) + 1, NOTHING)

    def join(value: Value, item: tuple) -> Iterator[tuple[Value, tuple]]:
        (cost, audit), (k, now) = value, item
        if k < len(blocks):
            for part in blocks[k]:
                if part["start"] == now:
                    yield (cost + part["cost"], audit + part["audit"]), (k + 1, part["now"])
        elif now in COMPLETE:
            yield value, goal

    return lightest([((0, ""), (0, NOTHING))], join, goal)[goal]


def after(edit: str, initial: str, now: int) -> int:
    """The state after an edit of a turn whose role begins with ``initial``."""
    return now if edit == "D" else FOLLOWS[now, initial] if edit == "K" else expected(now)[1]


def cut_audit(audit: str, blocks: list[str]) -> list[list]:
    """For every block of turns, given by their initials, the state it starts in and its part of the audit."""
    parts, at, now = [], 0, NOTHING
    for initials in blocks:
        first, start, turn = at, now, 0
        while turn < len(initials):
            now = after(audit[at], initials[turn], now)
            turn += audit[at] != "I"
            at += 1
        parts.append([start, audit[first:at]])
    parts[-1][1] += audit[at:]  # turns added at the end
    return parts


def _blocks(turns: DataFrame) -> DataFrame:
    """One row per conversation and block: its turns in order, each with its fault."""
    same = ["conv_id", "turn", "role", "text"]
    plain = turns.select("conv_id", F.col("turn").cast("long"), *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in same[2:]))
    rows = plain.groupBy(same).agg(F.count("*").alias("copies")).withColumn("key", F.md5(F.concat_ws("\0", "role", "text")))
    said = rows.groupBy(F.col("conv_id").alias("said_in"), F.col("key").alias("said")).agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("times"))
    again = (F.col("key") == F.col("said")) & F.col("conv_id").eqNullSafe(F.col("said_in"))
    found = rows.join(said.filter("times > 1"), again, "left").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    rest = F.rtrim(F.col("text"), F.lit(BLANKS))
    fault = (
        F.when(rest == "", "b")
        .when((F.col("copy") > 1) | (F.col("first").isNotNull() & ~F.col("turn").eqNullSafe(F.col("first.turn"))), "d")
        .when(~F.right(rest, F.lit(1)).isin(".", "!", "?"), "t")
        .otherwise("-")
    )
    block = F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(-(2**60))).alias("block")
    entry = F.struct("turn", "role", "text", "copy", fault.alias("fault"))
    return found.groupBy("conv_id", block).agg(F.sort_array(F.collect_list(entry)).alias("turns"))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair every conversation of ``turns`` (conv_id, turn, role, text) at the least cost.

    Turns are taken by number, those without one first, then by role and text.
    Keeping a turn costs 0, giving it another role 3, deleting it 4 and adding
    an empty one 3; a turn whose text does not end in ``.``, ``!`` or ``?``
    costs 3 more unless deleted.  Blank turns and those that repeat the role
    and text of an earlier one are always deleted.  Of equally cheap repairs,
    the one whose audit (the edits' initials in order) comes first is taken.

    Returns two tables.  The first has per conversation: conv_id, ``gaps``
    (missing turn numbers), the counts of ``blank``, ``duplicate`` and
    ``truncated`` turns (only the first of these faults counts), ``illegal``
    (neighbouring turns whose roles may not follow each other), ``cost`` and
    ``audit``.  The second has the repaired turns: conv_id, ``block`` and
    ``place``, which order them, role and text.  A null role fits nowhere, a
    null text is blank, and turns without a conv_id form one conversation.
    Other columns are ignored.  One block holds at most the turns of 256 turn
    numbers; only a conversation's roles, faults and audit come together whole.
    """
    ship_package(turns.sparkSession)
    kind = dict(turns.dtypes)["conv_id"]
    letters = lambda part: F.array_join(F.transform("turns", part), "")
    initial = lambda t: F.when(t["role"] == "", " ").otherwise(F.left(t["role"], F.lit(1)))
    blocks = _blocks(turns).withColumns({"initials": letters(initial), "faults": letters(lambda t: t["fault"])})
    blocks = materialize(blocks, "conversation-blocks")

    def deduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known: dict[tuple[str, str], list[dict]] = {}
            pairs = list(zip(batch.column("initials").to_pylist(), batch.column("faults").to_pylist()))
            for pair in pairs:
                if pair not in known:
                    known[pair] = repair_block(*pair)
            kind = pa.list_(pa.struct([("start", pa.int32()), ("now", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([known[p] for p in pairs], kind)], [*batch.schema.names, "items"])

    numbers = F.transform("turns", lambda t: t["turn"])
    part = blocks.select(
        "conv_id", "block", "initials", "faults", F.array_min(numbers).alias("low"), F.array_max(numbers).alias("high"), F.size(F.array_compact(F.array_distinct(numbers))).alias("different")
    )
    columns = "block long, initials string, faults string, low long, high long, different int"
    repaired = part.mapInArrow(deduce, f"conv_id {kind}, {columns}, items {ITEMS}")
    whole = repaired.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("block", "initials", "faults", "low", "high", "different", "items"))).alias("parts"))

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for parts in batch.column("parts").to_pylist():
                roles, faults = ("".join(p[c] for p in parts) for c in ("initials", "faults"))
                illegal = sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(roles, roles[1:])))
                cost, audit = repair_whole([p["items"] for p in parts])
                cuts = cut_audit(audit, [p["initials"] for p in parts])
                cuts = [{"block": p["block"], "start": start, "edits": edits} for p, (start, edits) in zip(parts, cuts)]
                rows.append([faults.count("b"), faults.count("d"), faults.count("t"), illegal, cost, audit, cuts])
            kinds = [pa.int64()] * 5 + [pa.string(), pa.list_(pa.struct([("block", pa.int64()), ("start", pa.int32()), ("edits", pa.string())]))]
            found = [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 7, kinds)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *found], ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "cuts"])

    each = lambda name: F.transform("parts", lambda p: p[name])
    missing = F.array_max(each("high")) - F.array_min(each("low")) + 1 - F.aggregate(each("different"), F.lit(0).cast("long"), lambda a, b: a + b)
    counts = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    plans = whole.select("conv_id", F.coalesce(missing, F.lit(0)).cast("long").alias("gaps"), "parts").mapInArrow(
        decide, f"conv_id {kind}, {counts}, cuts array<struct<block:long,start:int,edits:string>>"
    )
    plans = materialize(plans, "conversation-repairs")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for conv_id, block, said, now, edits in zip(*(c.to_pylist() for c in batch.columns)):
                at = 0
                for place, edit in enumerate(edits):
                    turn = said[at] if at < len(said) else None
                    role, _ = expected(now)
                    if edit == "K":
                        role = turn["role"]
                    if edit != "D":
                        out.append((conv_id, block, place, role, "" if edit == "I" else turn["text"]))
                    now = after(edit, turn["role"][:1] if turn else "", now)
                    at += edit != "I"
            kinds = [batch.schema.field(0).type, pa.int64(), pa.int32(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out) if out else [[]] * 5, kinds)], ["conv_id", "block", "place", "role", "text"])

    cut = plans.select(F.col("conv_id").alias("of"), F.explode("cuts").alias("cut"))
    joined = blocks.join(cut, (F.col("block") == F.col("cut.block")) & F.col("conv_id").eqNullSafe(F.col("of")))
    said = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("said")
    turned = joined.select("conv_id", "block", said, "cut.start", "cut.edits").mapInArrow(apply, f"conv_id {kind}, block long, place int, role string, text string")
    return plans.drop("cuts"), turned


def transcript_digests(turns: DataFrame) -> DataFrame:
    """conv_id and the SHA-256 of its ``role:text`` lines, for repaired turns; no text is held whole."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = lambda: pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([state.hexdigest()])], ["conv_id", "sha256"])
        current = state = kind = None
        for batch in batches:
            kind = batch.schema.field(0).type
            done: list[pa.RecordBatch] = []
            for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if state is None or conv_id != current:
                    if state is not None:
                        done.append(row())
                    current, state = conv_id, sha256()
                else:
                    state.update(b"\n")
                state.update(f"{role}:{text}".encode())
            yield from done
        if state is not None:
            yield row()

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "block", "place")
    return ordered.mapInArrow(digest, f"conv_id {dict(turns.dtypes)['conv_id']}, sha256 string")
