"""Repair of conversations whose turns were lost, repeated, emptied, cut off or given the wrong role.

A repaired conversation follows the grammar `(s?(ua)+)?`: perhaps a system turn, then user and assistant in turn, or
nothing at all.  The turns are aligned with the grammar's strings as in an edit distance: for every length that can
be the cheapest one, a Wagner-Fischer table gives the cost of each edit, and the edits traced back through the tables
are compared.  The cost of a repair that is easy to find bounds the tables to a band around the diagonal.

Long conversations are aligned in segments of bounded length, wherever their rows lie.  What a segment costs from
each state of the grammar to each other is all that meets in one place, one short row per segment; it decides in which
state each segment begins and ends.  So a conversation of any length gets its cheapest edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.common import WORD, saved, small_batches

SEGMENT_TURNS = 128
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
NEVER = 1 << 40
# What a repaired conversation has had so far: nothing, a system turn, or a last turn of the user or the assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
# Turns that are missing at the end: none, or those that complete the last pair.
MISSING = {START: "", SYSTEM: "ua", USER: "a", ASSISTANT: ""}
ROLES = {"u": "user", "a": "assistant"}
FAULTS = ("blank", "duplicate", "truncated")

SEGMENT = "conv_id long, segment long, roles string, faults string, turns array<long>"
EDIT = "conv_id long, segment long, place int, edit string, cost long, turn_id long, new_role string"
REPORT = "conv_id long, cost long, audit string, repaired_sha256 string"


def _edit_costs(roles: str, faults: str, k: int, last: str) -> list[int]:
    """What it costs to make each turn the symbol that is k-th from the end of a string ending in `last`."""
    symbol = last if k % 2 else ("a" if last == "u" else "u")
    return [NEVER if f in "bd" else (role != symbol) * REROLE + (f == "t") * CUT_OFF for role, f in zip(roles, faults)]


def _easy_repair(costs: list[list[int]], length: int) -> int:
    """The cost of giving the turns that can stay alternating roles, perhaps without the last of them or with one
    more in front, so that `length` has the right parity."""
    alive = [i for i, cost in enumerate(costs[0]) if cost < NEVER]
    dead = DELETE * (len(costs[0]) - len(alive))

    def kept(turns: list[int]) -> int:
        return sum(costs[(len(turns) - n) % 2][i] for n, i in enumerate(turns))

    if len(alive) % 2 == length % 2:
        return dead + kept(alive) if alive or not length % 2 else NEVER
    return dead + min(kept(alive) + INSERT, kept(alive[:-1]) + DELETE if len(alive) > 1 or length % 2 == 0 else NEVER)


def align(roles: str, faults: str, entry: int, exit: int) -> tuple[int, str]:
    """The cheapest edits that lead from one state of the grammar to another, and of equally cheap ones the first in
    alphabetical order.  Inserted turns stand before a turn, never at the end."""
    turns = len(roles)
    everything = turns * DELETE, "D" * turns
    if exit in (START, SYSTEM):
        if entry == exit:
            return everything
        if exit == START or entry != START:
            return NEVER, ""
        found = [(DELETE * (turns - 1) + CUT_OFF * (f == "t"), "D" * i + "K" + "D" * (turns - i - 1)) for i, (role, f) in enumerate(zip(roles, faults)) if role == "s" and f not in "bd"]
        return min(found, default=(NEVER, ""))

    last = "u" if exit == USER else "a"
    costs = [_edit_costs(roles, faults, k, last) for k in (0, 1)]
    # The first symbol follows from the state at the start, and with it whether the string's length is odd.
    parity = int((entry == USER) == (exit == ASSISTANT))
    most = min(_easy_repair(costs, parity), turns * (INSERT + REROLE + CUT_OFF))
    longest = turns + most // INSERT
    # table[i][k]: the cost of making the turns from i on the last k symbols of the string.
    table = [[NEVER] * (longest + 1) for _ in range(turns + 1)]
    table[turns][0] = 0
    for i in range(turns - 1, -1, -1):
        row, below = table[i], table[i + 1]
        for k in range(max(0, turns - i - most // DELETE), min(longest, turns - i + most // INSERT) + 1):
            best = below[k] + DELETE
            if k:
                best = min(best, below[k - 1] + costs[k % 2][i], row[k - 1] + INSERT)
            row[k] = best

    def trace(i: int, k: int) -> str:
        edits = []
        while i < turns:
            cost = table[i][k]
            if table[i + 1][k] + DELETE == cost:
                edits.append("D")
                i += 1
            elif k and table[i][k - 1] + INSERT == cost:
                edits.append("I")
                k -= 1
            else:
                edits.append("R" if costs[k % 2][i] % CUT_OFF else "K")
                i, k = i + 1, k - 1
        return "".join(edits)

    # Every feasible length, also after a system turn that stays.
    shortest = 0 if entry == exit else 1
    ends = [(table[0][k], "", 0, k) for k in range(shortest, longest + 1) if k % 2 == parity]
    if entry == START:
        for i, (role, f) in enumerate(zip(roles, faults)):
            if role == "s" and f not in "bd":
                ends += [(DELETE * i + CUT_OFF * (f == "t") + table[i + 1][k], "D" * i + "K", i + 1, k) for k in range(1, longest + 1) if k % 2 == parity]
    cheapest = min((end[0] for end in ends), default=NEVER)
    if cheapest >= NEVER:
        return NEVER, ""
    return cheapest, min(before + trace(i, k) for cost, before, i, k in ends if cost == cheapest)


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Consecutive turns of one conversation, at most `SEGMENT_TURNS` together."""
    number = TaskContext.get().partitionId() << 40
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    found = []
    for conv_id, turns in groupby(rows, lambda row: row[0]):
        while part := [turn for _, turn in zip(range(SEGMENT_TURNS), turns)]:
            number += 1
            found.append((conv_id, number, "".join(t[1] for t in part), "".join(t[2] for t in part), [t[3] for t in part]))
            if len(found) == 1000:
                yield _batch(found, SEGMENT)
                found = []
    yield _batch(found, SEGMENT)


def _batch(rows: list[tuple], ddl: str) -> pa.RecordBatch:
    types = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "array<long>": pa.list_(pa.int64())}
    fields = [field.split() for field in ddl.split(", ")]
    columns = zip(*rows) if rows else [[]] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(column, types[t]) for column, (_, t) in zip(columns, fields)], [name for name, _ in fields])


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cost of a segment between any two states, and the alphabetical place of its edits among those from the
    same state."""
    for batch in batches:
        costs, places = [], []
        for roles, faults in zip(batch["roles"].to_pylist(), batch["faults"].to_pylist()):
            ways = [[align(roles, faults, entry, exit) for exit in range(4)] for entry in range(4)]
            costs.append([cost for row in ways for cost, _ in row])
            places.append([sorted(edits for _, edits in row).index(edits) for row in ways for _, edits in row])
        yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["segment"], pa.array(costs, pa.list_(pa.int64())), pa.array(places, pa.list_(pa.int64()))], ["conv_id", "segment", "costs", "places"])


def _chain(rows: pa.Table) -> pa.Table:
    """The state in which each segment of a conversation begins and ends."""
    rows = rows.sort_by("segment")
    costs, places = rows["costs"].to_pylist(), rows["places"].to_pylist()
    rest = [[INSERT * len(MISSING[state]) for state in range(4)]]
    for own in reversed(costs):
        rest.append([min(own[4 * entry + exit] + rest[-1][exit] for exit in range(4)) for entry in range(4)])
    rest.reverse()
    entries, exits, state = [], [], START
    for n, own in enumerate(costs):
        entries.append(state)
        cheapest = [exit for exit in range(4) if own[4 * state + exit] + rest[n + 1][exit] == rest[n][state]]
        state = min(cheapest, key=lambda exit: places[n][4 * state + exit])
        exits.append(state)
    return pa.table({"conv_id": rows["conv_id"], "segment": rows["segment"], "entry": pa.array(entries, pa.int32()), "exit": pa.array(exits, pa.int32())})


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for every edit of a segment, with the turn that it keeps or deletes and the role that it gives."""
    for batch in batches:
        found = []
        for row in batch.to_pylist():
            roles, faults, entry = row["roles"], row["faults"], row["entry"]
            if entry is None:  # the whole conversation
                ways = [(*align(roles, faults, START, exit), MISSING[exit]) for exit in range(4)]
                _, edits, missing = min((cost + INSERT * len(missing), edits, missing) for cost, edits, missing in ways)
            else:
                edits = align(roles, faults, entry, row["exit"])[1]
                missing = MISSING[row["exit"]] if row["last"] else ""
            turn, state = 0, START if entry is None else entry
            for place, edit in enumerate(edits + "I" * len(missing)):
                own = "" if edit == "I" else roles[turn]
                symbol = "s" if own == "s" and edit == "K" else "a" if state == USER else "u"
                cost = {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit]
                if edit in "KR" and faults[turn] == "t":
                    cost += CUT_OFF
                found.append((row["conv_id"], row["segment"], place, edit, cost, None if edit == "I" else row["turns"][turn], ROLES[symbol] if edit in "RI" else None))
                turn += edit != "I"
                if edit != "D":
                    state = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[symbol]
        yield _batch(found, EDIT)


def examined(conversations: DataFrame) -> DataFrame:
    """The turns of `conversations` (conv_id, turn, role, text) with `turn_id`, which follows the order of the rows,
    and `fault`: the first of `blank`, `duplicate` and `truncated` that applies, or null.

    A null role or text is one space.  Turns are in the order of `turn`, nulls first, and of their rows where that is
    equal.  A duplicate has the role and the text of an earlier turn.
    """
    blank = ~F.col("text").rlike(WORD)
    complete = F.col("text").rlike(rf"[.!?][\x20\x09-\x0D]*\z")
    rows = conversations.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    rows = saved(rows.withColumn("turn_id", F.monotonically_increasing_id()))
    # Only the first turn with each content is not a duplicate.  Digests stand for the texts.
    first = rows.groupBy("conv_id", "role", F.sha2("text", 256).alias("digest")).agg(F.min(F.struct("turn", "turn_id")).alias("first"))
    first = first.select(F.col("first.turn_id").alias("turn_id"), F.lit(True).alias("is_first"))
    fault = F.when(blank, "blank").when(F.col("is_first").isNull(), "duplicate").when(~complete, "truncated")
    return saved(rows.join(first, "turn_id", "left").select("conv_id", "turn", "turn_id", "role", "text", fault.alias("fault")))


def segments(turns: DataFrame) -> DataFrame:
    """The examined turns in order, as strings of role initials and faults per segment."""
    initial = F.substring("role", 1, 1)
    letters = turns.select("conv_id", F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("role"),
                           F.coalesce(F.substring("fault", 1, 1), F.lit("-")).alias("fault"), "turn_id", "turn")
    order = ["conv_id", F.col("turn").asc_nulls_first(), "turn_id"]
    return saved(letters.repartitionByRange(*order).sortWithinPartitions(*order).drop("turn").mapInArrow(_segments, SEGMENT))


def repair(turns: DataFrame, parts: DataFrame) -> DataFrame:
    """The cheapest edits of every conversation, from `examined` turns and their `segments`.

    Returns (conv_id, segment, place, edit, cost, turn_id, role, text), in the order of segment and place.  Keeping a
    turn (K) costs nothing, a new role (R) 1, deleting a turn (D) 2 and inserting an empty one (I) 5; blank and
    duplicate turns must go, and a truncated one that stays costs 5 more.  `role` and `text` are those after the edit,
    null for deleted turns.
    """
    own = Window.partitionBy("conv_id")
    parts = parts.withColumn("several", F.min("segment").over(own) < F.max("segment").over(own)).withColumn("last", F.col("segment") == F.max("segment").over(own))
    long = parts.where("several").select("conv_id", "segment", "roles", "faults")
    passages = long.mapInArrow(_passages, "conv_id long, segment long, costs array<long>, places array<long>")
    states = passages.groupBy("conv_id").applyInArrow(_chain, "conv_id long, segment long, entry int, exit int")
    edits = parts.join(states, ["conv_id", "segment"], "left").mapInArrow(_edits, EDIT)
    kept = F.col("edit") != "D"
    return edits.join(turns.select("turn_id", "role", "text"), "turn_id", "left").select(
        "conv_id", "segment", "place", "edit", "cost", "turn_id", F.when(kept, F.coalesce("new_role", "role")).alias("role"), F.when(kept, F.coalesce("text", F.lit(""))).alias("text"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    found = []
    for conv_id, edits in groupby(rows, lambda row: row[0]):
        digest, audit, total, separator = hashlib.sha256(), [], 0, ""
        for _, edit, cost, role, text in edits:
            audit.append(edit)
            total += cost
            if edit != "D":
                digest.update(f"{separator}{role}:{text}".encode())
                separator = "\n"
        found.append((conv_id, total, "".join(audit), digest.hexdigest()))
        if len(found) == 1000:
            yield _batch(found, REPORT)
            found = []
    yield _batch(found, REPORT)


def reports(turns: DataFrame) -> DataFrame:
    """One row per conversation of `turns` (conv_id, turn, role, text): its faults, its repair and a digest of it.

    Returns conv_id, gaps (missing numbers between the first and the last turn), blank, duplicate, truncated, illegal
    (neighbours whose roles do not follow each other), cost, audit (the initials of all edits) and repaired_sha256 (of
    `role:text` of the repaired turns, joined by newlines).  A digest needs its text in order, so the turns of one
    conversation pass through one task, but one after the other: none is held there.
    """
    small_batches(turns.sparkSession)
    turns = examined(turns)
    parts = segments(turns)
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    faults = turns.groupBy("conv_id").agg(F.coalesce(gaps, F.lit(0)).alias("gaps"), *[F.count_if(F.col("fault") == fault).alias(fault) for fault in FAULTS])
    # Neighbours within a segment, and the last turn of the segment before with the first one.
    before = F.coalesce(F.lag(F.right("roles", F.lit(1))).over(Window.partitionBy("conv_id").orderBy("segment")), F.lit(""))
    joined = parts.select("conv_id", F.concat(before, "roles").alias("roles"))
    pairs = F.transform(F.sequence(F.lit(1), F.length("roles")), lambda i: F.substring(F.col("roles"), i, F.lit(2)))
    illegal = joined.groupBy("conv_id").agg(F.sum(F.size(F.filter(pairs, lambda p: (F.length(p) == 2) & ~p.isin("su", "ua", "au")))).alias("illegal"))
    ordered = repair(turns, parts).repartition("conv_id").sortWithinPartitions("conv_id", "segment", "place")
    repaired = ordered.select("conv_id", "edit", "cost", "role", "text").mapInArrow(_digests, REPORT)
    return faults.join(illegal, "conv_id").join(repaired, "conv_id").select(
        "conv_id", "gaps", *FAULTS, "illegal", "cost", "audit", "repaired_sha256")
