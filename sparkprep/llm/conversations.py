"""Repair of the structure of conversations, by Hirschberg's divide and conquer.

A sound conversation is empty or has an optional system turn followed by pairs of a user and
an assistant turn. Reading it passes through four states: nothing yet, or the role of the last
turn. The cheapest edits are found without a table of all turns and states: costs from the
front and costs from the back, four each, meet in the middle, the best state there is fixed,
and both halves are solved alike.

A conversation may be longer than one task can hold. Turns are range-partitioned in order, and
the part of a conversation in each partition is summed up by the costs between its four
states before and after. The same search over these parts then fixes the states between them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkprep.llm.arrow import BATCH_BYTES
from sparkprep.session import bound_arrow_batches, output_path

START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}  # by an inserted or renamed turn
NAMES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = "sua"
DELETE, INSERT, RENAME, TRUNCATED = 3, 2, 2, 1
FAULTS = ["blank", "duplicate", "truncated"]

# Steps over one turn or part: for each state before it, (state after it, cost, order of the
# edits among those from the same state).
Steps = list[list[tuple[int, int, "str | int"]]]


def turn_steps(role: int, removed: bool, truncated: bool) -> Steps:
    """The cheapest edits of one turn, with insertions before it. ``role`` is a place in
    ``INITIALS`` or -1. Letters: D(elete), I(nsert), K(eep), R(ename)."""
    out = []
    for before in range(4):
        best: dict[int, tuple[int, str]] = {}
        state = before
        for inserted in range(3):  # a third insertion leads to a known state
            cost, edits = INSERT * inserted, "I" * inserted
            options = [(state, cost + DELETE, edits + "D")]
            if not removed:
                options.append((NEXT[state], cost + RENAME + TRUNCATED * truncated, edits + "R"))
                if role + 1 == NEXT[state] or (role, state) == (0, START):
                    options.append((role + 1, cost + TRUNCATED * truncated, edits + "K"))
            for after, *value in options:
                best[after] = min(best.get(after, (1 << 60, "")), tuple(value))
            state = NEXT[state]
        out.append([(after, *value) for after, value in best.items()])
    return out


TURNS = {(role, fault): turn_steps(role, fault in (0, 1), fault == 2) for role in range(-1, 3) for fault in range(-1, 3)}
# How a conversation may end: the insertions after its last turn.
ENDINGS = {START: "", ASSISTANT: "", USER: "I", SYSTEM: "II"}


def front_costs(steps: list[Steps], low: int, high: int, start: int) -> dict[int, tuple[int, int]]:
    """For each state that can follow ``steps[low:high]``: the lowest cost from ``start``, and the
    place of its first edits among those of all states.

    All edits up to a turn end with that turn's own letter, so none is the beginning of another
    and the earliest difference decides: the place before the turn, then the turn's edits."""
    found = {start: (0, 0)}
    for at in range(low, high):
        best: dict[int, tuple] = {}
        for state, (cost, place) in found.items():
            for after, more, edits in steps[at][state]:
                value = (cost + more, place, edits)
                if after not in best or value < best[after]:
                    best[after] = value
        order = sorted(best, key=lambda state: best[state][1:])
        found = {state: (best[state][0], place) for place, state in enumerate(order)}
    return found


def back_costs(steps: list[Steps], low: int, high: int, end: int) -> list[float]:
    """The lowest cost of ``steps[low:high]`` from each state to ``end``."""
    found = [0 if state == end else float("inf") for state in range(4)]
    for at in range(high - 1, low - 1, -1):
        found = [min((cost + found[after] for after, cost, _ in steps[at][state]), default=float("inf")) for state in range(4)]
    return found


def cheapest_end(steps: list[Steps]) -> int:
    """The state after ``steps`` from which a sound conversation ends at the lowest cost; among
    equally cheap ones that with the smallest letters of edits."""
    ends = front_costs(steps, 0, len(steps), START)
    return min(ends, key=lambda state: (ends[state][0] + INSERT * len(ENDINGS[state]), ends[state][1]))


def states_between(steps: list[Steps], start: int, end: int) -> list[int]:
    """The states before, between and after ``steps`` on the cheapest way from ``start`` to
    ``end`` with the smallest letters of edits."""
    states = [start] * len(steps) + [end]
    todo = [(0, len(steps))]
    while todo:
        low, high = todo.pop()
        if high - low > 1:
            middle = (low + high) // 2
            front, back = front_costs(steps, low, middle, states[low]), back_costs(steps, middle, high, states[high])
            states[middle] = min(front, key=lambda state: (front[state][0] + back[state], front[state][1]))
            todo += [(low, middle), (middle, high)]
    return states


def made_turns(state: int, edits: str) -> list[dict]:
    """The turns that ``edits`` give: their role (None: the turn's own), and whether they have its text."""
    out = []
    for letter in edits:
        if letter == "K":
            out.append({"role": None, "own": True})
        elif letter != "D":
            out.append({"role": NAMES[NEXT[state]], "own": letter == "R"})
        if letter in "IR":
            state = NEXT[state]
    return out


def repair(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, place, fault, edits, cost, made): each turn with its edits.

    Turns are taken in the order of ``turn`` (null first), then role and text; ``place`` is a
    number in that order. ``fault`` is ``blank`` (only white space, or null), ``duplicate`` (role
    and text occurred before), ``truncated`` (no full stop, exclamation or question mark at the
    end) or null. The edits D(elete, cost 3), I(nsert, 2), K(eep) and R(ename, 2) make a
    conversation sound at the lowest cost, and are the first of all such in letter order. Blank
    and duplicate turns are always deleted; a truncated one that stays costs 1. ``made`` holds the
    turns that come out, in order. Roles count by their first letter (s, u, a); others, null
    included, are renamed or deleted. Other columns are dropped; no turns give no rows.
    """
    spark = turns.sparkSession
    bound_arrow_batches(spark, BATCH_BYTES)
    # The last column spreads even a turn that is repeated without end over partitions.
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text"), F.col("_row")]
    path = output_path(spark, "turns")
    (turns.select("conv_id", "turn", "role", "text").withColumn("_row", F.monotonically_increasing_id())
     .repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order).sortWithinPartitions(*order).drop("_row")
     .withColumn("place", F.monotonically_increasing_id()).write.parquet(path))
    stored = spark.read.parquet(path)
    kind = stored.schema["conv_id"].dataType.simpleString()

    white = F.lit(" \t\n\x0b\f\r")
    last = F.expr("right(_end, 1)")
    first = stored.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("_first"))
    coded = (stored.withColumn("_end", F.rtrim(F.coalesce("text", F.lit("")), white)).join(first, "place", "left")
             .select("conv_id", "place", (F.instr(F.lit(INITIALS), F.coalesce(F.left("role", F.lit(1)), F.lit("-"))) - 1).alias("role"),
                     F.when(F.col("_end") == "", 0).when(F.col("_first").isNull(), 1).when(~last.isin(".", "!", "?"), 2).otherwise(-1).alias("fault")))
    # A part is what one partition, and so one task, holds of a conversation.
    path = output_path(spark, "parts")
    (coded.groupBy("conv_id", F.shiftright("place", 33)).agg(F.array_sort(F.collect_list(F.struct("place", "role", "fault"))).alias("turns"))
     .select("conv_id", F.col("turns")[0]["place"].alias("part"), "turns").write.parquet(path))
    parts = spark.read.parquet(path)

    def steps_of(turns: list[dict]) -> list[Steps]:
        return [TURNS[t["role"], t["fault"]] for t in turns]

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for turns in batch.column(2):
                steps = steps_of(turns.as_py())
                found.append([[[after, cost, place] for after, (cost, place) in front_costs(steps, 0, len(steps), state).items()] for state in range(4)])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.list_(pa.list_(pa.list_(pa.int64()))))], ["conv_id", "part", "steps"])

    def fix_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for parts in batch.column(0).to_pylist():
                steps = [p["steps"] for p in parts]
                end = cheapest_end(steps)
                states = states_between(steps, START, end)
                rows += [(p["part"], a, b, "") for p, a, b in zip(parts, states, states[1:])]
                rows[-1] = (*rows[-1][:3], ENDINGS[end])
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int32(), pa.string()))], ["part", "before", "after", "ending"])

    ends = (parts.mapInArrow(sum_up, f"conv_id {kind}, part long, steps array<array<array<long>>>")
            .groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("part", "steps"))).alias("parts")).select("parts")
            .mapInArrow(fix_ends, "part long, before int, after int, ending string"))

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for turns, before, after, ending in zip(*(c.to_pylist() for c in batch.columns)):
                steps = steps_of(turns)
                states = states_between(steps, before, after)
                for turn, options, a, b in zip(turns, steps, states, states[1:]):
                    cost, edits = next(rest for state, *rest in options[a] if state == b)
                    rows.append([turn["place"], turn["fault"], cost, edits, made_turns(a, edits)])
                rows[-1][2] += INSERT * len(ending)
                rows[-1][3] += ending
                rows[-1][4] += made_turns(after, ending)
            place, fault, cost, edits, made = zip(*rows)
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array([FAULTS[f] if f >= 0 else None for f in fault], pa.string()),
                                              pa.array(edits), pa.array(cost, pa.int64()),
                                              pa.array(made, pa.list_(pa.struct([("role", pa.string()), ("own", pa.bool_())])))], ["place", "fault", "edits", "cost", "_made"])

    edits = (parts.join(ends, "part").select("turns", "before", "after", "ending")
             .mapInArrow(edit, "place long, fault string, edits string, cost long, _made array<struct<role:string,own:boolean>>"))
    return stored.join(edits, "place").select(
        "conv_id", "turn", "role", "text", "place", "fault", "edits", "cost",
        F.expr("transform(_made, m -> struct(coalesce(m.role, role) as role, if(m.own, text, '') as text))").alias("made"))


def summaries(repaired: DataFrame) -> DataFrame:
    """What ``repair`` found and did, a row for each conversation: missing turn numbers between the
    first and the last (``gaps``), faults, neighbours whose roles may not follow each other
    (``illegal``), ``cost``, all edits (``audit``) and the SHA-256 of the repaired turns, each as
    ``role:text``, joined by line feeds.

    That digest needs all text of a conversation in order. It is read as a stream, so a task
    holds one batch and the letters of the edits, however long the conversation is.
    """
    kind = repaired.schema["conv_id"].dataType.simpleString()
    counts = ["gaps", *FAULTS, "illegal", "cost"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None

        def result() -> pa.RecordBatch:
            values = [now["id"], *(now[c] for c in counts), "".join(now["audit"]), now["hash"].hexdigest()]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], ["conv_id", *counts, "audit", "repaired_sha256"])

        for batch in batches:
            types = [batch.schema.field(0).type, *[pa.int64()] * len(counts), pa.string(), pa.string()]
            for conv_id, turn, role, fault, edits, cost, made in zip(*(c.to_pylist() for c in batch.columns)):
                if now is None or now["id"] != conv_id:
                    if now:
                        yield result()
                    now = {"id": conv_id, "turn": None, "role": None, "audit": [], "hash": hashlib.sha256(), "joint": b"", **dict.fromkeys(counts, 0)}
                if turn is not None:
                    now["gaps"] += max(0, turn - now["turn"] - 1) if now["turn"] is not None else 0
                    now["turn"] = turn
                if now["role"] is not None:
                    now["illegal"] += now["role"] + role[:1] not in ("su", "ua", "au")
                now["role"] = role[:1]
                if fault:
                    now[fault] += 1
                now["cost"] += cost
                now["audit"].append(edits)
                for m in made:
                    now["hash"].update(now["joint"] + f"{m['role']}:{m['text']}".encode())
                    now["joint"] = b"\n"
        if now:
            yield result()

    return (repaired.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), "fault", "edits", "cost", "made", "place")
            .repartition("conv_id").sortWithinPartitions("conv_id", "place").drop("place")
            .mapInArrow(read, f"conv_id {kind}, {', '.join(f'{c} long' for c in counts)}, audit string, repaired_sha256 string"))
