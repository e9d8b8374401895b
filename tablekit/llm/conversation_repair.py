"""Repair the structure of conversations at the least cost, however long they are.

A good conversation has the roles system (at most once, first), then user and assistant in
turn, ending with the assistant. Turns may be kept, given another role, deleted or
inserted. The turns of a conversation stream through one task twice, sorted: backwards to
find, for every state that the turns before may have left, the cheapest way on, and
forwards to follow it. Only a state is carried from batch to batch. The ways on (back
pointers) are four short marks a turn, which travel with the turns through Spark's sort,
so a giant conversation spills to disk and is never held in memory.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import cache
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# States by what the roles so far allow next: nothing yet, after the system's turn, after
# a user's, after an assistant's. The first and the last may end a conversation.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
FOLLOWING = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}  # the role that may be inserted
ROLES = {"u": "user", "a": "assistant"}
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3
WHITE = " \t\n\x0b\f\r"
PART = 1000  # rows that a task holds before it passes them on

# The cheapest ways on from each state: (cost above the least, order of their marks).
Ways = tuple[tuple[int, int], ...]
AT_END: Ways = ((0, 0), (6, 2), (3, 1), (0, 0))  # "", "II", "I", ""


def _ranked(ways: list[tuple[int, str, int]]) -> Ways:
    """Costs without what all states share, and the places of the marks in ASCII order."""
    least = min(cost for cost, _, _ in ways)
    order = {marks: i for i, marks in enumerate(sorted({way[1:] for way in ways}))}
    return tuple((cost - least, order[marks, rank]) for cost, marks, rank in ways)


@cache
def _before(ways: Ways, initial: str, fault: str) -> tuple[Ways, str]:
    """The ways on from before a turn, given those from after it, and the marks of the
    edits that each state starts with: insertions, then the turn's own edit.

    All marks end with the turn's own edit, so none begins another, and ways compare by
    their marks here first, then by the rest. Among equally cheap ones the least in ASCII
    order wins. There are few different ways, so almost every call is answered by the cache.
    """
    found = []
    for state in range(4):
        options = []
        for inserted in range(3):
            at = state
            for _ in range(inserted):
                at = NEXT[at, FOLLOWING[at]]
            ends = [(DELETE, at, 0)]
            if fault not in ("blank", "duplicate"):
                extra = TRUNCATED_COST if fault == "truncated" else 0
                ends += [(KEEP, NEXT[at, initial], extra)] if (at, initial) in NEXT else []
                ends.append((REROLE, NEXT[at, FOLLOWING[at]], extra))
            options += [(inserted * COST[INSERT] + COST[edit] + extra + ways[to][0], INSERT * inserted + edit, ways[to][1]) for edit, to, extra in ends]
        found.append(min(options))
    return _ranked(found), ",".join(marks for _, marks, _ in found)


def _decided(turns: DataFrame) -> DataFrame:
    """``turns`` in order within their partition, each with its ``fault`` and the ``marks``
    of the cheapest ways on. Numbers pass through Python as text, which keeps NULLs apart."""
    filled = [F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")]
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *filled).repartition("conv_id")
    # Equal turns are neighbours in this order, so finding repeats holds one row at a time.
    same = Window.partitionBy("conv_id", F.xxhash64("role", "text"), "role", "text").orderBy(F.asc_nulls_first("turn"))
    rows = rows.withColumn("copy", F.row_number().over(same))
    body = F.rtrim(F.col("text"), F.lit(WHITE))
    fault = (
        F.when(body == "", "blank")
        .when(F.col("copy") > 1, "duplicate")
        .when(~F.right(body, F.lit(1)).isin(".", "!", "?"), "truncated")
        .otherwise("")
    )
    order = ("conv_id", "turn", "role", "text", "copy")
    backwards = rows.withColumn("fault", fault).sortWithinPartitions(*[F.desc(c) for c in order])

    def back(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conversation, ways = (), AT_END
        for batch in batches:
            marks = []
            for own, role, fault in zip(batch["conv_id"], batch["role"], batch["fault"]):
                if own != conversation:
                    conversation, ways = own, AT_END
                ways, found = _before(ways, role[:1] if role[:1] in ("s", "u", "a") else "", fault)
                marks.append(found)
            yield batch.assign(marks=marks)

    text = [F.col(c).cast("string") for c in ("conv_id", "turn")]
    named = "conv_id string, turn string, role string, text string, copy int, fault string"
    found = backwards.select(*text, "role", "text", "copy", "fault").mapInPandas(back, f"{named}, marks string")
    return found.sortWithinPartitions("conv_id", F.col("turn").cast("long"), *order[2:])


def _edits(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    """Every edit in order: conversation, edit, role and text after it; then the turn, role
    and fault before it, None for an insertion."""
    conversation, state = (), START

    def insert() -> tuple:
        nonlocal state
        role = FOLLOWING[state]
        state = NEXT[state, role]
        return conversation, INSERT, ROLES[role], "", None, None, None

    for batch in batches:
        for own, turn, role, text, fault, marks in zip(*[batch[c] for c in ("conv_id", "turn", "role", "text", "fault", "marks")]):
            if own != conversation:
                while state in (SYSTEM, USER):
                    yield insert()
                conversation, state = own, START
            *inserted, edit = marks.split(",")[state]
            for _ in inserted:
                yield insert()
            after = role
            if edit != DELETE:
                initial = FOLLOWING[state] if edit == REROLE else role[0]
                after = ROLES[initial] if edit == REROLE else role
                state = NEXT[state, initial]
            yield own, edit, after, text, turn, role, fault
    while state in (SYSTEM, USER):
        yield insert()


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations of ``turns`` (conv_id, turn, role, text): conv_id, place
    (from 0), role, text, edit (K kept, R given another role, I inserted) and turn, the old
    number, NULL for an insertion.

    See :func:`repair_reports` for costs, faults and odd rows. A conversation of which
    nothing is kept has no rows.
    """

    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = []
        for conversation, edits in groupby(_edits(batches), key=itemgetter(0)):
            for place, (_, edit, role, text, turn, *_) in enumerate(e for e in edits if e[1] != DELETE):
                rows.append((conversation, place, role, text, edit, turn))
                if len(rows) == PART:
                    yield pd.DataFrame(rows, columns=names)
                    rows = []
        yield pd.DataFrame(rows, columns=names)

    names = ["conv_id", "place", "role", "text", "edit", "turn"]
    found = _decided(turns).mapInPandas(places, "conv_id string, place long, role string, text string, edit string, turn string")
    return _typed(found, turns).withColumn("turn", F.col("turn").cast("long"))


def repair_reports(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation of ``turns`` (conv_id, turn, role, text), and
    its cheapest repair.

    Turns come in the order of ``turn`` (NULL first), then role and text. Returned for each
    conv_id: ``gaps``, turn numbers missing between the least and the greatest; the number
    of ``blank`` turns (white space only), ``duplicate`` ones (role and text seen earlier)
    and ``truncated`` ones (no ``.``, ``!`` or ``?`` at the end), each turn counted for the
    first that holds; ``illegal`` pairs of neighbouring roles; the ``cost`` of the repair;
    ``audit``, its edits in order; and ``repaired_sha256`` over the repaired ``role:text``
    lines.

    Keeping a turn (K) is free, another role (R) costs 3, inserting an empty turn (I) 3,
    deleting one (D) 4, and a truncated turn that stays 3 more. Blank and duplicate turns
    must go. Of equally cheap repairs the one whose audit is least in ASCII order is taken.
    Roles count by their first letter, s, u or a; others must change. A NULL role or text
    is one space, a NULL conv_id one more conversation. Other columns are ignored, and an
    empty table gives none.
    """

    def report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = []
        for conversation, edits in groupby(_edits(batches), key=itemgetter(0)):
            n, audit, repaired = Counter(), bytearray(), hashlib.sha256()
            low = high = before = None
            for _, edit, role, text, turn, old_role, fault in edits:
                if edit != DELETE:
                    repaired.update(f"{chr(10) if n['kept'] else ''}{role}:{text}".encode())
                    n["kept"] += 1
                    n["cost"] += TRUNCATED_COST * (fault == "truncated")
                n["cost"] += COST[edit]
                audit += edit.encode()
                if edit == INSERT:
                    continue
                n[fault] += 1
                n["illegal"] += before is not None and before + old_role[:1] not in ("su", "ua", "au")
                before = old_role[:1]
                if turn is not None:
                    n["turns"] += high != int(turn)
                    high = int(turn)
                    low = high if low is None else low
            gaps = min(high - low + 1 - n["turns"], 2**63 - 1) if n["turns"] else 0
            counts = (n[c] for c in ("blank", "duplicate", "truncated", "illegal", "cost"))
            rows.append((conversation, gaps, *counts, audit.decode(), repaired.hexdigest()))
            if len(rows) == PART:
                yield pd.DataFrame(rows, columns=names)
                rows = []
        yield pd.DataFrame(rows, columns=names)

    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    schema = ", ".join(["conv_id string", *[f"{c} long" for c in names[1:7]], "audit string", "repaired_sha256 string"])
    return _typed(_decided(turns).mapInPandas(report, schema), turns)


def _typed(found: DataFrame, turns: DataFrame) -> DataFrame:
    return found.withColumn("conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType))
