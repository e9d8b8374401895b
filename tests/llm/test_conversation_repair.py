"""Conversation repairs against a search over all edits, on turns made up for these tests."""

from __future__ import annotations

import hashlib
import random
from functools import cache

from tablekit.llm import conversation_repair

WHITE = " \t\n\x0b\f\r"


def cheapest(turns: tuple[tuple[str, str], ...]) -> tuple[int, str]:
    """The least (cost, edits) that turns (role initial, fault) into s?(ua)+ or nothing, one
    edit at a time."""

    @cache
    def on(i: int, roles: str, inserted: int) -> tuple[int, str]:
        # Roles so far, cut to what matters: "", "s", "u" or "a" last.
        options = [(0, "")] if i == len(turns) and roles in ("", "a") else []
        follows = {"": "su", "s": "u", "u": "a", "a": "u"}[roles]
        if inserted < 3:
            options += [(3 + c, "I" + e) for r in follows if r != "s" for c, e in [on(i, r, inserted + 1)]]
        if i < len(turns):
            role, fault = turns[i]
            c, e = on(i + 1, roles, 0)
            options.append((4 + c, "D" + e))
            if fault not in ("blank", "duplicate"):
                for r in follows:
                    if r == role or r != "s":
                        c, e = on(i + 1, r, 0)
                        options.append((c + 3 * (r != role) + 3 * (fault == "truncated"), ("K" if r == role else "R") + e))
        return min(options, default=(10**9, ""))

    return on(0, "", 0)


def brute(turns: list[tuple]) -> tuple:
    """The report of one conversation of (turn, role, text)."""
    rows = sorted(((t is not None, t or 0, " " if r is None else r, " " if x is None else x) for t, r, x in turns))
    seen, faults = set(), []
    for _, _, role, text in rows:
        body = text.rstrip(WHITE)
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "" if body[-1] in ".!?" else "truncated")
        seen.add((role, text))
    known = [t for t, _, _ in turns if t is not None]
    gaps = max(known) - min(known) + 1 - len(set(known)) if known else 0
    illegal = sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit = cheapest(tuple((row[2][:1], fault) for row, fault in zip(rows, faults)))
    length, kept, left = sum(e != "D" for e in audit), [], iter(rows)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(left)[2:]
        if edit in "RI":
            role = "user" if (len(kept) - length % 2) % 2 == 0 else "assistant"
        if edit != "D":
            kept.append((role, text))
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest()
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, digest), kept


def test_random_conversations(spark):
    rng = random.Random(8)
    roles = ["user", "assistant", "system", "user", "assistant", None, "tool", ""]
    texts = ["Yes.", "No!", "Why?", "Cut off", " \n", "", None, "Yes. ", "Well\t", *[f"Number {i}." for i in range(12)]]
    talks = {i: [(rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randrange(1, 10))] for i in range(400)}
    talks |= {i: [(t, rng.choice(roles[:4]), rng.choice(texts[:3] + texts[9:])) for t in range(rng.randrange(1, 12))] for i in range(400, 700)}
    talks |= {None: [(0, "user", "Hi.")], 700: [(t, "system", f"Rule {t}.") for t in range(13)]}
    rows = [(i, *turn, "kept out") for i, talk in talks.items() for turn in talk]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string")
    expected = {i: brute(talk) for i, talk in talks.items()}
    assert {r["conv_id"]: tuple(r)[1:] for r in conversation_repair.repair_reports(turns).collect()} == {i: e[0] for i, e in expected.items()}
    repaired: dict = {i: [] for i in talks}
    for r in sorted(conversation_repair.repaired_turns(turns).collect(), key=lambda r: r["place"]):
        repaired[r["conv_id"]].append((r["role"], r["text"]))
    assert repaired == {i: e[1] for i, e in expected.items()}


def test_a_conversation_over_many_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        talk = [(i, ("user", "assistant")[i % 2] if i != 777 else "user", f"Line {i}.") for i in range(3000)]
        turns = spark.createDataFrame([(5, *t) for t in talk] + [(6, 0, "assistant", "Alone.")], "conv_id long, turn long, role string, text string")
        found = {r["conv_id"]: r for r in conversation_repair.repair_reports(turns).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert (found[5]["cost"], found[5]["audit"]) == (3, "K" * 777 + "R" + "K" * 2222)
    assert (found[6]["cost"], found[6]["audit"]) == (3, "IK")


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_repair.repair_reports(turns).count() == conversation_repair.repaired_turns(turns).count() == 0
