"""Repair of conversations whose turns were lost, repeated, cut or mislabelled.

A sound conversation is an optional system turn and then pairs of a user and an
assistant turn. Each turn can be kept, given another role or deleted, and empty
turns can be inserted. The cheapest edits are a shortest path through the turns,
and one integer weighs a path: its high digits are the cost, and below them each
turn has one digit for its edits. The digits follow the edits' letters in
alphabetical order, so the smallest integer also settles ties.

Turns stream through in order, and edits leave as soon as all paths still open
agree on them. Memory therefore depends on how long paths disagree, which is a few
turns in practice, and not on the length of a conversation.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import batched, chain, groupby, tee

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadframe.llm.common import WORD

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
#: Cost of a cut turn that stays.
CUT_COST = 1
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

#: States by the roles so far: none, a system turn, a user turn last, an assistant turn last.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
NEXT_STATE = {(START, "s"): AFTER_SYSTEM, (START, "u"): AFTER_USER, (AFTER_SYSTEM, "u"): AFTER_USER,
              (AFTER_USER, "a"): AFTER_ASSISTANT, (AFTER_ASSISTANT, "u"): AFTER_USER}
WANTED = {START: "user", AFTER_SYSTEM: "user", AFTER_USER: "assistant", AFTER_ASSISTANT: "user"}
#: Turns to insert at the end.
MISSING = {START: 0, AFTER_SYSTEM: 2, AFTER_USER: 1, AFTER_ASSISTANT: 0}

#: What can happen at a turn, in alphabetical order: up to two insertions, then its own
#: edit. None starts another, so comparing their numbers turn by turn compares the letters.
EDITS = sorted(INSERT * n + e for n in range(3) for e in (KEEP, REROLE, DELETE))
DIGIT_BITS = 4
#: Turns after which paths are compared and what they agree on leaves.
SETTLE_AFTER = 32


def _follow(state: int, edits: str, initial: str) -> int | None:
    """The state after a turn with the given edits; None if its role may not stand there."""
    for e in edits:
        if e != DELETE:
            state = NEXT_STATE.get((state, initial if e == KEEP else WANTED[state][0]))
    return state


def _moves(initial: str, fault: str | None) -> list[tuple[int, int, int, int]]:
    """The cheapest way from state to state over a turn: from, to, cost, number of the edits."""
    best: dict[tuple[int, int], tuple[int, int]] = {}
    for state in range(4):
        for number, edits in enumerate(EDITS, 1):
            if fault in (BLANK, DUPLICATE) and edits[-1] != DELETE:
                continue
            after = _follow(state, edits, initial)
            if after is not None:
                cost = sum(COST[e] for e in edits) + CUT_COST * (fault == TRUNCATED and edits[-1] != DELETE)
                best[state, after] = min(best.get((state, after), (cost, number)), (cost, number))
    return [(*states, *weight) for states, weight in best.items()]


MOVES = {(i, f): _moves(i, f) for i in ("s", "u", "a", "") for f in (None, BLANK, DUPLICATE, TRUNCATED)}


def _open_ways(ways: dict[int, int], bits: int) -> dict[int, int]:
    """``ways`` without those that cost more than a detour from another state."""
    cost = {state: weight >> bits for state, weight in ways.items()}
    sound = cost.get(AFTER_ASSISTANT, float("inf"))
    # From a sound state: delete a later system turn, expect the same turn, or insert one.
    limit = {START: sound + COST[DELETE], AFTER_SYSTEM: sound, AFTER_USER: sound + COST[INSERT],
             AFTER_ASSISTANT: cost.get(AFTER_USER, float("inf")) + COST[INSERT]}
    return {state: weight for state, weight in ways.items() if cost[state] <= limit[state]}


def cheapest_edits(turns: Iterable[tuple[str, str | None]]) -> Iterator[str]:
    """For each turn (initial of its role, fault), the letters of its edits, and
    last those of the turns to insert at the end."""
    ways, n = {START: 0}, 0
    for initial, fault in turns:
        n += 1
        longer: dict[int, int] = {}
        for state, after, cost, number in MOVES[initial if initial in ("s", "u", "a") else "", fault]:
            if state in ways:
                weight = (ways[state] << DIGIT_BITS) + (cost << DIGIT_BITS * n) + number
                longer[after] = min(longer.get(after, weight), weight)
        ways = longer
        if n % SETTLE_AFTER == 0:
            ways = _open_ways(ways, DIGIT_BITS * n)
            paths = [w & (1 << DIGIT_BITS * n) - 1 for w in ways.values()]
            differing = max((p ^ paths[0]).bit_length() for p in paths)
            left = -(-differing // DIGIT_BITS)
            yield from _letters(paths[0] >> DIGIT_BITS * left, n - left)
            ways = {s: (w >> DIGIT_BITS * n << DIGIT_BITS * left) + (w & (1 << DIGIT_BITS * left) - 1) for s, w in ways.items()}
            n = left
    # One more digit for the insertions at the end; none is 0.
    ends = {((w + (COST[INSERT] * MISSING[s] << DIGIT_BITS * n)) << DIGIT_BITS) + MISSING[s]: s for s, w in ways.items()}
    best = min(ends)
    yield from _letters((best >> DIGIT_BITS) & (1 << DIGIT_BITS * n) - 1, n)
    yield INSERT * MISSING[ends[best]]


def _letters(path: int, n: int) -> list[str]:
    return [EDITS[int(digit, 16) - 1] for digit in f"{path:0{n}x}"] if n else []


def _rows(parts: Iterable[pd.DataFrame]) -> Iterator[tuple]:
    return chain.from_iterable(p.itertuples(index=False, name=None) for p in parts)


def _frames(rows: Iterable[tuple], columns: list[str]) -> Iterator[pd.DataFrame]:
    for part in batched(rows, 1000):
        yield pd.DataFrame(part, columns=columns)


EDITED = ["conv_id", "place", "edit", "turn", "old_role", "role", "text", "fault"]


def _repaired(conv_id: str, turns: Iterable[tuple]) -> Iterator[tuple]:
    """One conversation's edits in order, as rows of the columns ``EDITED``."""
    turns, ahead = tee(turns)
    letters = cheapest_edits((role[:1], fault) for _, _, role, _, fault in ahead)
    state, place = START, 0
    for (_, turn, role, text, fault), edits in chain(zip(turns, letters), ((("", None, "", "", None), e) for e in letters)):
        for edit in edits:
            new_role = WANTED[state] if edit in (INSERT, REROLE) else role
            if edit == INSERT:
                yield conv_id, place, edit, None, None, new_role, "", None
            else:
                yield conv_id, place, edit, turn, role, new_role, text, fault
            state = _follow(state, edit, role[:1])
            place += 1


def repair_turns(turns: DataFrame) -> DataFrame:
    """The cheapest edits that make every conversation of ``turns`` (``conv_id``,
    ``turn``, ``role``, ``text``) sound.

    Returns one row per edit: ``conv_id``; ``place``, the order in the conversation;
    ``edit``, one of K (keep), R (another role), D (delete) and I (insert); the
    ``turn`` and its ``old_role``, NULL for an inserted one; the new ``role`` and the
    ``text``; and ``fault``. The repaired conversation is what is not deleted.

    Faults are ``blank`` (no text, always deleted), ``duplicate`` (same role and text
    as an earlier turn, always deleted) and ``truncated`` (no mark at the end). Only
    the first letter of a role counts. A NULL role or text is one space. Turns are
    taken by number, NULL first, then by role and text. A NULL ``conv_id`` is a
    conversation. An empty table gives an empty result; other columns are ignored.
    """
    by_turn = F.col("turn").asc_nulls_first()
    rows = turns.select(
        F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("conv_id"), "turn",
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(by_turn)) > 1
    fault = (
        F.when(~F.col("text").rlike(WORD), BLANK).when(seen, DUPLICATE)
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED)
    )
    # The result holds a conversation in order, so its turns pass through one task, a few at a time.
    ordered = rows.withColumn("fault", fault).repartition("conv_id").sortWithinPartitions(
        "conv_id", by_turn, "role", "text", F.col("fault").asc_nulls_first())

    def repair(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        talks = groupby(_rows(parts), key=lambda row: row[0])
        return _frames(chain.from_iterable(_repaired(conv_id, talk) for conv_id, talk in talks), EDITED)

    edited = ordered.withColumn("turn", F.col("turn").cast("string")).mapInPandas(
        repair, "conv_id string, place long, edit string, turn string, old_role string, role string, text string, fault string")
    # Numbers travel as text, since pandas turns a column of numbers with a NULL into floats.
    return edited.withColumns({
        "conv_id": F.nullif("conv_id", F.lit("")).cast(turns.schema["conv_id"].dataType),
        "turn": F.col("turn").cast(turns.schema["turn"].dataType),
    })


REPORT = {"gaps": "long", BLANK: "long", DUPLICATE: "long", TRUNCATED: "long", "illegal": "long", "cost": "long",
          "audit": "string", "repaired_sha256": "string"}


def _report(edits: Iterable[tuple]) -> tuple:
    """Counts and digest of one conversation, from its edits in order."""
    faults = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0)
    illegal = cost = distinct = 0
    first = last = before = None
    audit, digest, joint = [], sha256(), b""
    for _, _, edit, turn, old_role, role, text, fault in edits:
        audit.append(edit)
        cost += COST[edit] + CUT_COST * (fault == TRUNCATED and edit != DELETE)
        if edit != DELETE:
            digest.update(joint + f"{role}:{text}".encode())
            joint = b"\n"
        if edit == INSERT:
            continue
        if fault:
            faults[fault] += 1
        illegal += before is not None and before + old_role[:1] not in ("su", "ua", "au")
        before = old_role[:1]
        if turn is not None and turn != last:
            first, last, distinct = turn if first is None else first, turn, distinct + 1
    gaps = int(last) - int(first) + 1 - distinct if distinct else 0
    return gaps, *faults.values(), illegal, cost, "".join(audit), digest.hexdigest()


def report_repairs(turns: DataFrame) -> DataFrame:
    """One row for each conversation of ``turns``, after ``repair_turns``.

    Returns ``conv_id``; ``gaps``, missing turn numbers; the numbers of ``blank``,
    ``duplicate`` and ``truncated`` turns; ``illegal``, neighbours whose roles may not
    follow each other; the ``cost`` of the edits; ``audit``, their letters in order; and
    ``repaired_sha256`` over the repaired turns, ``role:text`` each, joined by newlines.
    """

    def report(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        talks = groupby(_rows(parts), key=lambda row: row[0])
        return _frames(((conv_id, *_report(talk)) for conv_id, talk in talks), ["conv_id", *REPORT])

    # The edits come straight from the repair, so each conversation is still in order.
    edits = repair_turns(turns).withColumns({c: F.col(c).cast("string") for c in ("conv_id", "turn")}).fillna("", ["conv_id"])
    columns = ", ".join(f"{c} {kind}" for c, kind in REPORT.items())
    return edits.mapInPandas(report, f"conv_id string, {columns}").withColumn(
        "conv_id", F.nullif("conv_id", F.lit("")).cast(turns.schema["conv_id"].dataType))
