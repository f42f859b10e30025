"""Frequent lines, document proofs and repaired conversations against plain versions.

All texts and chat turns here are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from heapq import heappop, heappush

import pytest
from pyspark.sql import functions as F

from quadframe.llm import conversations, merkle
from quadframe.llm.frequent_lines import drop_frequent_lines

WHITE = " \t\n\x0b\f\r"


def h(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def ascii_lower(text: str) -> str:
    return "".join(c.lower() if c < "\x80" else c for c in text)


def test_frequent_lines(spark):
    r = random.Random(1)
    pool = ["Menu", "  menu\t", "ÄRGER", "ärger", "", " ", "\r", "One more line", "Home | About"] + [f"line {i}" for i in range(60)]
    texts = ["\n".join(r.choice(pool) for _ in range(r.randrange(0, 30))) for _ in range(60)]
    texts += [None, "", "\n", "Menu", "Menu\nMenu", "x\n" * 3000 + "Menu", "tail\n"]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(None, texts[0], "x", 1), (5, texts[5], "x", 1), (5, texts[6], "x", 1)]
    key = lambda line: ascii_lower(line.strip(WHITE))
    held = Counter(k for _, t, *_ in rows for k in {key(line) for line in (t or "").split("\n")})
    want = []
    for i, t, *_ in rows:
        lines = (t or "").split("\n")
        kept = [line for line in lines if key(line) == "" or held[key(line)] < 10]
        want.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, hash string, count long")
    got = [tuple(x) for x in drop_frequent_lines(docs).select("doc_id", "n_lines", "n_dropped", "kept").collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert sum(w[2] for w in want) > 300
    assert drop_frequent_lines(docs.limit(0)).count() == 0


def climb(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root over some nodes, and each node's siblings on the way."""
    beside, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for i in run:
                for x in under[i]:
                    beside[x] += [nodes[j] for j in run if j != i]
        under = [[x for i in run for x in under[i]] for run in runs]
        nodes = [h("".join(nodes[i] for i in run)) for run in runs]
    return nodes[0], beside


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_document_proofs(spark, levels):
    sizes = {None: 1, "": 3, "a": 40, "b": 9, "é": 10, "z": 1}
    rows = [(i, s, "en" if i % 3 else None, i if i % 4 else None, f"Text é\n{i}" if i % 5 else None, "x")
            for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    rows += [(None, "a", None, None, None, "x"), (7, "a", "de", 1, "same id", "x"), (7, "a", "de", 1, "same id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string, size string")
    copy = F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    got = merkle.prove_documents(docs.withColumn("copy", copy), received="copy", block_height=levels).collect()

    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaves = defaultdict(list)
    for row in rows:
        leaves[row[1]].append((row[0] is not None, row[0] or 0, h("".join(map(field, row[:5]))), row))
    sources = sorted(leaves, key=lambda s: (s is not None, (s or "").encode()))
    subroots, inner = {}, {}
    for s in sources:
        leaves[s].sort(key=lambda x: x[:3])
        subroots[s], inner[s] = climb([x[2] for x in leaves[s]])
    root, outer = climb([subroots[s] for s in sources])
    want = []
    for s, above in zip(sources, outer):
        for (_, _, leaf, row), beside in zip(leaves[s], inner[s]):
            harmed = row[0] is not None and row[0] % 2 == 0 and row[4] is not None
            want.append((row[0], leaf, subroots[s], root, "".join(beside + above), not harmed))
    found = [(g.doc_id, g.leaf, g.subroot, g.root, "".join(b + a for b, a in zip(g.before, g.after)), g.verified) for g in got]
    assert sorted(found, key=repr) == sorted(want, key=repr)
    assert all((g.folded_root == g.root) == g.verified for g in got)


def test_no_documents_to_prove(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, lang string, n_chars long, text string")
    assert merkle.prove_documents(docs).count() == 0


def fault_of(turns, i):
    role, text = turns[i]
    words = text.strip(WHITE)
    if not words:
        return "blank"
    return "duplicate" if turns[i] in turns[:i] else None if words[-1] in ".!?" else "truncated"


def cheapest(turns: list[tuple[str, str]]) -> tuple[int, str, list[tuple[str, str]]]:
    """The least cost, then the least letters, by trying edits in that order."""
    faults = [fault_of(turns, i) for i in range(len(turns))]
    queue, seen = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, roles, out = heappop(queue)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, list(out)
        if (i, roles[-1:], roles == "s") in seen or not re.fullmatch("(s?(ua)*u?)?", roles):
            continue
        seen.add((i, roles[-1:], roles == "s"))
        options = [(2, "I", i, r, "") for r in ("user", "assistant")]
        if i < len(turns):
            role, text = turns[i]
            options.append((3, "D", i + 1, None, None))
            if faults[i] in (None, "truncated"):
                cut = faults[i] == "truncated"
                options.append((cut, "K", i + 1, role, text))
                options += [(2 + cut, "R", i + 1, r, text) for r in ("user", "assistant")]
        for more, letter, j, role, text in options:
            heappush(queue, (cost + more, audit + letter, j, roles + (role or "")[:1], out if role is None else (*out, (role, text))))


def made_talk(r: random.Random, n: int) -> list[tuple[str, str]]:
    roles = ["system"] * (r.random() < 0.4) + ["user", "assistant"] * n
    turns = [(role, r.choice(["Yes.", "No!", "Why?", "cut", "", " "] + [f"Turn {i}." for _ in range(9)])) for i, role in enumerate(roles[:n])]
    return [(r.choice(["user", "assistant", "system", "tool"]), t) if r.random() < 0.25 else (role, t) for role, t in turns if r.random() < 0.9]


@pytest.mark.parametrize("settle_after", [1, 3, 32])
def test_cheapest_edits(monkeypatch, settle_after):
    monkeypatch.setattr(conversations, "SETTLE_AFTER", settle_after)
    r = random.Random(settle_after)
    for _ in range(700):
        turns = made_talk(r, r.randrange(0, 14))
        rows = [("1", str(i), role, text, fault_of(turns, i)) for i, (role, text) in enumerate(turns)]
        edits = list(conversations._repaired("1", rows))
        cost, audit, repaired = cheapest(turns)
        assert "".join(e[2] for e in edits) == audit
        assert [(e[5], e[6]) for e in edits if e[2] != "D"] == repaired
        assert conversations._report(edits)[5] == cost


def test_repaired_conversations(spark):
    r = random.Random(3)
    rows = []
    for c in [None, *range(40)]:
        turns = made_talk(r, 3 if c != 7 else 3000)
        rows += [(c, None if i == 0 and r.random() < 0.3 else i + (i > 1), role, text, 0) for i, (role, text) in enumerate(turns)]
    rows += [(99, None, None, None, 0)]
    talks = defaultdict(list)
    for c, turn, role, text, _ in rows:
        talks[c].append((turn, role or " ", text or " " if text is None else text))
    want = {}
    for c, turns in talks.items():
        said = [t[1:] for t in turns]
        faults = Counter(fault_of(said, i) for i in range(len(said)))
        numbers = {t[0] for t in turns} - {None}
        cost, audit, repaired = cheapest(said)
        want[c] = (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, faults["blank"], faults["duplicate"], faults["truncated"],
                   sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:])),
                   cost, audit, h("\n".join(f"{role}:{text}" for role, text in repaired)))
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place long")
    got = {x[0]: tuple(x[1:]) for x in conversations.report_repairs(table).collect()}
    assert got == want
    assert conversations.report_repairs(table.limit(0)).count() == 0
