"""Exact and near copies, repeated passages and vectors against brute force.

All texts here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from quadframe.llm import near_dedup
from quadframe.llm.components import connected_components
from quadframe.llm.exact_dedup import mark_exact_copies
from quadframe.llm.near_dedup import link_near_copies
from quadframe.llm.passages import remove_repeats
from quadframe.llm.vectors import link_near_vectors, tile_groups

DOCS = "doc_id long, text string, body string, count long"
WORDS = [a + b for a in "bdfgklmnprst" for b in ("a", "e", "io", "u")]


def documents(spark, rows):
    """Rows with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], DOCS)


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + r.choice(WORDS) for _ in range(n))


def made_texts() -> list[tuple[int | None, str | None]]:
    r = random.Random(5)
    passage = prose(99, 120)
    rows: list[tuple[int | None, str | None]] = [(i, prose(i, 20 + 7 * i)) for i in range(30)]
    for i in range(30, 60):
        words = prose(i % 7, 150).split()
        for _ in range(i % 9):
            words[r.randrange(len(words))] = "edited"
        rows.append((i, " ".join(words)))
    rows += [(60 + i, prose(200 + i, 40) + "\n" + passage + " " + prose(300 + i, 30)) for i in range(8)]
    rows += [(70, None), (71, ""), (72, " \n\t"), (73, "one"), (74, "ONE"), (75, "one  "), (None, prose(3, 41)), (76, "é" * 500), (77, "ab" * 600)]
    rows += [(80, prose(1, 27)), (80, prose(1, 27)), (80, prose(2, 34))]
    return rows


def components(n, links):
    parent = list(range(n))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        parent[max(root(a), root(b))] = min(root(a), root(b))
    return [root(i) for i in range(n)]


def smallest_ids(ids, roots):
    least: dict[int, int] = {}
    for i, r in zip(ids, roots):
        if i is not None:
            least[r] = min(least.get(r, i), i)
    return [least.get(r, i) for i, r in zip(ids, roots)]


def test_exact_copies(spark):
    rows = made_texts()
    rows += [(1000 + i, " hot  text " if i % 3 else "hot text") for i in range(150)]
    body = [re.sub(r"[\x20\x09-\x0D]", "", t or "") for _, t in rows]
    groups: dict[str, list[int]] = {}
    for i, b in enumerate(body):
        groups.setdefault(b, []).append(i)
    got = mark_exact_copies(documents(spark, rows)).collect()
    want = Counter()
    for members in groups.values():
        best = min(members, key=lambda i: (-len(rows[i][1] or ""), rows[i][0] is None, rows[i][0] or 0))
        want.update((rows[i][0], rows[best][0], len(members), hashlib.sha256(body[i].encode()).hexdigest()) for i in members)
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in got) == want
    assert Counter(r["text_sha256"] for r in got if r["kept"]) == Counter(hashlib.sha256(b.encode()).hexdigest() for b in groups)
    assert all(r["doc_id"] == r["keep_id"] for r in got if r["kept"])


@pytest.mark.parametrize("words", [4, 5])
def test_near_copies(spark, words):
    rows = made_texts()
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = []
    for _, t in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(low))
        sets.append({tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and b and 100 * len(a & b) >= 80 * len(a | b)]
    ids = [i for i, _ in rows]
    want = Counter(zip(ids, map(len, sets), smallest_ids(ids, components(len(rows), links))))
    got = link_near_copies(documents(spark, rows), words).collect()
    assert Counter((r["doc_id"], r["n_shingles"], r["component_id"]) for r in got) == want
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)


def test_repeated_passages(spark):
    rows = made_texts()
    texts = [(t or "").encode() for _, t in rows]
    starts = Counter(t[p : p + 400] for t in texts for p in range(len(t) - 399))
    want = Counter()
    for (i, _), t in zip(rows, texts):
        gone = bytearray(len(t))
        for p in range(len(t) - 399):
            if starts[t[p : p + 400]] > 1:
                gone[p : p + 400] = b"\1" * 400
        want[i, len(t), len(re.findall(b"\1+", gone)), bytes(b for b, g in zip(t, gone) if not g)] += 1
    got = remove_repeats(documents(spark, rows)).collect()
    assert Counter((r["doc_id"], r["n_bytes"], len(r["spans"]), bytes(r["kept"])) for r in got) == want


def test_near_vectors(spark):
    r = np.random.default_rng(4)
    base = r.normal(size=(40, 24))
    rows = [(i, v.tolist(), 1) for i, v in enumerate(np.concatenate([base, base[:25] + r.normal(size=(25, 24)) * r.uniform(0.1, 0.6, (25, 1)), base[:3], base[:2] * 3]))]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [float("inf")] + [1.0] * 23, [None] + [1.0] * 23, [1.0] * 5]
    rows += [(200 + i, v, 1) for i, v in enumerate(odd)] + [(None, base[5].tolist(), 1)]
    good = {i: np.array(v) for i, (_, v, _) in enumerate(rows) if v and len(v) == 24 and None not in v and np.isfinite(v).all() and any(v)}
    links = [(i, j) for i, a in good.items() for j, b in good.items() if j < i and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.9]
    counts = Counter(x for link in links for x in link)
    ids = [i for i, _, _ in rows]
    want = Counter(zip(ids, [counts[i] for i in range(len(rows))], smallest_ids(ids, components(len(rows), links))))
    got = link_near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, node long")).collect()
    assert Counter((r["vec_id"], r["n_links"], r["component_id"]) for r in got) == want


def test_links_of_a_large_group_take_no_memory():
    r = np.random.default_rng(5)
    peaks = []
    for n in (3000, 9000):
        data = r.normal(size=16) + r.normal(size=(n, 16)) * 0.01
        data[0] = -data[0]
        tracemalloc.start()
        n_links, tied = tile_groups(data, np.ones(n, dtype=np.int64), n, 0, 0.9)
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        assert n_links.tolist() == [0] + [n - 2] * (n - 1) and tied.tolist() == [0] + [1] * (n - 1)
    # Nine times the links; only the part of the product computed at once is larger.
    assert peaks[1] < 4 * peaks[0]


def test_components_of_a_long_path(spark):
    order = random.Random(1).sample(range(60), 60)
    links = spark.createDataFrame(list(zip(order, order[1:])) + [(70, 71), (71, 70), (80, 80)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(1, 60)}, 71: 70}


@pytest.mark.parametrize("operator", [mark_exact_copies, link_near_copies, remove_repeats])
def test_no_documents(spark, operator):
    assert operator(documents(spark, [])).collect() == []


def test_no_vectors(spark):
    assert link_near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []


def test_sketches_never_rule_out_links_of_short_texts():
    most = near_dedup._most_toggled(80).astype(int)
    # Of 5, 10 and 15 shingles, one in five is in one text only and toggles two bits at most.
    assert all(most[union * 9 // 5] >= 2 * union // 5 for union in (5, 10, 15))
