"""Pattern lookups and set operations against a plain Python set model of a
small made-up store holding the awkward cases: the same triple in several
graphs, the default graph, plain, tagged and typed literals with the same
text, an empty literal, blank nodes, and invalid rows."""

from __future__ import annotations

import itertools

import pytest

from quadframe.operators import match as m
from quadframe.operators import setops
from quadframe.operators.validate import store_of, validate_quads
from quadframe.terms import ANY, DEFAULT, QUAD_SCHEMA, Term, blank, iri, literal

EX = "http://ex.org/"
XSD_INT = "http://www.w3.org/2001/XMLSchema#integer"

# Made-up statements for the tests (kind, value, lang, datatype per object).
ROWS = [
    ("iri", EX + "a", EX + "p", "iri", EX + "b", None, None, None),
    ("iri", EX + "a", EX + "p", "iri", EX + "b", None, None, EX + "g1"),
    ("iri", EX + "a", EX + "p", "iri", EX + "b", None, None, EX + "g2"),
    ("iri", EX + "a", EX + "p", "literal", "1", None, None, EX + "g1"),
    ("iri", EX + "a", EX + "p", "literal", "1", "en", None, EX + "g1"),
    ("iri", EX + "a", EX + "p", "literal", "1", None, XSD_INT, EX + "g1"),
    ("iri", EX + "a", EX + "p", "literal", "01", None, XSD_INT, None),
    ("iri", EX + "a", EX + "q", "literal", "", None, None, None),
    ("blank", "b1", EX + "p", "blank", "b2", None, None, EX + "g2"),
    ("blank", "b1", EX + "q", "iri", EX + "a", None, None, None),
    ("iri", EX + "b", EX + "q", "literal", EX + "a", None, None, EX + "g1"),
    ("iri", EX + "a", EX + "p", "iri", EX + "b", None, None, None),  # repeated row
    ("literal", "x", EX + "p", "iri", EX + "b", None, None, None),  # invalid: literal subject
    ("iri", EX + "a", EX + "p", "literal", "z", "en", XSD_INT, None),  # invalid: both
    ("iri", EX + "a", EX + "p", "iri", EX + "b", None, None, ""),  # invalid: empty graph
]
VALID = {r for r in ROWS[:11]}

SUBJECTS = [None, iri(EX + "a"), blank("b1"), literal("x")]
PREDICATES = [None, iri(EX + "p"), blank("p")]
OBJECTS = [None, iri(EX + "b"), blank("b2"), literal("1"), literal("1", lang="en"), literal("1", datatype=XSD_INT),
           literal(EX + "a"), literal("")]
GRAPHS = [ANY, EX + "g1", DEFAULT, EX + "nope"]


def model_match(s: Term | None, p: Term | None, o: Term | None, g: str) -> set:
    out = set()
    for r in VALID:
        if s is not None and (s.kind not in ("iri", "blank") or (r[0], r[1]) != (s.kind, s.value)):
            continue
        if p is not None and (p.kind != "iri" or r[2] != p.value):
            continue
        if o is not None and (r[3], r[4], r[5], r[6]) != (o.kind, o.value, o.lang, o.datatype):
            continue
        if g == DEFAULT and r[7] is not None:
            continue
        if g not in (ANY, DEFAULT) and r[7] != g:
            continue
        out.add(r)
    return out


@pytest.fixture(scope="module")
def quads(spark):
    return store_of(spark.createDataFrame(ROWS, QUAD_SCHEMA)).cache()


def test_store_keeps_distinct_valid_rows(quads):
    assert {tuple(r) for r in quads.collect()} == VALID


def test_validate_names_rules_in_order(spark):
    out = validate_quads(spark.createDataFrame(ROWS, QUAD_SCHEMA)).collect()
    rules = [r.violations for r in out]
    assert rules[12] == ["subject_kind"]
    assert rules[13] == ["lang_and_datatype"]
    assert rules[14] == ["empty_graph"]
    assert all(v == [] for v in rules[:12])


def test_every_pattern_shape_agrees_with_set_model(quads):
    from pyspark.sql import functions as F

    shapes = list(itertools.product(SUBJECTS, PREDICATES, OBJECTS, GRAPHS))
    # Each row lists the shapes it matches, using the predicate ``match`` filters on.
    hits = F.array_compact(F.array(*[
        F.when(m.pattern_condition(s, p, o, g), F.lit(k)) for k, (s, p, o, g) in enumerate(shapes)
    ]))
    got: dict[int, set] = {}
    for r in quads.select("*", hits.alias("shapes")).collect():
        for k in r.shapes:
            got.setdefault(k, set()).add(tuple(r)[:8])
    for k, (s, p, o, g) in enumerate(shapes):
        assert got.get(k, set()) == model_match(s, p, o, g), (s, p, o, g)


def test_match_returns_rows_with_their_own_graph(quads):
    rows = {tuple(r) for r in m.match(quads, iri(EX + "a"), iri(EX + "p"), iri(EX + "b")).collect()}
    assert rows == model_match(iri(EX + "a"), iri(EX + "p"), iri(EX + "b"), ANY)


def test_scan_repeats_triple_per_graph(quads):
    assert m.scan_all(quads).where("o = 'http://ex.org/b' and p = 'http://ex.org/p'").count() == 3


def test_add_is_idempotent_and_keeps_default_graph(spark, quads):
    new = spark.createDataFrame([ROWS[0], ("iri", EX + "n", EX + "p", "literal", "v", None, None, None)], QUAD_SCHEMA)
    once = setops.add_quads(quads, new)
    twice = setops.add_quads(once, new)
    assert {tuple(r) for r in once.collect()} == {tuple(r) for r in twice.collect()}
    assert once.count() == len(VALID) + 1


def test_add_rejects_invalid_batch_whole(spark, quads):
    bad = spark.createDataFrame([ROWS[0], ROWS[13]], QUAD_SCHEMA)
    with pytest.raises(setops.InvalidStatements):
        setops.add_quads(quads, bad)


def test_remove_undoes_add_of_a_new_quad(spark, quads):
    new = spark.createDataFrame([("iri", EX + "n", EX + "p", "literal", "v", None, None, None)], QUAD_SCHEMA)
    back = setops.remove_quads(setops.add_quads(quads, new), new)
    assert {tuple(r) for r in back.collect()} == VALID


def test_remove_without_graph_touches_default_graph_only(spark, quads):
    gone = spark.createDataFrame([ROWS[0]], QUAD_SCHEMA)
    left = {tuple(r) for r in setops.remove_quads(quads, gone).collect()}
    assert ROWS[0] not in left and ROWS[1] in left and ROWS[2] in left


def test_contains_is_exact_and_read_only(spark, quads):
    probes = spark.createDataFrame(
        [(1, *ROWS[0]), (2, *ROWS[1][:7], None), (3, *ROWS[3][:4], "1 ", None, None, EX + "g1"),
         (4, "iri", EX + "zz", EX + "p", "iri", EX + "b", None, None, None)],
        "probe_id long, " + ", ".join(f"{f.name} string" for f in QUAD_SCHEMA.fields),
    )
    got = {r.probe_id: r.present for r in setops.contains(quads, probes).collect()}
    assert got == {1: True, 2: True, 3: False, 4: False}
    assert quads.count() == len(VALID)


def test_drop_graph_and_unknown_graph(quads):
    assert m.scan_graph(setops.drop_graph(quads, EX + "g1"), EX + "g1").count() == 0
    assert setops.drop_graph(quads, EX + "nope").count() == len(VALID)


def test_directed_triangles_against_brute_force(spark):
    """Made-up edge lists with self-links, two-cycles, copies and a hub."""
    import random
    from collections import Counter

    from pyspark.sql import functions as F

    from quadframe.operators.triangles import directed_triangles

    rng = random.Random(7)
    nodes = [f"n{i}" for i in range(9)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(60)]
    edges += [("n0", n) for n in nodes] + [(n, "n0") for n in nodes]  # a hub linked both ways
    edges += [("n3", "n3"), ("n3", "n3"), ("n3", "n4"), ("n4", "n3")]
    want = Counter()
    for a, b in edges:
        for b2, c in edges:
            if b2 != b:
                continue
            for c2, a2 in edges:
                if c2 == c and a2 == a:
                    want[(a, b, c)] += 1
    df = spark.createDataFrame(edges, "a string, b string")
    got = Counter(tuple(r) for r in directed_triangles(df).select("a", "b", "c").collect())
    assert got == want
