"""Joins of bindings whose variables may be unbound (after OPTIONAL or UNION),
against a brute-force model of SPARQL compatibility: two solutions join when
every shared variable is equal or unbound on one side."""

from __future__ import annotations

from collections import Counter

import pytest

from quadframe.operators import patterns as pt
from quadframe.terms import TERM_TYPE, iri


def _t(v):
    return None if v is None else ("iri", "http://ex.org/" + v, None, None)


def _bindings(spark, variables, rows):
    schema = ", ".join(f"{v} {TERM_TYPE.simpleString()}" for v in variables)
    df = spark.createDataFrame([tuple(_t(x) for x in r) for r in rows], schema)
    loose = {v for i, v in enumerate(variables) if any(r[i] is None for r in rows)}
    from pyspark.sql import functions as F

    return df.select(*[pt._mark(F.col(v), v, v in loose) for v in variables])


# Made-up solutions for the test, with unbound (None) values and repeats.
A_VARS, A_ROWS = ["x", "n"], [("a", "1"), ("a", None), ("b", "2"), ("c", None), ("a", "1")]
B_VARS, B_ROWS = ["n", "z"], [("1", "p"), ("2", "q"), (None, "r"), ("3", "s")]


def _compatible(a: dict, b: dict) -> bool:
    return all(a[k] is None or b[k] is None or a[k] == b[k] for k in a.keys() & b.keys())


def _merge(a: dict, b: dict) -> dict:
    out = dict(a)
    for k, v in b.items():
        if out.get(k) is None:
            out[k] = v
    return out


def _model(kind: str) -> Counter:
    a_rows = [dict(zip(A_VARS, r)) for r in A_ROWS]
    b_rows = [dict(zip(B_VARS, r)) for r in B_ROWS]
    cols = ["x", "n", "z"]
    out = Counter()
    for a in a_rows:
        matches = [b for b in b_rows if _compatible(a, b)]
        if kind == "join":
            for b in matches:
                m = _merge(a, b)
                out[tuple(m.get(c) for c in cols)] += 1
        elif kind == "optional":
            for b in matches:
                m = _merge(a, b)
                out[tuple(m.get(c) for c in cols)] += 1
            if not matches:
                out[tuple(a.get(c) for c in cols)] += 1
        elif kind == "without":
            if not matches:
                out[(a["x"], a["n"])] += 1
    return out


def _rows(df, cols) -> Counter:
    return Counter(tuple(None if r[c] is None else r[c].value.rsplit("/", 1)[1] for c in cols) for r in df.collect())


@pytest.mark.parametrize("kind", ["join", "optional", "without"])
def test_unbound_variables_join_like_sparql(spark, kind):
    a = _bindings(spark, A_VARS, A_ROWS)
    b = _bindings(spark, B_VARS, B_ROWS)
    if kind == "join":
        got = _rows(pt.join_bindings(a, b), ["x", "n", "z"])
    elif kind == "optional":
        got = _rows(pt.optional(a, b), ["x", "n", "z"])
    else:
        got = _rows(pt.without(a, b), ["x", "n"])
    assert got == _model(kind)


def test_union_leaves_missing_variables_unbound(spark):
    a = _bindings(spark, ["x", "n"], [("a", "1")])
    b = _bindings(spark, ["x", "z"], [("b", "2")])
    u = pt.union_bindings(a, b)
    assert sorted(u.columns) == ["n", "x", "z"]
    assert pt.maybe_unbound(u) == {"n", "z"}
    rows = {(r.x.value, r.n and r.n.value, r.z and r.z.value) for r in u.collect()}
    assert rows == {("http://ex.org/a", "http://ex.org/1", None), ("http://ex.org/b", None, "http://ex.org/2")}
    assert iri("http://ex.org/a").column() is not None


def test_order_bindings_kinds_numbers_and_times(spark):
    xsd = "http://www.w3.org/2001/XMLSchema#"
    # Made-up terms for the test: kinds, numbers by value, times across zones.
    terms = [
        ("literal", "10", None, xsd + "integer"),
        ("literal", "9.5", None, xsd + "decimal"),
        ("iri", "http://ex.org/z", None, None),
        ("blank", "b", None, None),
        None,
        ("literal", "2020-01-01T12:00:00+02:00", None, xsd + "dateTime"),
        ("literal", "2020-01-01T11:00:00Z", None, xsd + "dateTime"),
    ]
    df = spark.createDataFrame([(t,) for t in terms], f"x {TERM_TYPE.simpleString()}")
    got = [r.x.value if r.x else None for r in pt.order_bindings(df, [("x", True)]).collect()]
    assert got == [None, "b", "http://ex.org/z", "9.5", "10", "2020-01-01T12:00:00+02:00", "2020-01-01T11:00:00Z"]
    top = [r.x.value for r in pt.order_bindings(df, [("x", False)], limit=2).collect()]
    assert top == ["2020-01-01T11:00:00Z", "2020-01-01T12:00:00+02:00"]


def test_string_helpers_against_python(spark):
    import hashlib
    from urllib.parse import quote

    from pyspark.sql import functions as F

    from quadframe.functions import strings as sf

    # Made-up texts for the test, with reserved, unreserved and non-ASCII characters.
    texts = ["a b~*", "Los Angeles", "café/ü?x=1&y=+", "", "100% ✓"]
    df = spark.createDataFrame([(("literal", t, None, None),) for t in texts], f"t {TERM_TYPE.simpleString()}")
    t = F.col("t")
    rows = df.select(sf.encode_for_uri(t).alias("e"), sf.md5(t).alias("m"), sf.sha256(t).alias("h"),
                     sf.strbefore(t, "/").alias("before"), sf.strafter(t, "/").alias("after")).collect()
    for text, r in zip(texts, rows):
        assert r.e == quote(text, safe="-._~")
        assert r.m == hashlib.md5(text.encode()).hexdigest()
        assert r.h == hashlib.sha256(text.encode()).hexdigest()
        assert r.before == (text.split("/", 1)[0] if "/" in text else "")
        assert r.after == (text.split("/", 1)[1] if "/" in text else "")


def test_construct_drops_bad_templates_and_makes_fresh_blanks(spark):
    from quadframe.terms import blank, var

    # Made-up solutions for the test: one with a literal where a subject goes, one unbound.
    schema = f"a {TERM_TYPE.simpleString()}, b {TERM_TYPE.simpleString()}"
    rows = [(_t("x"), ("literal", "v", None, None)), (None, _t("y")), (_t("z"), _t("w"))]
    b = spark.createDataFrame(rows, schema)
    p = iri("http://ex.org/p")
    out = pt.construct(b, [(var("a"), p, var("b")), (var("b"), p, var("a")), (blank("n"), p, var("a"))]).collect()
    triples = {(r.s_kind, r.s, r.o) for r in out}
    assert ("iri", "http://ex.org/x", "v") in triples
    assert ("iri", "http://ex.org/w", "http://ex.org/z") in triples
    assert not any(r.s == "v" for r in out)
    fresh = {r.s for r in out if r.s_kind == "blank"}
    assert len(fresh) == 2  # one new node for each solution with ?a bound
