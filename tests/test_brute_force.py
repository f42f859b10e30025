"""Jobs with no SQL statement of their result, checked against plain Python
over the same rows."""

from __future__ import annotations

import math
import re
from collections import Counter
from datetime import date
from decimal import  Decimal

import pytest
from quadframe.plans import encoded as en
from quadframe.plans import graph_patterns as gp
from quadframe.plans import store_reads as sr
from quadframe.plans.inputs import DEF, store
from quadframe.terms import XSD


@pytest.fixture(scope="module")
def rows(spark, sf001):
    return store(spark, sf001).collect()


def _by_p(rows, p):
    return [r for r in rows if r.p == DEF + p]


def _date_parts(kind, value, dt):
    if kind != "literal" or dt != XSD + "date":
        return None, None
    m = re.fullmatch(r"(-?[0-9]{4,})-([0-9]{2})-([0-9]{2})(Z|[+-][0-9]{2}:[0-9]{2})?", value)
    if not m:
        return None, None
    y, mo, d = int(m.group(1)), int(m.group(2)), int(m.group(3))
    try:
        date(y, mo, d)
    except ValueError:
        return None, None
    return y, mo


def test_date_parts(spark, sf001, rows):
    want = Counter((r.s, r.o, *_date_parts(r.o_kind, r.o, r.o_dt)) for r in _by_p(rows, "published"))
    got = Counter((r.w.value, r.d.value, r.year, r.month) for r in gp.date_parts(spark, sf001).collect())
    assert got == want


def test_string_functions(spark, sf001, rows):
    want = Counter()
    for r in _by_p(rows, "name"):
        text = r.o if r.o_kind == "literal" else None
        want[(r.s, r.o, None if text is None else len(text), None if text is None else text.upper(),
              None if text is None else text.startswith("Ka"), None if text is None else text[:3],
              None if text is None else text.replace(" ", ""))] += 1
    got = Counter((r.p.value, r.n.value, r.strlen, r.ucase, r.starts_ka, r.first3, r.no_space)
                  for r in gp.string_functions_report(spark, sf001).collect())
    assert got == want


_NUM = {
    XSD + "integer": r"[+-]?[0-9]+",
    XSD + "decimal": r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)",
    XSD + "double": r"([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?INF|NaN)",
}


def test_author_titles_concat(spark, sf001, rows):
    by_work: dict = {}
    for t in _by_p(rows, "title"):
        if t.o_kind == "literal":
            by_work.setdefault((t.s_kind, t.s), []).append(t.o)
    titles: dict = {}
    for a in _by_p(rows, "authoredBy"):
        for text in by_work.get((a.s_kind, a.s), []):
            titles.setdefault((a.o_kind, a.o, a.o_lang, a.o_dt), set()).add(text)
    got = {tuple(r.a): (Counter(r.titles.split(" ; ")), r.n_titles)
           for r in gp.author_titles_concat(spark, sf001).collect()}
    want = {k: (Counter(v), len(v)) for k, v in titles.items()}
    assert got == want


def test_position_stats_approx_close_to_exact(spark, sf001):
    exact = {r.position: (r.rows, r.distinct_terms) for r in sr.position_stats(spark, sf001).collect()}
    approx = {r.position: (r.rows, r.distinct_terms) for r in sr.position_stats_approx(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for k, (rows_, d) in exact.items():
        assert approx[k][0] == rows_
        assert math.isclose(approx[k][1], d, rel_tol=0.05)


def test_encode_terms_laws(spark, sf001):
    out = en.encode_terms(spark, sf001).collect()
    ids: dict = {}
    for r in out:
        for key, i in ((("res" if r.s_kind == "iri" else "bn", r.s), r.s_id), (("res", r.p), r.p_id),
                       ((("res", r.o) if r.o_kind == "iri" else ("bn", r.o) if r.o_kind == "blank"
                         else ("lit", r.o, r.o_lang, r.o_dt)), r.o_id)):
            assert i is not None and i > 0
            assert ids.setdefault(key, i) == i
        if r.g is not None:
            assert ids.setdefault(("ctx", r.g), r.g_id) == r.g_id
        else:
            assert r.g_id is None
    for d in ("res", "bn", "lit", "ctx"):
        values = [i for k, i in ids.items() if k[0] == d]
        assert len(values) == len(set(values))


def test_distinct_bindings_collapse_graph_copies(spark, sf001, rows):
    want = {((r.s_kind, r.s), (r.o_kind, r.o, r.o_lang, r.o_dt)) for r in _by_p(rows, "memberOf")}
    got = [((r.a.kind, r.a.value), (r.o.kind, r.o.value, r.o.lang, r.o.datatype))
           for r in gp.distinct_bindings(spark, sf001).collect()]
    assert len(got) == len(set(got)) and set(got) == want
