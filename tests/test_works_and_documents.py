"""Catalogue tables, place paths, checksums, repair of encoded stores, written
documents and refreshed graphs, on small hand-made stores and against plain Python."""

from __future__ import annotations

import datetime as dt
import decimal
import hashlib
import os
import tempfile
import uuid

import pytest
from conftest import  rows_of

from quadframe.plans import encoded as en
from quadframe.plans import files as fl
from quadframe.plans import works
from quadframe.plans.inputs import DEF, store
from quadframe.session import work_path
from quadframe.sinks import documents
from quadframe.terms import QUAD_SCHEMA, RDF_TYPE, TRIPLE_COLUMNS, XSD

E = "http://ex.org/"
SRC = "http://data.example.net/graph/src/"


def node(x: str) -> tuple[str, str]:
    return ("blank", x[2:]) if x.startswith("_:") else ("iri", E + x)


def quad(s: str, p: str, o, g: str | None = None) -> tuple:
    """``o`` is a node's short name, a class IRI, or (text, language, datatype)."""
    p = p if p.startswith("http") else DEF + p
    if isinstance(o, tuple):
        return (*node(s), p, "literal", o[0], o[1], XSD + o[2] if o[2] else None, g)
    return (*node(s), p, *(("iri", o) if o.startswith("http") else node(o)), None, None, g)


def folder(spark, **tables) -> str:
    d = tempfile.mkdtemp(prefix="quadframe-works-")
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(d, f"{name}.parquet"))
    return d


def fresh(name: str) -> str:
    return f"{name}_{uuid.uuid4().hex[:8]}"


@pytest.fixture(scope="module")
def catalogue(spark) -> str:
    text = lambda t, lang=None: (t, lang, None)
    rows = [
        quad("w1", RDF_TYPE, DEF + "Work"), quad("w1", RDF_TYPE, DEF + "Work", SRC + "1"), quad("_:w2", RDF_TYPE, DEF + "Work"),
        quad("w1", "title", text("Zed", "en")), quad("w1", "title", text("Zed")), quad("w1", "title", text("Ada\n<&>\r", "en")),
        quad("w1", "authoredBy", "a"), quad("w1", "authoredBy", "_:b"), quad("_:w2", "authoredBy", "a"), quad("_:w2", "title", text("")),
        quad("w1", "pages", ("12", None, "integer")), quad("w1", "pages", ("+12", None, "integer")), quad("w1", "pages", ("n/a", None, "integer")),
        quad("_:w2", "pages", ("9007199254740993", None, "integer")),
        quad("w1", "score", ("1.0", None, "decimal")), quad("w1", "score", ("-1.5", None, "decimal")), quad("_:w2", "score", ("0.25", None, "decimal")),
        quad("w1", "published", ("2024-02-30", None, "date")), quad("w1", "published", ("2024-02-28Z", None, "date")),
        quad("_:w2", "published", ("2024-02-28", None, "date")), quad("_:w2", "published", ("12024-01-01", None, "date")),
        quad("w1", "identifier", "_:i"), quad("_:i", "scheme", text("DOI")), quad("_:i", "value", text("10.1/x")), quad("_:i", "value", text("a\x01b")),
        quad("w1", "identifier", "_:j"), quad("_:j", "scheme", text("isbn")), quad("_:j", "value", text("978")),
    ]
    return folder(spark, quads=(rows, QUAD_SCHEMA))


def test_works_table(spark, catalogue):
    name, left = fresh("works"), fresh("left")
    got = {r.work: r for r in works.works_table(spark, catalogue, name, left).collect()}
    one, two = got[E + "w1"], got["w2"]
    assert [tuple(t) for t in one.titles] == [("Ada\n<&>\r", "en"), ("Zed", None), ("Zed", "en")]
    assert [tuple(a) for a in one.authors] == [("blank", "b"), ("iri", E + "a")] and one.dois == ["10.1/x", "a\x01b"]
    assert (one.published, one.pages, one.score) == (dt.date(2024, 2, 28), decimal.Decimal(12), -1.5)
    assert two.dois == [] and two.pages == 9007199254740993 and len(got) == 2 == spark.table(name).count()
    assert sorted(r.o for r in spark.table(left).collect()) == ["2024-02-30", "n/a"]


def test_author_careers(spark, catalogue):
    got = {r.a.value: [t and t.value for t in r[1:]] for r in works.author_career_summary(spark, catalogue).collect()}
    assert got[E + "a"] == ["9007199254741017", "-0.0833333333", "2024-02-28", "12024-01-01"]
    assert got["b"] == ["24", "-0.25", "2024-02-28Z", "2024-02-28Z"]


def test_place_paths(spark):
    links = [("c", "b2"), ("c", "b1"), ("b1", "r2"), ("b2", "r1"), ("d", "c"), ("d", "r2"), ("x", "y"), ("y", "x"), ("r1", "r1"), ("e", "d"), ("e", "x")]
    rows = [quad(a, "locatedIn", b, g) for a, b in links for g in (None, SRC + "1")]
    rows += [quad(p, RDF_TYPE, DEF + "Place") for p in "c d e x r1 alone".split()]
    d = folder(spark, quads=(rows, QUAD_SCHEMA))
    got = {r.place[len(E):]: (r.path and [p[len(E):] for p in r.path], r.depth) for r in works.shortest_place_path(spark, d).collect()}
    assert got == {"c": (["c", "b1", "r2"], 2), "d": (["d", "r2"], 1), "e": (["e", "d", "r2"], 2), "x": (None, None),
                   "r1": (["r1"], 0), "alone": (["alone"], 0)}


def test_repair_merges_entries_and_sets_broken_statements_aside(spark):
    d = folder(
        spark,
        enc_resources=([(1, "s"), (2, "p"), (3, "s"), (4, "int"), (5, "int"), (6, "unused")], "id long, uri string"),
        enc_contexts=([(1, "g"), (2, "g")], "id long, uri string"),
        enc_bnodes=([(1, "b")], "id long, name string"),
        enc_literals=([(1, "7", None, 5), (2, "7", None, 4), (3, "x", "en", 4), (4, "x", None, 99)], "id long, val string, language string, datatype long"),
        enc_triples=([
            (10, 3, None, 2, None, None, 2, 2), (11, 1, None, 2, None, None, 1, 1),  # the same statement
            (12, None, 1, 2, 3, None, None, None),
            (13, 1, 1, 2, 3, None, None, None), (14, 1, None, 2, None, None, None, None), (15, 1, None, 77, 3, None, None, None),
            (16, 1, None, 2, None, None, 3, None), (17, 1, None, 2, None, None, 4, None), (18, 1, None, 2, 3, None, None, 9),
        ], "id long, s_uri long, s_blank long, p_uri long, o_uri long, o_blank long, o_literal long, c_uri long"),
    )
    prefix = fresh("repaired")
    got = sorted(tuple(r) for r in en.repair_encoded_store(spark, d, prefix).collect())
    assert got == [(10, 1, None, 2, None, None, 1, 1), (12, None, 1, 2, 1, None, None, None)]
    reasons = {r.id: r.reasons for r in spark.table(prefix + "_quarantine").collect()}
    assert reasons == {13: ["subject_count"], 14: ["object_count"], 15: ["entry_missing"], 16: ["lang_and_datatype"],
                       17: ["datatype_missing"], 18: ["entry_missing"]}
    assert sorted(r.id for r in spark.table(prefix + "_resources").collect()) == [1, 2, 4]
    assert [tuple(r) for r in spark.table(prefix + "_literals").collect()] == [(1, "7", None, 4)]


def test_repaired_store_decodes_to_the_same_quads(spark, sf0001):
    from quadframe.operators import encoding as enc

    columns = ["s_kind", "s", "p", "o_kind", "o", "o_lang", "o_dt", "g"]
    before = en.read_encoded(spark, sf0001)
    broken, after = enc.repair(before)
    assert broken.count() == 0
    back = enc.decode(after).select(*columns)
    assert rows_of(back) == rows_of(enc.decode(before).select(*columns).distinct())


def test_documents_read_back_unchanged(spark, catalogue):
    left = fresh("not_in_xml")
    rows = fl.export_construct_documents(spark, catalogue, left).collect()
    literals = {f: sorted([(r.o, r.o_lang) for r in rows if r.format == f and r.o_kind == "literal"], key=str) for f in ("turtle", "rdfxml")}
    in_xml = [("", None), ("10.1/x", None), ("978", None), ("Ada\n<&>\r", "en"), ("Zed", None), ("Zed", "en")]
    assert literals["rdfxml"] == sorted(in_xml, key=str)
    assert len(literals["turtle"]) == 7 and ("a\x01b", None) in literals["turtle"]
    assert [r.o for r in spark.table(left).collect()] == ["a\x01b"]
    nodes = {f: {(r.p, r.o) for r in rows if r.format == f and r.o_kind != "literal"} for f in ("turtle", "rdfxml")}
    assert nodes["turtle"] == nodes["rdfxml"] and len(nodes["turtle"]) == 4


def test_unusual_terms_read_back_or_are_left_out(spark):
    # Made-up terms that the store admits although no IRI or language tag looks like this.
    iris = ["http://x/a b", "http://x/\t\n{}|^`\\\"<>", "relative", "", "?q", "//host/p", "http://x/a?b=/../c", "http://../x", "http://x/é🎉 \x85"]
    shortened = ["http://x/a/../b", "http://x/.", "a/./b", "x:.."]
    rows = [("iri", "http://x/s", "http://x/p", "iri", i, None, None) for i in iris + shortened]
    rows += [("iri", i, "http://x/p", "literal", "t", None, i) for i in iris + shortened if i]
    rows += [("iri", "http://x/s", p, "iri", "http://x/o", None, None) for p in ("http://x/a b#p", "http://x/}p", "http://x/../p", "http://x/1")]
    rows += [("iri", "http://x/s", "http://x/p", "literal", "t", tag, None) for tag in ("en_US", "", "de-CH", "a b")]
    triples = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in TRIPLE_COLUMNS))
    cut = {r for r in rows if r[4] in shortened or r[1] in shortened}
    left_out = {
        "turtle": cut | {r for r in rows if r[5] in ("en_US", "", "a b") or r[2] == "http://x/../p"},
        "rdfxml": cut | {r for r in rows if r[5] == "" or r[2] in ("http://x/}p", "http://x/1")},
    }
    for syntax, fits in (("turtle", documents.fits_turtle()), ("rdfxml", documents.fits_rdfxml())):
        path = work_path(spark, "unusual_terms")
        documents.write_documents(triples.where(fits), path, syntax)
        got = {tuple(r) for r in documents.read_documents(spark, path, syntax).collect()}
        assert got == set(rows) - left_out[syntax], syntax


def test_no_statements_still_give_documents(spark):
    d = folder(spark, quads=([], QUAD_SCHEMA))
    assert fl.export_construct_documents(spark, d, fresh("none")).count() == 0


def test_refresh_replaces_only_graphs_with_whole_deliveries(spark):
    old = [quad("a", "p", "old", SRC + "1"), quad("a", "p", "same", SRC + "1"), quad("a", "p", "old", SRC + "2"), quad("a", "p", "old", SRC + "3"), quad("a", "p", "old")]
    line = lambda o, g: f"<{E}a> <{DEF}p> <{E}{o}> <{g}> ."
    files = {"good.nq": [line("same", SRC + "1"), line("new", SRC + "1"), line("new", SRC + "2"), line("new", E + "other")],
             "bad.nq": [line("new", SRC + "2"), "made-up broken line"]}
    rows = [(f, i + 1, text) for f, lines in files.items() for i, text in enumerate(lines)]
    d = folder(spark, quads=(old, QUAD_SCHEMA), nquad_lines=(rows, "file string, line_no long, line string"))
    name, alone = fresh("refreshed"), fresh("alone")
    got = fl.refresh_source_graphs(spark, d, name, fresh("bad"), alone)
    assert sorted((r.change, r.o, r.g) for r in got.collect()) == [("added", E + "new", SRC + "1"), ("removed", E + "old", SRC + "1")]
    assert [r.g for r in spark.table(alone).collect()] == [SRC + "2"]
    before = {tuple(r) for r in store(spark, d).collect()}
    changes = {c: {tuple(r)[1:] for r in got.collect() if r.change == c} for c in ("added", "removed")}
    assert {tuple(r) for r in spark.table(name).collect()} == (before - changes["removed"]) | changes["added"]
