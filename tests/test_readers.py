"""Readers: N-Triples/N-Quads lines, Turtle and RDF/XML documents, checked on
hand-written inputs, and dumps read back to the same store."""

from __future__ import annotations

import os
import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quadframe.plans.inputs import store
from quadframe.sinks.ntriples import write_nquads
from quadframe.sources import lines as L
from quadframe.sources.documents import parse_documents
from quadframe.sources.imports import FILE_GRAPH, import_corpus
from quadframe.sources.rdfxml import parse_rdfxml
from quadframe.sources.turtle import parse_turtle
from quadframe.terms import QUAD_COLUMNS, RDF, RDF_FIRST, RDF_NIL, RDF_REST, RDF_TYPE, XSD

EX = "http://ex.org/"

# Made-up file lines for the tests, good and malformed.
LINES = [
    ("/d/a.nt", 1, "# a comment"),
    ("/d/a.nt", 2, ""),
    ("/d/a.nt", 3, "   \t "),
    ("/d/a.nt", 4, f'<{EX}s> <{EX}p> "line\\nnext \\"q\\" \\\\ caf\\u00E9 \\U0001F600"@en-GB . # trailing'),
    ("/d/a.nt", 5, f"<{EX}s>\t<{EX}p>\t_:x1 .\r"),
    ("/d/a.nt", 6, f'_:x1 <{EX}v> "7"^^<{XSD}integer> .'),
    ("/d/a.nt", 7, f'<{EX}s> <{EX}p> "" .'),
    ("/d/b.NT", 1, f"<{EX}s> <{EX}p> <{EX}o> ."),
    ("/d/b.NT", 2, f'"lit" <{EX}p> <{EX}o> .'),
    ("/d/c.nq", 1, f"<{EX}s> <{EX}p> <{EX}o> <{EX}g> ."),
    ("/d/c.nq", 2, f"<{EX}s> <{EX}p> _:x1 ."),
    ("/d/d.nq", 1, f"<{EX}s> <{EX}p> <{EX}o> _:g ."),
    ("/d/e.nt", 1, f"<{EX}s> <{EX}p> <{EX}o> <{EX}g> ."),
    ("/d/f.nt", 1, f"<rel> <{EX}p> <{EX}o> ."),
    ("/d/g.nt", 1, f'<{EX}s> <{EX}p> "v"@en^^<{XSD}string> .'),
    ("/d/h.nt", 1, f"<{EX}s> <{EX}p> <{EX}o>"),
    ("/d/i.nt", 1, f"<{EX}s> _:p <{EX}o> ."),
    ("/d/j.nt", 1, f"<{EX}a b> <{EX}p> <{EX}o> ."),
    ("/d/k.txt", 1, f"<{EX}s> <{EX}p> <{EX}o> ."),
]


def _lines(spark):
    return spark.createDataFrame(LINES, "file string, line_no long, line string")


def test_line_status_and_values(spark):
    parsed = {(r.file, r.line_no): r for r in L.parse_lines(_lines(spark), local_blanks=False).collect()}
    assert [parsed[("/d/a.nt", n)].status for n in (1, 2, 3)] == ["skip"] * 3
    r = parsed[("/d/a.nt", 4)]
    assert (r.status, r.o, r.o_lang, r.o_dt) == ("ok", 'line\nnext "q" \\ café \U0001F600', "en-GB", None)
    assert (parsed[("/d/a.nt", 5)].o_kind, parsed[("/d/a.nt", 5)].o) == ("blank", "x1")
    assert parsed[("/d/a.nt", 6)].o_dt == XSD + "integer"
    assert parsed[("/d/a.nt", 7)].o == ""
    assert parsed[("/d/b.NT", 1)].status == "ok"
    assert parsed[("/d/c.nq", 1)].g == EX + "g" and parsed[("/d/c.nq", 2)].g is None
    bad = {k for k, v in parsed.items() if v.status == "bad"}
    assert bad == {("/d/b.NT", 2), ("/d/d.nq", 1), ("/d/e.nt", 1), ("/d/f.nt", 1), ("/d/g.nt", 1), ("/d/h.nt", 1),
                   ("/d/i.nt", 1), ("/d/j.nt", 1), ("/d/k.txt", 1)}


def test_whole_file_rejection_and_local_blanks(spark):
    result = import_corpus(lines=_lines(spark))
    files = {r.file for r in result.rejected.collect()}
    assert "/d/b.NT" in files and "/d/k.txt" in files and "/d/a.nt" not in files
    quads = result.quads.collect()
    assert all(r.s != EX + "o" for r in quads)
    blanks = {r.o for r in quads if r.o_kind == "blank"}
    assert len(blanks) == 2  # _:x1 in a.nt and in c.nq are two nodes
    assert all(b.startswith("f") and b.endswith("_x1") for b in blanks)


def test_file_graphs(spark):
    quads = import_corpus(lines=_lines(spark), graph=FILE_GRAPH).quads.collect()
    assert {r.g for r in quads} == {"file:///d/a.nt", "file:///d/c.nq"}


@settings(max_examples=40, deadline=None)
@given(st.text(alphabet=st.sampled_from(list('ab\\"tnu0A9F\U0001F600é')), max_size=30))
def test_builtin_unescape_equals_python(spark, text):
    got = spark.createDataFrame([(text,)], "v string").select(L.unescape(F.col("v"))).first()[0]
    assert got == L.unescape_text(text)


def test_nquads_dump_reads_back_to_the_store(spark, sf0001):
    q = store(spark, sf0001)
    out = tempfile.mkdtemp(prefix="run-nq-")
    path = os.path.join(out, "dump")
    write_nquads(q, path)
    raw = spark.read.text(path).select(
        F.lit("/dump.nq").alias("file"), F.lit(0).cast("long").alias("line_no"), F.col("value").alias("line")
    )
    parsed = L.parse_lines(raw, local_blanks=False)
    assert parsed.where("status = 'bad'").count() == 0
    back = parsed.where("status = 'ok'").select(*QUAD_COLUMNS)
    assert back.count() == q.count()
    assert back.exceptAll(q).count() == 0 and q.exceptAll(back).count() == 0


TURTLE = """﻿@prefix ex: <http://ex.org/> .
PREFIX xsd: <http://www.w3.org/2001/XMLSchema#>
@base <http://ex.org/base/> .
# made-up document for the test
<a> a ex:T ; ex:n 1, -2.5, 3e2, true ;
    ex:s "x"@en-GB, 'y'^^xsd:string, \"\"\"multi
line\"\"\" ;
    ex:b [ ex:p ex:q\\.r ] ;
    ex:l ( <x> "z" ) ;
    ex:e () .
_:k ex:p <../up> .
"""


def test_turtle_document():
    got = parse_turtle(TURTLE, "file:///doc.ttl")
    t = {(s[1], p[1], o[1], o[2], o[3]) for s, p, o in got}
    a = "http://ex.org/base/a"
    assert (a, RDF_TYPE, "http://ex.org/T", None, None) in t
    assert (a, EX + "n", "1", None, XSD + "integer") in t
    assert (a, EX + "n", "-2.5", None, XSD + "decimal") in t
    assert (a, EX + "n", "3e2", None, XSD + "double") in t
    assert (a, EX + "n", "true", None, XSD + "boolean") in t
    assert (a, EX + "s", "x", "en-GB", None) in t
    assert (a, EX + "s", "y", None, XSD + "string") in t
    assert (a, EX + "s", "multi\nline", None, None) in t
    assert (a, EX + "e", RDF_NIL, None, None) in t
    assert any(p == EX + "p" and o == EX + "q.r" for _, p, o, _, _ in t)
    firsts = [o for _, p, o, _, _ in t if p == RDF_FIRST]
    assert sorted(firsts) == ["http://ex.org/base/x", "z"]
    assert sum(1 for _, p, _, _, _ in t if p == RDF_REST) == 2
    assert ("k", EX + "p", "http://ex.org/up", None, None) in t


def test_turtle_errors():
    for bad in ["<a> <b> <c>", "@prefix ex: <http://ex.org/> . ex:a zz:b ex:c .", "<a> <b> \"open ."]:
        try:
            parse_turtle(bad, "file:///x.ttl")
        except ValueError:
            continue
        raise AssertionError(bad)


RDFXML = """<?xml version="1.0"?>
<!DOCTYPE rdf:RDF [<!ENTITY ex "http://ex.org/">]>
<rdf:RDF xmlns:rdf="http://www.w3.org/1999/02/22-rdf-syntax-ns#" xmlns:ex="http://ex.org/"
         xml:base="http://ex.org/base/">
  <!-- made-up document for the test -->
  <ex:T rdf:about="a" ex:attr="v">
    <ex:name xml:lang="en">A &amp; B</ex:name>
    <ex:n rdf:datatype="&ex;int">5</ex:n>
    <ex:link rdf:resource="#frag"/>
    <ex:node rdf:nodeID="n1"/>
    <ex:res rdf:parseType="Resource"><ex:inner>i</ex:inner></ex:res>
    <ex:nested><rdf:Description rdf:about="b"/></ex:nested>
  </ex:T>
  <rdf:Description rdf:nodeID="n1"><ex:p>q</ex:p></rdf:Description>
</rdf:RDF>"""


def test_rdfxml_document():
    got = parse_rdfxml(RDFXML, "file:///doc.rdf")
    t = {(s[0], s[1], p[1], o[0], o[1], o[2], o[3]) for s, p, o in got}
    a = "http://ex.org/base/a"
    assert ("iri", a, RDF_TYPE, "iri", "http://ex.org/T", None, None) in t
    assert ("iri", a, EX + "attr", "literal", "v", None, None) in t
    assert ("iri", a, EX + "name", "literal", "A & B", "en", None) in t
    assert ("iri", a, EX + "n", "literal", "5", None, EX + "int") in t
    assert ("iri", a, EX + "link", "iri", "http://ex.org/base/#frag", None, None) in t
    assert ("iri", a, EX + "node", "blank", "n1", None, None) in t
    assert ("blank", "n1", EX + "p", "literal", "q", None, None) in t
    assert ("iri", a, EX + "nested", "iri", "http://ex.org/base/b", None, None) in t
    res = [o for s, _, p, o, *_ in t if p == EX + "res"]
    assert len(res) == 1


def test_documents_job_rejects_bad_and_unknown(spark):
    docs = spark.createDataFrame(
        [("/x/a.ttl", TURTLE), ("/x/b.rdf", RDFXML), ("/x/c.XML", "<rdf:RDF"), ("/x/d.txt", "hello")],
        "path string, content string",
    )
    parsed = parse_documents(docs)
    errors = {r.path for r in parsed.where("error is not null").collect()}
    assert errors == {"/x/c.XML", "/x/d.txt"}
    blanks = {r.s for r in parsed.where("s_kind = 'blank'").collect()}
    assert all(b.startswith("f") for b in blanks)


def test_turtle_grammar_corners():
    # Made-up document for the test.
    doc = """@prefix ex: <http://ex.org/> .
[ ex:p ex:o ] .
ex:s ex:n 1.
ex:s ex:list ( ( 1 2 ) [ ex:q "x" ] ) ;; ex:t "t" ; .
@prefix ex: <http://other.org/> .
ex:a ex:b ex:c\\-d , 'single' .
"""
    got = parse_turtle(doc, "file:///c.ttl")
    t = {(s[1], p[1], o[1]) for s, p, o in got}
    assert any(p == "http://ex.org/p" and o == "http://ex.org/o" for _, p, o in t)
    assert ("http://ex.org/s", "http://ex.org/n", "1") in t
    assert ("http://ex.org/s", "http://ex.org/t", "t") in t
    assert ("http://other.org/a", "http://other.org/b", "http://other.org/c-d") in t
    assert ("http://other.org/a", "http://other.org/b", "single") in t
    firsts = sorted(o for _, p, o in t if p == RDF_FIRST and not o.startswith("-"))
    assert firsts == ["1", "2"]


def test_rdfxml_corners():
    # Made-up document for the test.
    doc = """<rdf:RDF xmlns:rdf="http://www.w3.org/1999/02/22-rdf-syntax-ns#" xmlns:ex="http://ex.org/"
         xml:base="http://ex.org/base/" xml:lang="fr">
  <rdf:Seq rdf:about="seq"><rdf:li>one</rdf:li><rdf:li rdf:resource="two"/></rdf:Seq>
  <rdf:Description rdf:about="s">
    <ex:items rdf:parseType="Collection"><rdf:Description rdf:about="x"/><rdf:Description rdf:about="y"/></ex:items>
    <ex:said rdf:ID="stmt" xml:lang="">plain</ex:said>
    <ex:named>nom</ex:named>
    <ex:link ex:label="lbl"/>
  </rdf:Description>
</rdf:RDF>"""
    got = parse_rdfxml(doc, "file:///c.rdf")
    t = {(s[1], p[1], o[1], o[2]) for s, p, o in got}
    rdf = "http://www.w3.org/1999/02/22-rdf-syntax-ns#"
    seq = "http://ex.org/base/seq"
    assert (seq, rdf + "_1", "one", "fr") in t
    assert (seq, rdf + "_2", "http://ex.org/base/two", None) in t
    assert (seq, rdf + "type", rdf + "Seq", None) in t
    firsts = sorted(o for _, p, o, _ in t if p == RDF_FIRST)
    assert firsts == ["http://ex.org/base/x", "http://ex.org/base/y"]
    assert ("http://ex.org/base/s", "http://ex.org/said", "plain", None) in t
    assert ("http://ex.org/base/#stmt", rdf + "object", "plain", None) in t
    assert ("http://ex.org/base/s", "http://ex.org/named", "nom", "fr") in t
    link = [o for s, p, o, _ in t if p == "http://ex.org/link"]
    assert len(link) == 1 and any(s == link[0] and o == "lbl" for s, _, o, _ in t)


def test_literal_xml_keeps_its_prefixes():
    def literal(inner: str) -> str:
        text = (f'<rdf:RDF xmlns:rdf="{RDF}" xmlns:e="http://e/" xmlns:h="http://h/" xmlns:unused="http://u/">'
                f'<rdf:Description><e:p rdf:parseType="Literal">{inner}</e:p></rdf:Description></rdf:RDF>')
        ((_, _, value),) = parse_rdfxml(text, "http://b/")
        assert value[0] == "literal" and value[3] == RDF + "XMLLiteral"
        return value[1]

    assert literal("a &amp; &lt;b") == "a &amp; &lt;b"
    assert literal('x<h:b e:k="1">y<h:i/></h:b> z<h:b/>') == (
        'x<h:b xmlns:e="http://e/" xmlns:h="http://h/" e:k="1">y<h:i></h:i></h:b> z<h:b xmlns:h="http://h/"></h:b>')
    assert literal('<d xmlns="http://d/"><h:c xmlns:h="http://other/"/></d>') == (
        '<d xmlns="http://d/"><h:c xmlns:h="http://other/"></h:c></d>')
    assert literal("<plain>t</plain>") == "<plain>t</plain>"
