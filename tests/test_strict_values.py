"""Values, stores, parsers and joins at their limits, checked against plain Python."""

from __future__ import annotations

import math
import os
from decimal import  Decimal

import pytest
from pyspark.sql import functions as F

from quadframe import tables
from quadframe.operators import encoding as enc
from quadframe.operators import patterns as pt
from quadframe.operators import views
from quadframe.session import work_path
from quadframe.sinks import results as rs
from quadframe.sources.lines import parse_lines
from quadframe.sources.rdfxml import parse_rdfxml
from quadframe.sources.turtle import parse_turtle
from quadframe.terms import QUAD_SCHEMA, XSD_DECIMAL, XSD_DOUBLE, XSD_INTEGER, TERM_TYPE, iri

QUAD = ("iri", "http://e/s", "http://e/p", "iri", "http://e/o", None, None, None)


def literals(spark, rows):
    return spark.createDataFrame([(("literal", v, None, dt),) for v, dt in rows], f"t {TERM_TYPE.simpleString()}")


def test_close_large_numbers_sort_by_value(spark):
    rows = [("9007199254740993", XSD_INTEGER), ("9007199254740992", XSD_DECIMAL), ("9007199254740994.5", XSD_DECIMAL), ("-9007199254740993", XSD_INTEGER),
            ("-9007199254740992", XSD_INTEGER), ("1e3", XSD_DOUBLE), ("INF", XSD_DOUBLE), ("-INF", XSD_DOUBLE), ("1" + "0" * 60, XSD_INTEGER)]
    want = ["-INF", "-9007199254740993", "-9007199254740992", "1e3", "9007199254740992", "9007199254740993", "9007199254740994.5", "1" + "0" * 60, "INF"]
    df = literals(spark, rows)
    for ascending in (True, False):
        got = [r.t.value for r in pt.order_bindings(df, [("t", ascending)]).collect()]
        assert got == want[::1 if ascending else -1]


def test_unbound_right_rows_are_compatible_with_all(spark):
    a = pt.values(spark, [{"x": iri("http://e/1")}], ["x"])
    b = pt.values(spark, [{"x": None}, {"x": iri("http://e/2")}], ["x"])
    assert pt.optional(a, b).count() == 1
    assert pt.without(a, b).count() == 0


def test_store_survives_failed_writes_and_drops(spark):
    dump = spark.createDataFrame([QUAD], QUAD_SCHEMA)
    location = work_path(spark, "left-over")
    os.makedirs(os.path.join(location.removeprefix("file:"), "store-unfinished"))
    name = "strict_store"
    assert tables.create_store_table(spark, name, dump, location).count() == 1
    tables.clear_store(spark, name, drop=True)
    assert tables.create_store_table(spark, name, dump.limit(0), location).count() == 0
    tables.clear_store(spark, name, drop=True)
    assert tables.create_store_table(spark, name, dump, location).count() == 1
    tables.clear_store(spark, name, drop=True)


@pytest.mark.parametrize("line, status", [
    ("_:a:b <http://e/p> <http://e/o> .", "ok"),
    ("_:á <http://e/p> <http://e/o> .", "ok"),
    ("<http://e/s> <http://e/p> <http://e/o> . # a\u0085b c", "ok"),
    (r'<http://e/s> <http://e/p> "\uD800" .', "bad"),
    (r'<http://e/s> <http://e/p> "\U00110000" .', "bad"),
    (r'<http://e/s> <http://e/p> "\U0010FFFF퟿" .', "ok"),
])
def test_line_grammar(spark, line, status):
    df = spark.createDataFrame([("a.nt", 1, line)], "file string, line_no long, line string")
    assert parse_lines(df).first()["status"] == status


def test_turtle_rejects_surrogate_escapes():
    with pytest.raises(ValueError):
        parse_turtle(r'<http://e/s> <http://e/p> "\uD800" .', "http://e/", lambda x: x)


def test_turtle_needs_a_predicate_after_empty_brackets():
    with pytest.raises(ValueError):
        parse_turtle("[] .", "http://e/")
    assert len(parse_turtle("[ <http://e/p> 1 ] . [] <http://e/p> 2 .", "http://e/")) == 2


RDF = 'xmlns:rdf="http://www.w3.org/1999/02/22-rdf-syntax-ns#" xmlns:e="http://e/"'


@pytest.mark.parametrize("body", [
    '<rdf:Description rdf:about="a" rdf:nodeID="b"/>',
    '<rdf:Description rdf:ID="a"/><rdf:Description rdf:ID="a"/>',
    '<rdf:Description rdf:nodeID="1 b"/>',
    '<rdf:Description rdf:aboutEach="a"/>',
    '<rdf:Description rdf:about="a">stray<e:p>x</e:p></rdf:Description>',
    '<rdf:li rdf:about="a"/>',
    *[f'<rdf:Description rdf:about="a"><e:p rdf:resource="b"{more}</e:p></rdf:Description>' for more in (
        ">text", "><rdf:Description/>", ' rdf:nodeID="n">', ' rdf:datatype="d">', ' rdf:parseType="Literal">')],
])
def test_rdfxml_rejects(body):
    with pytest.raises(ValueError):
        parse_rdfxml(f"<rdf:RDF {RDF}>{body}</rdf:RDF>", "http://e/")


def test_rdfxml_reads_unknown_parse_types_as_literals():
    (triple,) = parse_rdfxml(f'<rdf:RDF {RDF}><rdf:Description rdf:about="a"><e:p rdf:parseType="x">1 &lt; 2</e:p></rdf:Description></rdf:RDF>', "http://e/")
    assert triple[2][:2] == ("literal", "1 &lt; 2")


@pytest.mark.parametrize("fmt", ["csv", "tsv", "json", "xml", "turtle", "rdfxml"])
def test_empty_results_are_documents(spark, fmt):
    b = pt.values(spark, [], ["x"])
    path = work_path(spark, f"empty-{fmt}")
    rs.write_results(b, path, fmt)
    text = "\n".join(r["record"] for r in rs.read_records(spark, path).collect())
    assert "x" in text


def encoded_store(spark):
    return enc.Encoded(
        spark.createDataFrame([(1, 7, None, 8, None, None, 3, None), (2, None, 5, 8, 7, None, None, 4), (3, 7, None, 8, None, None, 6, None)],
                              "id long, s_uri long, s_blank long, p_uri long, o_uri long, o_blank long, o_literal long, c_uri long"),
        spark.createDataFrame([(7, "http://e/s"), (8, "http://e/p"), (9, "http://e/dt"), (10, "http://e/dt")], "id long, uri string"),
        spark.createDataFrame([(5, "b")], "id long, name string"),
        spark.createDataFrame([(3, "v", "en", None), (6, "", None, 9)], "id long, val string, language string, datatype long"),
        spark.createDataFrame([(4, "http://e/g")], "id long, uri string"),
    )


def test_details_and_decoding(spark):
    e = encoded_store(spark)
    assert [tuple(r) for r in views.details_view(e).orderBy("stid").collect()] == [
        (1, "7,N", 8, "N,N,3", None, "http://e/s", "http://e/p", "v@en"),
        (2, "N,5", 8, "7,N,N", 4, "b", "http://e/p", "http://e/s"),
        (3, "7,N", 8, "N,N,6", None, "http://e/s", "http://e/p", "^9"),
    ]
    assert [tuple(r) for r in enc.decode(e).orderBy("statement_id").collect()] == [
        (1, "iri", "http://e/s", "http://e/p", "literal", "v", "en", None, None),
        (2, "blank", "b", "http://e/p", "iri", "http://e/s", None, None, "http://e/g"),
        (3, "iri", "http://e/s", "http://e/p", "literal", "", None, "http://e/dt", None),
    ]


def test_repeated_dictionary_entries_do_not_multiply(spark):
    e = encoded_store(spark)
    new = spark.createDataFrame([("iri", "http://e/s", "http://e/p", "literal", "fresh", None, "http://e/dt", None)], QUAD_SCHEMA)
    quads, tables_ = enc.encode_terms(new, e)
    assert quads.count() == 1
    assert tables_.literals.where("val = 'fresh'").count() == 1
    assert math.isfinite(tables_.literals.agg(F.max("id")).first()[0])
