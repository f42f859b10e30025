"""Hand-written edge cases: the twelve stored statement shapes with easily
confused literals, and the same four triples written in three syntaxes."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from quadframe.operators import encoding as enc
from quadframe.operators import match as m
from quadframe.sources import lines as L
from quadframe.sources.files import import_files
from quadframe.sources.imports import FILE_GRAPH
from quadframe.terms import QUAD_COLUMNS, blank, iri, literal

EDGE_NQUADS = r"""<urn:x:a> <urn:x:p> <urn:x:b> <urn:x:g1> .
<urn:x:a> <urn:x:p> <urn:x:b> .
<urn:x:a> <urn:x:p> _:n <urn:x:g1> .
<urn:x:a> <urn:x:p> _:n .
<urn:x:a> <urn:x:p> "1" <urn:x:g1> .
<urn:x:a> <urn:x:p> "1" .
_:m <urn:x:p> <urn:x:b> <urn:x:g1> .
_:m <urn:x:p> <urn:x:b> .
_:m <urn:x:p> _:n <urn:x:g1> .
_:m <urn:x:p> _:n .
_:m <urn:x:p> "1" <urn:x:g1> .
_:m <urn:x:p> "1" .
<urn:x:b> <urn:x:q> "1"@en <urn:x:g2> .
<urn:x:b> <urn:x:q> "1"^^<http://www.w3.org/2001/XMLSchema#integer> <urn:x:g2> .
<urn:x:b> <urn:x:q> "01"^^<http://www.w3.org/2001/XMLSchema#integer> <urn:x:g2> .
<urn:x:b> <urn:x:q> "1"^^<http://www.w3.org/2001/XMLSchema#string> <urn:x:g2> .
<urn:x:b> <urn:x:q> "1 " <urn:x:g2> .
<urn:x:b> <urn:x:q> "" <urn:x:g2> .
<urn:x:b> <urn:x:q> "urn:x:b" <urn:x:g2> .
<urn:x:b> <urn:x:q> "say \"hi\"\n\\n café" <urn:x:g2> .
<urn:x:a> <urn:x:p> <urn:x:b> .
"""


@pytest.fixture(scope="module")
def edge(spark):
    rows = [("/edge.nq", i + 1, line) for i, line in enumerate(EDGE_NQUADS.splitlines())]
    parsed = L.parse_lines(spark.createDataFrame(rows, "file string, line_no long, line string"), local_blanks=False)
    assert parsed.where("status <> 'ok'").count() == 0
    return parsed.select(*QUAD_COLUMNS).distinct().cache()


def _probe(spark, quad):
    return spark.createDataFrame([(1, *quad)], "probe_id long, " + ", ".join(f"{c} string" for c in QUAD_COLUMNS))


def test_encoding_counts(edge):
    d = enc.extend_dictionaries(edge)
    assert {k: v.count() for k, v in d.items()} == {"resources": 6, "bnodes": 2, "literals": 9, "contexts": 2}


# The same four triples in three syntaxes, up to the blank node's label.
ONE_NT = """# a comment, then a blank line

<http://example.org/a> <http://example.org/v#name> "chat"@fr .
<http://example.org/a> <http://example.org/v#size> "7"^^<http://www.w3.org/2001/XMLSchema#integer> .
<http://example.org/a> <http://example.org/v#link> _:k .
_:k <http://example.org/v#to> <http://example.org/b> .
"""
ONE_TTL = """@base <http://example.org/> .
@prefix v: <http://example.org/v#> .
<a> v:name "chat"@fr ; v:size 7 ; v:link [ v:to <b> ] .
"""
ONE_RDF = """<rdf:RDF xmlns:rdf="http://www.w3.org/1999/02/22-rdf-syntax-ns#"
         xmlns:v="http://example.org/v#" xml:base="http://example.org/">
  <rdf:Description rdf:about="a">
    <v:name xml:lang="fr">chat</v:name>
    <v:size rdf:datatype="http://www.w3.org/2001/XMLSchema#integer">7</v:size>
    <v:link rdf:parseType="Resource"><v:to rdf:resource="b"/></v:link>
  </rdf:Description>
</rdf:RDF>
"""


@pytest.fixture(scope="module")
def three_files():
    d = tempfile.mkdtemp(prefix="run-f5-")
    for name, text in (("one.nt", ONE_NT), ("one.ttl", ONE_TTL), ("one.rdf", ONE_RDF)):
        with open(os.path.join(d, name), "w", encoding="utf-8") as f:
            f.write(text)
    return d


def test_each_file_alone_gives_four(spark, three_files):
    for name in ("one.nt", "one.ttl", "one.rdf"):
        path = os.path.join(three_files, name)
        once = import_files(spark, path).quads
        twice = import_files(spark, [path, path]).quads
        assert once.count() == 4 and twice.count() == 4, name


def test_all_files_into_one_graph_and_file_graphs(spark, three_files):
    one = import_files(spark, three_files, graph="urn:x:target").quads
    assert one.count() == 8
    assert one.where(F.col("s_kind") == "blank").count() == 3
    per_file = import_files(spark, three_files, graph=FILE_GRAPH).quads
    assert per_file.count() == 12
    assert per_file.select("g").distinct().count() == 3
