"""Statements written as Turtle and RDF/XML documents.

Every part file is a document of its own. Blank nodes are written under labels
made from their own, so a label means the same node in all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.lookup import lookup_side
from ..sources.rdfxml import parse_rdfxml
from ..sources.turtle import parse_turtle
from ..terms import BLANK, IRI, RDF, TRIPLE_COLUMNS
from .ntriples import triple_line
from .results import write_framed, xml_escape

#: Statements in one document, on average; a reader holds some whole documents.
DOCUMENT_ROWS = 10_000
PARSERS = {"turtle": parse_turtle, "rdfxml": parse_rdfxml}

_NOT_XML = r"[^\x09\x0A\x0D\x20-\x{D7FF}\x{E000}-\x{FFFD}\x{10000}-\x{10FFFF}]"
#: The part of a predicate that names its element; the rest is the namespace.
_LOCAL_NAME = r"[A-Za-z_][A-Za-z0-9_.\-]*\z"
#: Names that RDF/XML gives another meaning than that of a property.
_SYNTAX_NAMES = [RDF + n for n in "li Description RDF ID about parseType resource nodeID datatype bagID aboutEach aboutEachPrefix".split()]

#: Characters that Turtle has in an IRI only by number.
_NOT_IN_IRI = r'[\x00-\x20<>"{}|^`\\]'
#: A path with "." or ".." as a step, which readers shorten.
_DOT_STEPS = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?+(?://[^/?#]*)?+(?:[^?#]*/)?\.\.?(?:[/?#]|\z)"
_LANGUAGE_TAG = r"^[a-zA-Z]+(?:-[a-zA-Z0-9]+)*\z"


def _labelled(q: DataFrame) -> DataFrame:
    """Distinct triples with blank labels that both formats allow."""
    safe = lambda kind, c: F.when(F.col(kind) == BLANK, F.concat(F.lit("b"), F.hex(F.encode(c, "UTF-8")))).otherwise(F.col(c))
    return q.select(*TRIPLE_COLUMNS).distinct().withColumns({"s": safe("s_kind", "s"), "o": safe("o_kind", "o")})


def _stays_as_written(*iris: Column) -> Column:
    return ~F.coalesce(F.exists(F.array_compact(F.array(*iris)), lambda i: i.rlike(_DOT_STEPS)), F.lit(False))


def _node_iris() -> list[Column]:
    return [F.when(F.col("s_kind") == IRI, F.col("s")), F.when(F.col("o_kind") == IRI, F.col("o")), F.col("o_dt")]


def fits_turtle() -> Column:
    """Whether Turtle can hold the current row: a language tag must have the form
    that the syntax asks for, and no IRI a path that readers shorten."""
    return F.coalesce(F.col("o_lang").rlike(_LANGUAGE_TAG), F.lit(True)) & _stays_as_written(F.col("p"), *_node_iris())


def fits_rdfxml() -> Column:
    """Whether RDF/XML can hold the current row: its predicate must end in an
    element name after a namespace without closing braces, which XML parsers
    reject, its texts must consist of characters that XML has, a language tag must
    not be empty, and no IRI of a node or datatype may have a path that readers shorten."""
    texts = F.concat_ws("", "s", "p", "o", "o_lang", "o_dt")
    return (
        F.col("p").rlike("." + _LOCAL_NAME) & ~F.col("p").contains("}") & ~F.col("p").isin(*_SYNTAX_NAMES)
        & ~texts.rlike(_NOT_XML) & F.coalesce(F.col("o_lang") != "", F.lit(True)) & _stays_as_written(*_node_iris())
    )


def _numbered(iri: Column) -> Column:
    """An IRI with the characters that Turtle cannot hold written by number."""
    char = lambda c: F.when(c.rlike(_NOT_IN_IRI), F.concat(F.lit("\\u00"), F.lpad(F.hex(F.ascii(c)), 2, "0"))).otherwise(c)
    return F.when(iri.rlike(_NOT_IN_IRI), F.array_join(F.transform(F.split(iri, ""), char), "")).otherwise(iri)


def _rdfxml_record() -> Column:
    name = F.regexp_extract("p", _LOCAL_NAME, 0)
    space = F.left("p", F.length("p") - F.length(name))
    # Parsers turn raw tabs and line feeds in attributes into spaces.
    inner = lambda value: F.replace(F.replace(xml_escape(value), F.lit("\t"), F.lit("&#9;")), F.lit("\n"), F.lit("&#10;"))
    attribute = lambda key, value: F.concat(F.lit(f' {key}="'), inner(value), F.lit('"'))
    subject = F.when(F.col("s_kind") == BLANK, attribute("rdf:nodeID", F.col("s"))).otherwise(attribute("rdf:about", F.col("s")))
    kind = F.coalesce(attribute("xml:lang", F.col("o_lang")), attribute("rdf:datatype", F.col("o_dt")), F.lit(""))
    value = (
        F.when(F.col("o_kind") == "iri", F.concat(attribute("rdf:resource", F.col("o")), F.lit("/>")))
        .when(F.col("o_kind") == BLANK, F.concat(attribute("rdf:nodeID", F.col("o")), F.lit("/>")))
        .otherwise(F.concat(kind, F.lit(">"), xml_escape(F.col("o")), F.lit("</p:"), name, F.lit(">")))
    )
    return F.concat(F.lit("<rdf:Description"), subject, F.lit("><p:"), name, attribute("xmlns:p", space), value, F.lit("</rdf:Description>"))


def write_documents(q: DataFrame, path: str, syntax: str) -> None:
    """Write the distinct triples of ``q`` as 'turtle' or 'rdfxml' documents. Rows
    that ``fits_turtle`` or ``fits_rdfxml`` excludes must be left out before."""
    triples = lookup_side(_labelled(q))
    triples = triples.repartition(triples.count() // DOCUMENT_ROWS + 1)
    if syntax == "turtle":
        triples = triples.withColumns({
            "s": _numbered(F.col("s")), "p": _numbered(F.col("p")), "o_dt": _numbered(F.col("o_dt")),
            "o": F.when(F.col("o_kind") == IRI, _numbered(F.col("o"))).otherwise(F.col("o")),
        })
        write_framed(triples.select(triple_line().alias("record")), path, "# RDF statements")
    elif syntax == "rdfxml":
        head = f'<?xml version="1.0" encoding="UTF-8"?>\n<rdf:RDF xmlns:rdf="{RDF}">'
        write_framed(triples.select(_rdfxml_record().alias("record")), path, head, "</rdf:RDF>")
    else:
        raise ValueError(f"unknown document syntax {syntax!r}")


def read_documents(spark: SparkSession, path: str, syntax: str) -> DataFrame:
    """The triples that written documents hold. A document that does not parse
    fails the job. There is no base, so relative IRIs stay as they are."""
    parse = PARSERS[syntax]

    def read(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for text in part["value"]:
                rows = [(s[0], s[1], p[1], *o) for s, p, o in parse(text, "")]
                yield pd.DataFrame(rows, columns=TRIPLE_COLUMNS)

    return spark.read.text(path, wholetext=True).mapInPandas(read, ", ".join(f"{c} string" for c in TRIPLE_COLUMNS)).distinct()
