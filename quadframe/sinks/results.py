"""Bindings tables written in the SPARQL result formats.

Every format is rendered with built-in column expressions, one text record per
solution. Formats that need a header (CSV, TSV) or a document frame (JSON,
XML, Turtle and RDF/XML result sets) get it per output partition from a small
Arrow-batched step that only prepends and appends text, so each part file is
a complete document and the write stays fully parallel.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..terms import BLANK, IRI, LITERAL
from .ntriples import nt_term_struct

RESULT_SET_NS = "http://www.w3.org/2001/sw/DataAccess/tests/result-set#"
RDF_NS = "http://www.w3.org/1999/02/22-rdf-syntax-ns#"
SPARQL_RESULTS_NS = "http://www.w3.org/2005/sparql-results#"


def _kind(t: Column) -> Column:
    return t.getField("kind")


def csv_field(t: Column) -> Column:
    """A bare value: IRI or literal text, '_:' + label for blank nodes, '' when unbound.
    Quoted, with inner quotes doubled, when it holds a comma, quote, CR or LF."""
    bare = F.coalesce(
        F.when(_kind(t) == BLANK, F.concat(F.lit("_:"), t.getField("value"))).otherwise(t.getField("value")),
        F.lit(""),
    )
    quoted = F.concat(F.lit('"'), F.replace(bare, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(bare.rlike('[,"\r\n]'), quoted).otherwise(bare)


def tsv_field(t: Column) -> Column:
    """A term in N-Triples form (escaped, so no raw tab or line break); '' when unbound."""
    return F.coalesce(nt_term_struct(t), F.lit(""))


def csv_records(b: DataFrame) -> DataFrame:
    return b.select(F.concat_ws(",", *[csv_field(F.col(f"`{v}`")) for v in b.columns]).alias("record"))


def tsv_records(b: DataFrame) -> DataFrame:
    return b.select(F.concat_ws("\t", *[tsv_field(F.col(f"`{v}`")) for v in b.columns]).alias("record"))


def json_term(t: Column) -> Column:
    """The SPARQL JSON object of a term; NULL (left out of its row) when unbound."""
    kind = _kind(t)
    type_ = F.when(kind == IRI, F.lit("uri")).when(kind == BLANK, F.lit("bnode")).otherwise(F.lit("literal"))
    return F.when(
        t.isNotNull(),
        F.struct(
            type_.alias("type"),
            t.getField("value").alias("value"),
            t.getField("lang").alias("xml:lang"),
            t.getField("datatype").alias("datatype"),
        ),
    )


def json_records(b: DataFrame) -> DataFrame:
    return b.select(F.to_json(F.struct(*[json_term(F.col(f"`{v}`")).alias(v) for v in b.columns])).alias("record"))


def xml_escape(text: Column) -> Column:
    e = F.replace(text, F.lit("&"), F.lit("&amp;"))
    e = F.replace(e, F.lit("<"), F.lit("&lt;"))
    e = F.replace(e, F.lit(">"), F.lit("&gt;"))
    e = F.replace(e, F.lit("\r"), F.lit("&#13;"))
    return F.replace(e, F.lit('"'), F.lit("&quot;"))


def _lit_attrs(t: Column) -> Column:
    return (
        F.when(t.getField("lang").isNotNull(), F.concat(F.lit(' xml:lang="'), xml_escape(t.getField("lang")), F.lit('"')))
        .when(t.getField("datatype").isNotNull(),
              F.concat(F.lit(' datatype="'), xml_escape(t.getField("datatype")), F.lit('"')))
        .otherwise(F.lit(""))
    )


def xml_binding(name: str, t: Column) -> Column:
    value = xml_escape(t.getField("value"))
    kind = _kind(t)
    inner = (
        F.when(kind == IRI, F.concat(F.lit("<uri>"), value, F.lit("</uri>")))
        .when(kind == BLANK, F.concat(F.lit("<bnode>"), value, F.lit("</bnode>")))
        .otherwise(F.concat(F.lit("<literal"), _lit_attrs(t), F.lit(">"), value, F.lit("</literal>")))
    )
    return F.when(t.isNotNull(), F.concat(F.lit(f'<binding name="{name}">'), inner, F.lit("</binding>")))


def xml_records(b: DataFrame) -> DataFrame:
    parts = [xml_binding(v, F.col(f"`{v}`")) for v in b.columns]
    return b.select(F.concat(F.lit("<result>"), F.concat_ws("", *parts), F.lit("</result>")).alias("record"))


def turtle_records(b: DataFrame) -> DataFrame:
    """One result-set solution per line, each binding a nested blank node."""
    def binding(v: str) -> Column:
        t = F.col(f"`{v}`")
        return F.when(t.isNotNull(), F.concat(F.lit(f'[ rs:variable "{v}" ; rs:value '), nt_term_struct(t), F.lit(" ]")))

    bindings = F.concat_ws(" , ", *[binding(v) for v in b.columns])
    solution = F.when(bindings == "", F.lit("_:rs rs:solution [ ] .")).otherwise(
        F.concat(F.lit("_:rs rs:solution [ rs:binding "), bindings, F.lit(" ] ."))
    )
    return b.select(solution.alias("record"))


def rdfxml_records(b: DataFrame) -> DataFrame:
    """One result-set solution per record, as an RDF/XML property of the result set."""
    def binding(v: str) -> Column:
        t = F.col(f"`{v}`")
        value = xml_escape(t.getField("value"))
        kind = _kind(t)
        val = (
            F.when(kind == IRI, F.concat(F.lit('<rs:value rdf:resource="'), value, F.lit('"/>')))
            .when(kind == BLANK, F.concat(F.lit('<rs:value rdf:nodeID="'), value, F.lit('"/>')))
            .when(kind == LITERAL, F.concat(
                F.lit("<rs:value"),
                F.when(t.getField("lang").isNotNull(),
                       F.concat(F.lit(' xml:lang="'), xml_escape(t.getField("lang")), F.lit('"')))
                .when(t.getField("datatype").isNotNull(),
                      F.concat(F.lit(' rdf:datatype="'), xml_escape(t.getField("datatype")), F.lit('"')))
                .otherwise(F.lit("")),
                F.lit(">"), value, F.lit("</rs:value>"),
            ))
        )
        return F.when(t.isNotNull(), F.concat(
            F.lit(f'<rs:binding rdf:parseType="Resource"><rs:variable>{v}</rs:variable>'), val,
            F.lit("</rs:binding>"),
        ))

    inner = F.concat_ws("", *[binding(v) for v in b.columns])
    record = F.concat(
        F.lit('<rdf:Description rdf:nodeID="rs"><rs:solution rdf:parseType="Resource">'),
        inner,
        F.lit("</rs:solution></rdf:Description>"),
    )
    return b.select(record.alias("record"))


def write_framed(records: DataFrame, path: str, header: str, footer: str = "", separator: str = "",
                 line_sep: str = "\n", mode: str = "errorifexists") -> None:
    """Write one text record per line; every part file gets ``header`` first and
    ``footer`` last, and records after the first in a file are preceded by
    ``separator`` (for comma-separated JSON arrays)."""

    def frame(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = True
        yield pd.DataFrame({"record": [header]})
        for pdf in batches:
            out = pdf["record"].copy()
            if separator:
                out.iloc[int(first):] = separator + out.iloc[int(first):]
            first = first and not len(pdf)
            yield pd.DataFrame({"record": out})
        if footer:
            yield pd.DataFrame({"record": [footer]})

    if records.isEmpty():
        # No rows may mean no partitions; one file still has to be a document.
        lines = [(line,) for line in (header, footer) if line]
        framed = records.sparkSession.createDataFrame(lines, "record string").coalesce(1)
    else:
        framed = records.select("record").mapInPandas(frame, "record string")
    framed.write.mode(mode).option("lineSep", line_sep).text(path)


def write_results(b: DataFrame, path: str, fmt: str = "csv", mode: str = "errorifexists") -> None:
    """Write bindings in one of: csv, tsv, json, xml, turtle, rdfxml."""
    names = list(b.columns)
    if fmt == "csv":
        write_framed(csv_records(b), path, ",".join(names), line_sep="\r\n", mode=mode)
    elif fmt == "tsv":
        write_framed(tsv_records(b), path, "\t".join("?" + v for v in names), mode=mode)
    elif fmt == "json":
        head = '{"head":{"vars":[' + ",".join(f'"{v}"' for v in names) + ']},"results":{"bindings":['
        write_framed(json_records(b), path, head, "]}}", separator=",", mode=mode)
    elif fmt == "xml":
        head = (
            f'<?xml version="1.0"?>\n<sparql xmlns="{SPARQL_RESULTS_NS}">\n<head>'
            + "".join(f'<variable name="{v}"/>' for v in names)
            + "</head>\n<results>"
        )
        write_framed(xml_records(b), path, head, "</results>\n</sparql>", mode=mode)
    elif fmt == "turtle":
        head = (
            f"@prefix rs: <{RESULT_SET_NS}> .\n_:rs a rs:ResultSet ; rs:resultVariable "
            + " , ".join(f'"{v}"' for v in names)
            + " ."
        )
        write_framed(turtle_records(b), path, head, mode=mode)
    elif fmt == "rdfxml":
        head = (
            f'<?xml version="1.0"?>\n<rdf:RDF xmlns:rdf="{RDF_NS}" xmlns:rs="{RESULT_SET_NS}">\n'
            '<rs:ResultSet rdf:nodeID="rs">'
            + "".join(f"<rs:resultVariable>{v}</rs:resultVariable>" for v in names)
            + "</rs:ResultSet>"
        )
        write_framed(rdfxml_records(b), path, head, "</rdf:RDF>", mode=mode)
    else:
        raise ValueError(f"unknown result format {fmt!r}")


def read_records(spark: SparkSession, path: str, line_sep: str = "\n") -> DataFrame:
    """The lines of written part files, as column ``record``."""
    return spark.read.option("lineSep", line_sep).text(path).select(F.col("value").alias("record"))
