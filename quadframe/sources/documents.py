"""Whole RDF documents (Turtle, RDF/XML) to quads, parallel by document.

Turtle and RDF/XML cannot be split inside a file (prefixes and nesting span
it), so one document is parsed by one task; documents are spread over tasks
by the input's partitioning. The parse itself is a per-document helper run
in ``mapInPandas``; everything around it (syntax choice, rejection, graph
placement, de-duplication) is Spark.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import spread
from ..terms import QUAD_COLUMNS
from .rdfxml import parse_rdfxml
from .turtle import parse_turtle

PARSED_SCHEMA = (
    "path string, error string, s_kind string, s string, p string, o_kind string, o string, "
    "o_lang string, o_dt string, g string"
)

#: Rows after which a task passes on what it has parsed.
ROWS_AT_ONCE = 10_000

# File extensions (lower case) of each syntax.
SYNTAX_BY_EXTENSION = {".ttl": "turtle", ".rdf": "rdfxml", ".xml": "rdfxml", ".nt": "ntriples", ".nq": "nquads"}


def extension(path: Column) -> Column:
    return F.lower(F.regexp_extract(path, r"(\.[^./]*)$", 1))


def syntax_of(path: Column) -> Column:
    """The syntax named by a path's extension, in any case; NULL when unknown."""
    ext = extension(path)
    out = None
    for e, s in SYNTAX_BY_EXTENSION.items():
        out = F.when(ext == e, F.lit(s)) if out is None else out.when(ext == e, F.lit(s))
    return out


_HAS_SCHEME = re.compile(r"^[A-Za-z][A-Za-z0-9+.\-]*:")


def document_blank(path: str):
    """Blank labels local to one document: 'f' + hex of the UTF-8 path + '_' + label,
    the same form the line reader uses, so a label is one node per file."""
    prefix = "f" + path.encode("utf-8").hex().upper() + "_"
    return lambda label: prefix + label


def _parse_one(path: str, content: str, syntax: str | None, base: str | None) -> list[tuple]:
    doc_base = base or (path if _HAS_SCHEME.match(path) else "file://" + path)
    try:
        if syntax == "turtle":
            triples = parse_turtle(content, doc_base, document_blank(path))
        elif syntax == "rdfxml":
            triples = parse_rdfxml(content, doc_base, document_blank(path))
        else:
            raise ValueError(f"no document syntax for {path!r}")
    except (ValueError, RecursionError) as exc:
        return [(path, str(exc) or type(exc).__name__) + (None,) * 8]
    return [
        (path, None, s[0], s[1], p[1], o[0], o[1], o[2], o[3], None)
        for s, p, o in triples
    ]


def parse_documents(docs: DataFrame, path_col: str = "path", content_col: str = "content",
                    base: str | None = None, syntax: str | None = None) -> DataFrame:
    """One row per triple of each good document (``error`` NULL), or one row with
    the error for a document that does not parse. Syntax follows the extension;
    ``syntax`` ('turtle' or 'rdfxml') overrides the extension for every
    document; relative IRIs resolve against ``base`` or 'file://' + path."""
    staged = spread(docs).select(
        F.col(path_col).alias("path"), F.col(content_col).alias("content"), (F.lit(syntax) if syntax else syntax_of(F.col(path_col))).alias("syntax")
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cols = ["path", "error"] + QUAD_COLUMNS
        for pdf in batches:
            rows: list[tuple] = []
            for path, content, syntax in zip(pdf["path"], pdf["content"], pdf["syntax"]):
                rows.extend(_parse_one(path, content, syntax, base))
                if len(rows) >= ROWS_AT_ONCE:
                    yield pd.DataFrame(rows, columns=cols)
                    rows = []
            yield pd.DataFrame(rows, columns=cols)

    return staged.mapInPandas(run, PARSED_SCHEMA)


def rejected_documents(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("error").isNotNull()).select("path", "error")


def accepted_document_quads(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("error").isNull()).select(F.col("path").alias("file"), *QUAD_COLUMNS)
