"""N-Triples and N-Quads output: term rendering with escapes, and dumps.

Literal text is escaped as N-Triples requires (backslash, double quote, line
feed, carriage return, tab); other characters, non-ASCII included, are
written as themselves, so no output line holds a raw line break. The line
formats are line-oriented, so every part file parses on its own and the
write is a plain distributed ``write.text`` with no single-task step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..terms import TRIPLE_COLUMNS


def escape_literal(text: Column) -> Column:
    """N-Triples string escapes, backslash first so nothing is escaped twice."""
    e = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    e = F.replace(e, F.lit('"'), F.lit('\\"'))
    e = F.replace(e, F.lit("\n"), F.lit("\\n"))
    e = F.replace(e, F.lit("\r"), F.lit("\\r"))
    return F.replace(e, F.lit("\t"), F.lit("\\t"))


def nt_term(kind: Column, value: Column, lang: Column | None = None, dt: Column | None = None) -> Column:
    """A term in N-Triples form: ``<iri>``, ``_:label`` or an escaped literal."""
    lit_form = F.concat(F.lit('"'), escape_literal(value), F.lit('"'))
    if lang is not None:
        lit_form = F.concat(
            lit_form,
            F.when(lang.isNotNull(), F.concat(F.lit("@"), lang))
            .when(dt.isNotNull(), F.concat(F.lit("^^<"), dt, F.lit(">")))
            .otherwise(F.lit("")),
        )
    return (
        F.when(kind == "iri", F.concat(F.lit("<"), value, F.lit(">")))
        .when(kind == "blank", F.concat(F.lit("_:"), value))
        .when(kind == "literal", lit_form)
    )


def nt_term_struct(t: Column) -> Column:
    return nt_term(t.getField("kind"), t.getField("value"), t.getField("lang"), t.getField("datatype"))


def triple_line() -> Column:
    """The N-Triples line of the current quad row, graph left out."""
    return F.concat_ws(
        " ",
        nt_term(F.col("s_kind"), F.col("s")),
        F.concat(F.lit("<"), F.col("p"), F.lit(">")),
        nt_term(F.col("o_kind"), F.col("o"), F.col("o_lang"), F.col("o_dt")),
        F.lit("."),
    )


def quad_line() -> Column:
    """The N-Quads line of the current quad row; the graph term only when ``g`` is set."""
    return F.concat_ws(
        " ",
        nt_term(F.col("s_kind"), F.col("s")),
        F.concat(F.lit("<"), F.col("p"), F.lit(">")),
        nt_term(F.col("o_kind"), F.col("o"), F.col("o_lang"), F.col("o_dt")),
        F.concat(F.lit("<"), F.col("g"), F.lit(">")),  # NULL in the default graph, skipped
        F.lit("."),
    )


def nquads_lines(q: DataFrame) -> DataFrame:
    return q.select(quad_line().alias("line"))


def ntriples_lines(q: DataFrame) -> DataFrame:
    """One line per distinct triple; copies in several graphs are written once."""
    return q.select(*TRIPLE_COLUMNS).distinct().select(triple_line().alias("line"))


def write_nquads(q: DataFrame, path: str, with_graph: bool = True, mode: str = "errorifexists") -> None:
    """Dump as UTF-8 N-Quads (or N-Triples without graphs) part files."""
    lines = nquads_lines(q) if with_graph else ntriples_lines(q)
    lines.write.mode(mode).option("lineSep", "\n").text(path)


GRAPH_FOLDER_COLUMN = "graph"


def write_graph_files(q: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One folder of N-Triples files per graph, the default graph included.

    Folders are Spark partition folders ``graph=<escaped IRI>``; Spark's path
    escaping is reversible, and the default graph is the NULL partition,
    which reads back as NULL. Rows are dealt out in ranges of equal size by
    graph and a hash of the line, so a graph gets as many tasks and files as
    its share of the store, and small graphs share a task.
    """
    out = q.select(F.col("g").alias(GRAPH_FOLDER_COLUMN), triple_line().alias("line"))
    (
        out.repartitionByRange(GRAPH_FOLDER_COLUMN, F.xxhash64("line"))
        .write.mode(mode)
        .partitionBy(GRAPH_FOLDER_COLUMN)
        .text(path)
    )


def read_graph_files(spark, path: str) -> DataFrame:
    """Read back ``write_graph_files`` output as ``graph``, ``line``."""
    schema = T.StructType(
        [T.StructField("value", T.StringType()), T.StructField(GRAPH_FOLDER_COLUMN, T.StringType())]
    )
    df = spark.read.schema(schema).option("basePath", path).text(path)
    return df.select(F.col(GRAPH_FOLDER_COLUMN), F.col("value").alias("line"))
