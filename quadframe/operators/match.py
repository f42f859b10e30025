"""Statement patterns over a quad DataFrame.

A pattern binds any of subject, predicate and object to a constant term and
optionally names a graph. It becomes one Boolean ``Column``, so on a saved
store a lookup is a filtered Parquet scan with no join and no shuffle:
equality and ``IS NULL`` predicates are pushed into the scan. On a store
derived from a raw dump the filter is pushed below the de-duplication, so
only matching rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..terms import ANY, BLANK, DEFAULT, IRI, LITERAL, QUAD_COLUMNS, Term


def graph_condition(graph: str | None, prefix: str = "") -> Column:
    """``ANY`` (or None): no filter; ``DEFAULT``: the default graph; else an exact IRI."""
    g = F.col(prefix + "g")
    if graph is None or graph == ANY:
        return F.lit(True)
    if graph == DEFAULT:
        return g.isNull()
    return g == F.lit(graph)


def _eq_or_null(col: Column, value: str | None) -> Column:
    return col.isNull() if value is None else col == F.lit(value)


def term_condition(position: str, term: Term | None, prefix: str = "") -> Column:
    """Exact match of one position against a constant term (kind and value, and for
    literals also language and datatype, NULL equal to NULL)."""
    if term is None:
        return F.lit(True)
    if position == "s":
        if term.kind not in (IRI, BLANK):
            return F.lit(False)
        return (F.col(prefix + "s_kind") == term.kind) & (F.col(prefix + "s") == term.value)
    if position == "p":
        if term.kind != IRI:
            return F.lit(False)
        return F.col(prefix + "p") == term.value
    if position == "o":
        cond = (F.col(prefix + "o_kind") == term.kind) & (F.col(prefix + "o") == term.value)
        if term.kind == LITERAL:
            if term.lang is not None and term.datatype is not None:
                return F.lit(False)
            cond = cond & _eq_or_null(F.col(prefix + "o_lang"), term.lang) & _eq_or_null(
                F.col(prefix + "o_dt"), term.datatype
            )
        elif term.kind not in (IRI, BLANK):
            return F.lit(False)
        return cond
    raise ValueError(f"unknown position {position!r}")


def pattern_condition(
    s: Term | None = None, p: Term | None = None, o: Term | None = None, graph: str | None = ANY, prefix: str = ""
) -> Column:
    return (
        term_condition("s", s, prefix)
        & term_condition("p", p, prefix)
        & term_condition("o", o, prefix)
        & graph_condition(graph, prefix)
    )


def match(q: DataFrame, s: Term | None = None, p: Term | None = None, o: Term | None = None, graph: str | None = ANY) -> DataFrame:
    """Quads equal to the pattern at every bound position; each row keeps its own graph.

    Without a graph the match covers every graph, so a triple held by several
    graphs is returned once per graph. A literal subject or a non-IRI predicate
    gives no rows.
    """
    return q.where(pattern_condition(s, p, o, graph)).select(*QUAD_COLUMNS)


def match_in_graph(q: DataFrame, graph: str, s: Term | None = None, p: Term | None = None, o: Term | None = None) -> DataFrame:
    if graph in (None, ANY):
        raise ValueError("match_in_graph needs a graph IRI or DEFAULT")
    return match(q, s, p, o, graph)


def match_literal(
    q: DataFrame, text: str, lang: str | None = None, datatype: str | None = None, graph: str | None = ANY
) -> DataFrame:
    """Statements whose object is exactly the given literal (lexical identity)."""
    return match(q, o=Term(LITERAL, text, lang, datatype), graph=graph)


def scan_all(q: DataFrame) -> DataFrame:
    """Every statement in every graph."""
    return q.select(*QUAD_COLUMNS)


def scan_graph(q: DataFrame, graph: str) -> DataFrame:
    """Every statement of one graph (``DEFAULT`` for the default graph)."""
    return q.where(graph_condition(graph)).select(*QUAD_COLUMNS)
