"""Term functions: kind tests, string form, language, datatype, sameTerm and
langMatches, as built-in expressions on term-struct columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..terms import BLANK, IRI, LITERAL, RDF_LANGSTRING, XSD_STRING


def bound(t: Column) -> Column:
    return t.isNotNull()


def is_iri(t: Column) -> Column:
    return F.coalesce(t.getField("kind") == IRI, F.lit(False))


def is_blank(t: Column) -> Column:
    return F.coalesce(t.getField("kind") == BLANK, F.lit(False))


def is_literal(t: Column) -> Column:
    return F.coalesce(t.getField("kind") == LITERAL, F.lit(False))


def str_(t: Column) -> Column:
    """STR: the IRI or the literal's text; NULL (an error) for blank nodes."""
    return F.when(t.getField("kind").isin(IRI, LITERAL), t.getField("value"))


def lang(t: Column) -> Column:
    """LANG: the tag as stored, '' for literals without one, NULL for other terms."""
    return F.when(is_literal(t), F.coalesce(t.getField("lang"), F.lit("")))


def datatype(t: Column) -> Column:
    """DATATYPE: the datatype IRI; rdf:langString for tagged and xsd:string for plain literals."""
    return F.when(
        is_literal(t),
        F.coalesce(t.getField("datatype"), F.when(t.getField("lang").isNotNull(), F.lit(RDF_LANGSTRING)), F.lit(XSD_STRING)),
    )


def same_term(a: Column, b: Column) -> Column:
    """sameTerm: identical kind, text, language and datatype."""
    return F.coalesce(a.eqNullSafe(b) & a.isNotNull(), F.lit(False))


def lang_matches(tag: Column, range_: str) -> Column:
    """langMatches with basic filtering (RFC 4647): ASCII case-insensitive,
    ``*`` matches any non-empty tag, otherwise equal or a prefix followed by '-'."""
    low = F.lower(tag)
    if range_ == "*":
        return F.coalesce(F.length(tag) > 0, F.lit(False))
    r = range_.lower()
    return F.coalesce((low == r) | low.startswith(r + "-"), F.lit(False))
