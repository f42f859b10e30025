"""Terms, namespaces and the flat quad schema.

A quad is eight nullable strings (see ``QUAD_COLUMNS``). Term identity is
lexical: two terms are equal when kind, value, language and datatype all
agree, with NULL equal to NULL. Bindings tables hold one term struct per
variable; a NULL struct means the variable is unbound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# W3C namespaces used by the library.
RDF = "http://www.w3.org/1999/02/22-rdf-syntax-ns#"
RDFS = "http://www.w3.org/2000/01/rdf-schema#"
XSD = "http://www.w3.org/2001/XMLSchema#"

RDF_TYPE = RDF + "type"
RDF_FIRST = RDF + "first"
RDF_REST = RDF + "rest"
RDF_NIL = RDF + "nil"
RDF_LANGSTRING = RDF + "langString"
XSD_STRING = XSD + "string"
XSD_INTEGER = XSD + "integer"
XSD_DECIMAL = XSD + "decimal"
XSD_DOUBLE = XSD + "double"
XSD_BOOLEAN = XSD + "boolean"
XSD_DATE = XSD + "date"
XSD_DATETIME = XSD + "dateTime"

IRI, BLANK, LITERAL = "iri", "blank", "literal"

QUAD_COLUMNS = ["s_kind", "s", "p", "o_kind", "o", "o_lang", "o_dt", "g"]
TRIPLE_COLUMNS = QUAD_COLUMNS[:-1]
#: The order of a saved store's rows.
SORT_KEY = ["p", "s", "o"]

QUAD_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in QUAD_COLUMNS])

TERM_TYPE = T.StructType(
    [
        T.StructField("kind", T.StringType(), True),
        T.StructField("value", T.StringType(), True),
        T.StructField("lang", T.StringType(), True),
        T.StructField("datatype", T.StringType(), True),
    ]
)

# Graph selectors: an IRI string, or one of these two markers.
ANY = "ANY"
DEFAULT = "DEFAULT"


class Term:
    """A constant RDF term used in patterns and templates."""

    __slots__ = ("kind", "value", "lang", "datatype")

    def __init__(self, kind: str, value: str, lang: str | None = None, datatype: str | None = None):
        self.kind = kind
        self.value = value
        self.lang = lang
        self.datatype = datatype

    def __repr__(self) -> str:
        return f"Term({self.kind!r}, {self.value!r}, {self.lang!r}, {self.datatype!r})"

    def __eq__(self, other: object) -> bool:
        return isinstance(other, Term) and (self.kind, self.value, self.lang, self.datatype) == (
            other.kind,
            other.value,
            other.lang,
            other.datatype,
        )

    def __hash__(self) -> int:
        return hash((self.kind, self.value, self.lang, self.datatype))

    def column(self) -> Column:
        return term_struct(F.lit(self.kind), F.lit(self.value), F.lit(self.lang), F.lit(self.datatype))


class Var:
    """A pattern variable, written ``Var("w")`` for ``?w``."""

    __slots__ = ("name",)

    def __init__(self, name: str):
        self.name = name.lstrip("?$")

    def __repr__(self) -> str:
        return f"Var({self.name!r})"

    def __eq__(self, other: object) -> bool:
        return isinstance(other, Var) and other.name == self.name

    def __hash__(self) -> int:
        return hash(("var", self.name))


def iri(value: str) -> Term:
    return Term(IRI, value)


def blank(label: str) -> Term:
    return Term(BLANK, label)


def literal(text: str, lang: str | None = None, datatype: str | None = None) -> Term:
    if lang is not None and datatype is not None:
        raise ValueError("a literal has a language tag or a datatype, not both")
    return Term(LITERAL, text, lang, datatype)


def var(name: str) -> Var:
    return Var(name)


def term_struct(kind: Column, value: Column, lang: Column, datatype: Column) -> Column:
    """A term struct column; NULL as a whole when ``kind`` is NULL."""
    s = F.struct(
        kind.cast("string").alias("kind"),
        value.cast("string").alias("value"),
        lang.cast("string").alias("lang"),
        datatype.cast("string").alias("datatype"),
    )
    return F.when(kind.isNotNull(), s)


def subject_term(prefix: str = "") -> Column:
    return term_struct(F.col(prefix + "s_kind"), F.col(prefix + "s"), F.lit(None), F.lit(None))


def predicate_term(prefix: str = "") -> Column:
    return term_struct(F.lit(IRI), F.col(prefix + "p"), F.lit(None), F.lit(None))


def object_term(prefix: str = "") -> Column:
    return term_struct(F.col(prefix + "o_kind"), F.col(prefix + "o"), F.col(prefix + "o_lang"), F.col(prefix + "o_dt"))


def graph_term(prefix: str = "") -> Column:
    g = F.col(prefix + "g")
    return term_struct(F.when(g.isNotNull(), F.lit(IRI)), g, F.lit(None), F.lit(None))


def iri_col(c: Column | str) -> Column:
    """IRI term from a string column."""
    c = F.col(c) if isinstance(c, str) else c
    return term_struct(F.when(c.isNotNull(), F.lit(IRI)), c, F.lit(None), F.lit(None))


def blank_col(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return term_struct(F.when(c.isNotNull(), F.lit(BLANK)), c, F.lit(None), F.lit(None))


def literal_col(c: Column | str, lang: Column | str | None = None, datatype: Column | str | None = None) -> Column:
    """Literal term from a column; ``lang`` and ``datatype`` may be columns or constants."""
    c = F.col(c) if isinstance(c, str) else c

    def _c(x):
        if x is None:
            return F.lit(None).cast("string")
        return x if isinstance(x, Column) else F.lit(x)

    return term_struct(F.when(c.isNotNull(), F.lit(LITERAL)), c, _c(lang), _c(datatype))


def quads_from_terms(s: Column, p: Column, o: Column, g: Column) -> list[Column]:
    """Eight quad columns from four term-struct columns (``g`` may be a NULL literal)."""
    return [
        s.getField("kind").alias("s_kind"),
        s.getField("value").alias("s"),
        p.getField("value").alias("p"),
        o.getField("kind").alias("o_kind"),
        o.getField("value").alias("o"),
        o.getField("lang").alias("o_lang"),
        o.getField("datatype").alias("o_dt"),
        g.getField("value").alias("g"),
    ]


def select_quads(df: DataFrame) -> DataFrame:
    """The eight quad columns in their canonical order."""
    return df.select(*QUAD_COLUMNS)


def null_safe_key(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond
