"""Relational layouts of the store as queryable views, for SQL consumers.

``statements_view`` is the wide layout with one column per term kind,
``n3_view`` renders every term in N3 form (text placed raw, unescaped,
for display), and ``details_view`` shows an integer-encoded store with its ids
next to the decoded text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .encoding import Encoded, with_terms

STATEMENTS_VIEW = "statements"
N3_VIEW = "statements_n3"
DETAILS_VIEW = "statement_details"


def _passthrough_id(q: DataFrame) -> list[Column]:
    return [F.col("statement_id")] if "statement_id" in q.columns else []


def statements_view(q: DataFrame, register: bool = True) -> DataFrame:
    """One row per quad; the kind columns that do not apply are NULL."""
    lit_ = F.col("o_kind") == "literal"
    out = q.select(
        *_passthrough_id(q),
        F.when(F.col("s_kind") == "iri", F.col("s")).alias("s_uri"),
        F.when(F.col("s_kind") == "blank", F.col("s")).alias("s_blank"),
        F.col("p").alias("predicate"),
        F.when(F.col("o_kind") == "iri", F.col("o")).alias("o_uri"),
        F.when(F.col("o_kind") == "blank", F.col("o")).alias("o_blank"),
        F.when(lit_, F.col("o")).alias("o_literal"),
        F.when(lit_, F.col("o_lang")).alias("o_lit_lang"),
        F.when(lit_, F.col("o_dt")).alias("o_lit_dt"),
        F.col("g").alias("context"),
    )
    if register:
        out.createOrReplaceTempView(STATEMENTS_VIEW)
    return out


def n3_node(kind: Column, value: Column, lang: Column | None = None, dt: Column | None = None) -> Column:
    """A term in N3 form with the text placed raw (no escaping)."""
    lit_form = F.concat(F.lit('"'), value, F.lit('"'))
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


def n3_view(q: DataFrame, register: bool = True) -> DataFrame:
    out = q.select(
        *_passthrough_id(q),
        n3_node(F.col("s_kind"), F.col("s")).alias("subject"),
        F.concat(F.lit("<"), F.col("p"), F.lit(">")).alias("predicate"),
        n3_node(F.col("o_kind"), F.col("o"), F.col("o_lang"), F.col("o_dt")).alias("object"),
        F.concat(F.lit("<"), F.col("g"), F.lit(">")).alias("context"),
    )
    if register:
        out.createOrReplaceTempView(N3_VIEW)
    return out


def details_view(encoded: Encoded, register: bool = True) -> DataFrame:
    """An encoded store with its ids next to the decoded text, one row per statement.

    Ids of one position are listed by kind, with ``N`` for the kinds that do not
    apply. A literal's text is followed by ``@`` and its language, or by ``^`` and
    the id of its datatype."""
    def ids(columns: list[str]) -> Column:
        return F.array_join(F.array(*[F.col(c).cast("string") for c in columns]), ",", "N")

    note = F.coalesce(F.concat(F.lit("@"), "o_term.lang"), F.concat(F.lit("^"), F.col("o_term.datatype").cast("string")), F.lit(""))
    out = with_terms(encoded).select(
        F.col("id").cast("long").alias("stid"),
        ids(["s_uri", "s_blank"]).alias("sid"),
        F.col("p_uri").cast("long").alias("pid"),
        ids(["o_uri", "o_blank", "o_literal"]).alias("oid"),
        F.col("c_uri").cast("long").alias("cid"),
        F.col("s_term.text").alias("subj"),
        F.col("p_term.text").alias("pred"),
        F.concat("o_term.text", note).alias("obj"),
    )
    if register:
        out.createOrReplaceTempView(DETAILS_VIEW)
    return out
