"""Publishing relational tables as quads, and answering a business question
with graph patterns over what was published.

Each row of a table becomes a subject IRI built from its key, with one
statement per mapped column. Each statement template is its own projection
with a constant predicate and graph, and the templates are unioned: a
pattern on a bound predicate then keeps only the matching templates (the
others fold to empty relations at planning time), and column pruning reads
only the columns those templates use. Publishing needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import patterns as pt
from ..terms import QUAD_COLUMNS, RDF_TYPE, XSD_DATE, XSD_DECIMAL, iri, literal, var
from .inputs import read_table

# Namespaces of the published tables: rows, vocabulary and graphs.
X = "http://example.org/"
V = "http://example.org/v#"
G = "http://example.org/g/"


def statement(s: Column, p: str, o_kind: str, o: Column, o_dt: str | None = None, g: str | None = None) -> list[Column]:
    """The eight quad columns of one statement template with an IRI subject."""
    return [
        F.lit("iri").alias("s_kind"),
        s.alias("s"),
        F.lit(p).alias("p"),
        F.lit(o_kind).alias("o_kind"),
        o.cast("string").alias("o"),
        F.lit(None).cast("string").alias("o_lang"),
        F.lit(o_dt).cast("string").alias("o_dt"),
        F.lit(g).cast("string").alias("g"),
    ]


def to_quads(df: DataFrame, templates: Sequence[list[Column]], prunable: bool = True) -> DataFrame:
    """Rows to quads; statements whose object is NULL are left out.

    ``prunable``: one projection per template, unioned, so filters on the
    predicate or graph drop whole templates at planning time (best under a
    pattern). Otherwise one pass over the table that emits every template's
    statement with ``inline`` (best when all quads are wanted)."""
    if prunable:
        parts = [df.select(*t).where(F.col("o").isNotNull()) for t in templates]
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out.select(*QUAD_COLUMNS)
    structs = F.array(*[F.struct(*t) for t in templates])
    return df.select(F.inline(structs)).where(F.col("o").isNotNull()).select(*QUAD_COLUMNS)


def _key_iri(kind: str, key: str) -> Column:
    return F.concat(F.lit(X + kind + "/"), F.col(key).cast("string"))


def region_quads(region: DataFrame, prunable: bool = True) -> DataFrame:
    s = _key_iri("region", "r_regionkey")
    geo = G + "geo"
    return to_quads(region, prunable=prunable, templates=[
        statement(s, RDF_TYPE, "iri", F.lit(V + "Region"), g=geo),
        statement(s, V + "name", "literal", F.col("r_name"), g=geo),
    ])


def nation_quads(nation: DataFrame, prunable: bool = True) -> DataFrame:
    s = _key_iri("nation", "n_nationkey")
    geo = G + "geo"
    return to_quads(nation, prunable=prunable, templates=[
        statement(s, RDF_TYPE, "iri", F.lit(V + "Nation"), g=geo),
        statement(s, V + "name", "literal", F.col("n_name"), g=geo),
        statement(s, V + "inRegion", "iri", _key_iri("region", "n_regionkey"), g=geo),
        statement(s, V + "name", "literal", F.col("n_name")),
    ])


def _decimal_text(c: str) -> Column:
    return F.col(c).cast("decimal(18,2)").cast("string")


def customer_quads(customer: DataFrame, prunable: bool = True) -> DataFrame:
    s = _key_iri("customer", "c_custkey")
    crm = G + "crm"
    return to_quads(customer, prunable=prunable, templates=[
        statement(s, RDF_TYPE, "iri", F.lit(V + "Customer"), g=crm),
        statement(s, V + "name", "literal", F.col("c_name"), g=crm),
        statement(s, V + "inNation", "iri", _key_iri("nation", "c_nationkey"), g=crm),
        statement(s, V + "segment", "literal", F.col("c_mktsegment"), g=crm),
        statement(s, V + "balance", "literal", _decimal_text("c_acctbal"), XSD_DECIMAL, crm),
    ])


def order_quads(orders: DataFrame, prunable: bool = True) -> DataFrame:
    s = _key_iri("order", "o_orderkey")
    sales = G + "sales"
    return to_quads(orders, prunable=prunable, templates=[
        statement(s, RDF_TYPE, "iri", F.lit(V + "Order"), g=sales),
        statement(s, V + "placedBy", "iri", _key_iri("customer", "o_custkey"), g=sales),
        statement(s, V + "total", "literal", _decimal_text("o_totalprice"), XSD_DECIMAL, sales),
        statement(s, V + "date", "literal", F.date_format(F.col("o_orderdate"), "yyyy-MM-dd"), XSD_DATE, sales),
    ])


def published_quads(spark: SparkSession, data_dir: str, prunable: bool = True) -> DataFrame:
    """All four tables as quads, each distinct quad once (see ``to_quads`` for
    ``prunable``).

    Customer and order keys are unique, so their quads are distinct by
    construction; only the small region and nation tables are de-duplicated,
    which keeps the large tables free of a shuffle."""
    small = region_quads(read_table(spark, data_dir, "region"), prunable).unionByName(
        nation_quads(read_table(spark, data_dir, "nation"), prunable)
    ).distinct()
    large = customer_quads(read_table(spark, data_dir, "customer"), prunable).unionByName(
        order_quads(read_table(spark, data_dir, "orders"), prunable)
    )
    return small.unionByName(large)


def relational_to_quads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shared relational tables published as distinct quads, one pass per table."""
    return published_quads(spark, data_dir, prunable=False)


RELATIONAL_TO_QUADS_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT 'iri' AS s_kind, '{X}region/' || r_regionkey AS s, '{RDF_TYPE}' AS p, 'iri' AS o_kind, '{V}Region' AS o,
         NULL AS o_lang, NULL AS o_dt, '{G}geo' AS g FROM region
  UNION ALL SELECT 'iri', '{X}region/' || r_regionkey, '{V}name', 'literal', r_name, NULL, NULL, '{G}geo'
    FROM region WHERE r_name IS NOT NULL
  UNION ALL SELECT 'iri', '{X}nation/' || n_nationkey, '{RDF_TYPE}', 'iri', '{V}Nation', NULL, NULL, '{G}geo' FROM nation
  UNION ALL SELECT 'iri', '{X}nation/' || n_nationkey, '{V}name', 'literal', n_name, NULL, NULL, '{G}geo'
    FROM nation WHERE n_name IS NOT NULL
  UNION ALL SELECT 'iri', '{X}nation/' || n_nationkey, '{V}inRegion', 'iri', '{X}region/' || n_regionkey, NULL, NULL,
    '{G}geo' FROM nation WHERE n_regionkey IS NOT NULL
  UNION ALL SELECT 'iri', '{X}nation/' || n_nationkey, '{V}name', 'literal', n_name, NULL, NULL, NULL
    FROM nation WHERE n_name IS NOT NULL
  UNION ALL SELECT 'iri', '{X}customer/' || c_custkey, '{RDF_TYPE}', 'iri', '{V}Customer', NULL, NULL, '{G}crm'
    FROM customer
  UNION ALL SELECT 'iri', '{X}customer/' || c_custkey, '{V}name', 'literal', c_name, NULL, NULL, '{G}crm'
    FROM customer WHERE c_name IS NOT NULL
  UNION ALL SELECT 'iri', '{X}customer/' || c_custkey, '{V}inNation', 'iri', '{X}nation/' || c_nationkey, NULL, NULL,
    '{G}crm' FROM customer WHERE c_nationkey IS NOT NULL
  UNION ALL SELECT 'iri', '{X}customer/' || c_custkey, '{V}segment', 'literal', c_mktsegment, NULL, NULL, '{G}crm'
    FROM customer WHERE c_mktsegment IS NOT NULL
  UNION ALL SELECT 'iri', '{X}customer/' || c_custkey, '{V}balance', 'literal',
    CAST(CAST(c_acctbal AS DECIMAL(18,2)) AS VARCHAR), NULL, '{XSD_DECIMAL}', '{G}crm'
    FROM customer WHERE c_acctbal IS NOT NULL
  UNION ALL SELECT 'iri', '{X}order/' || o_orderkey, '{RDF_TYPE}', 'iri', '{V}Order', NULL, NULL, '{G}sales' FROM orders
  UNION ALL SELECT 'iri', '{X}order/' || o_orderkey, '{V}placedBy', 'iri', '{X}customer/' || o_custkey, NULL, NULL,
    '{G}sales' FROM orders WHERE o_custkey IS NOT NULL
  UNION ALL SELECT 'iri', '{X}order/' || o_orderkey, '{V}total', 'literal',
    CAST(CAST(o_totalprice AS DECIMAL(18,2)) AS VARCHAR), NULL, '{XSD_DECIMAL}', '{G}sales'
    FROM orders WHERE o_totalprice IS NOT NULL
  UNION ALL SELECT 'iri', '{X}order/' || o_orderkey, '{V}date', 'literal', strftime(o_orderdate, '%Y-%m-%d'), NULL,
    '{XSD_DATE}', '{G}sales' FROM orders WHERE o_orderdate IS NOT NULL
)"""


def asia_orders_by_nation(spark: SparkSession, data_dir: str, region: str = "ASIA") -> DataFrame:
    """Orders and their total per nation of one region, by graph patterns over
    the published quads. The nation name is taken from the geography graph, so
    the copy of each name in the default graph does not double the figures.

    Patterns are listed from the most selective (one region) outwards, so
    every join has a small side that AQE can broadcast after measuring it."""
    q = published_quads(spark, data_dir)
    b = pt.join_patterns(q, [
        (var("r"), iri(V + "name"), literal(region)),
        (var("n"), iri(V + "inRegion"), var("r")),
        (var("n"), iri(V + "name"), var("nation"), G + "geo"),
        (var("c"), iri(V + "inNation"), var("n")),
        (var("o"), iri(V + "placedBy"), var("c")),
        (var("o"), iri(V + "total"), var("total")),
    ])
    return b.groupBy(F.col("nation.value").alias("nation")).agg(
        F.count_distinct("o").cast("long").alias("orders"),
        F.sum(F.col("total.value").cast("decimal(18,2)")).cast("decimal(38,2)").alias("total"),
    )


ASIA_ORDERS_BY_NATION_SQL = """
SELECT n.n_name AS nation, count(DISTINCT o.o_orderkey) AS orders,
       CAST(sum(CAST(o.o_totalprice AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS total
FROM region r JOIN nation n ON n.n_regionkey = r.r_regionkey
JOIN customer c ON c.c_nationkey = n.n_nationkey
JOIN orders o ON o.o_custkey = c.c_custkey
WHERE r.r_name = 'ASIA' AND n.n_name IS NOT NULL AND o.o_totalprice IS NOT NULL
GROUP BY n.n_name"""
